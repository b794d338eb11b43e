"""Fit a Pitman-Yor bigram language model to a corpus and score documents with it."""

import functools
import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.llm import tasks
from railboard.llm.language_model.gibbs import (
    ParentTotals,
    SamplerState,
    GibbsSweep,
    build_initial_stripes,
)
from railboard.llm.language_model.grid import (
    Grid,
    count_pairs,
    count_words,
    replicate_to_cells,
)
from railboard.llm.language_model.parcels import PAYLOAD_SCHEMA
from railboard.llm.language_model.scoring import add_up_block, answer_blocks, ask_cells
from railboard.llm.language_model.seating import PitmanYorPrior
from railboard.llm.words import text_or_empty
from railboard.session import materialize_as_parquet, run_concurrently


@dataclass(frozen=True)
class Sampling:
    """Gibbs sampling configuration.

    The contexts start with ``prior``. After each ``burn_in`` sweep except the first, they switch to
    the candidate with the best leave-one-out likelihood. ``samples`` more sweeps follow.
    ``cell_tokens`` sizes the grid, and ``coded_words`` caps the size of the only broadcast.
    """

    burn_in: int = 2
    samples: int = 3
    prior: PitmanYorPrior = PitmanYorPrior(0.8, 100.0)
    candidates: tuple[PitmanYorPrior, ...] = tuple(
        PitmanYorPrior(discount, 10.0**power)
        for discount in (0.5, 0.7, 0.8, 0.9)
        for power in range(5)
    )
    parent_prior: PitmanYorPrior = PitmanYorPrior(0.7, 1.0)
    cell_tokens: int = 2_000_000
    coded_words: int = 2**22
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the corpus bigram counts and posterior samples of the table counts."""

    train_tokens: int
    grid: Grid
    cells: DataFrame
    cell_shares: dict[int, int]
    prior: PitmanYorPrior
    samples: list[SamplerState]

    @classmethod
    def fit(cls, docs_df: DataFrame, config: Sampling = Sampling()) -> "LanguageModel":
        """Fit the model on all ``doc_id, text`` rows, including duplicates. The input may be empty.

        Text is split on ASCII whitespace, A-Z is lower-cased, and a boundary token is appended.
        """
        texts_df = _texts(docs_df)
        word_counts_df = materialize_as_parquet(count_words(texts_df))
        num_tokens, vocab_size = word_counts_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        grid = Grid.plan(word_counts_df, config.cell_tokens, config.coded_words)
        cells_df, stripes_df = run_concurrently(
            docs_df.sparkSession,
            lambda: materialize_as_parquet(count_pairs(texts_df, grid)),
            lambda: materialize_as_parquet(build_initial_stripes(word_counts_df, grid)),
        )
        parent = ParentTotals(config.parent_prior, vocab_size, num_tokens, vocab_size)
        states = [SamplerState(stripes_df, stripes_df.limit(0), parent)]
        prior = config.prior
        for sweep_index in range(config.burn_in + config.samples):
            candidates = config.candidates if 0 < sweep_index < config.burn_in else ()
            sweep = GibbsSweep(
                grid.side,
                prior,
                states[-1].parent,
                candidates,
                (config.seed, sweep_index),
            )
            state, prior = sweep.run(cells_df, states[-1])
            states.append(state)
        num_salts = F.ceil(F.col("tokens") / (2 * config.cell_tokens))
        salt_counts = dict(
            cells_df.filter(num_salts > 1).select("key", num_salts).collect()
        )
        return cls(
            num_tokens, grid, cells_df, salt_counts, prior, states[-config.samples :]
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for every row.

        ``score`` is the log10 probability of the whole text under this model, and ``base_score``
        under a unigram model with add-one smoothing. Null or empty text is scored as a single
        boundary token. IDs may be duplicated or null.
        """
        model_df = self.cells.select("key", "part", "parcel", F.lit(0).alias("number"))
        for sample_index, sample in enumerate(self.samples):
            sample_df = replicate_to_cells(sample.stripes, self.grid.side).union(
                sample.seating
            )
            model_df = model_df.union(
                sample_df.withColumn("number", F.lit(sample_index))
            )
        salt_counts = F.create_map(
            *map(F.lit, itertools.chain((-1, 1), *self.cell_shares.items()))
        )
        num_salts = F.coalesce(
            F.try_element_at(salt_counts.cast("map<bigint, int>"), F.col("key")),
            F.lit(1),
        )
        model_df = model_df.withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

        # Sort so that a retried task assigns the same block IDs and document indices.
        texts_df = _texts(docs_df).sortWithinPartitions("doc_id", "text")
        route_to_cells = functools.partial(
            ask_cells, grid=self.grid, cell_shares=self.cell_shares
        )
        requests_df = tasks.map_partitions(
            texts_df, route_to_cells, f"{PAYLOAD_SCHEMA}, number bigint, share int"
        )
        parents = [sample.parent for sample in self.samples]
        score_cells = functools.partial(
            answer_blocks,
            prior=self.prior,
            parents=parents,
            train_tokens=self.train_tokens,
        )
        cell_inputs_df = requests_df.union(model_df).repartition("key", "share")
        cell_inputs_df = cell_inputs_df.sortWithinPartitions(
            "key", "share", "part", "number"
        )
        scores_df = tasks.map_groups(
            tasks.map_partitions(cell_inputs_df, score_cells, PAYLOAD_SCHEMA),
            ["key"],
            add_up_block,
            "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def _texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
