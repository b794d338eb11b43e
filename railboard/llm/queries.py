"""Predefined queries that run the operators on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``. Where an
operator's output is large, the query returns digests that can be used to compare two runs.
"""

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.llm import bpe, chat, packing, quality, secret_scan, tasks
from railboard.llm.language_model import LanguageModel
from railboard.llm.main_text import BlockLabeller
from railboard.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from railboard.llm.neighbours import Index
from railboard.llm.toxicity import ToxicityModel
from railboard.llm.vocabulary import get_tokenizer_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3

_CHAT_DIGEST_SCHEMA = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read ``<base_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{str(base_dir).rstrip('/')}/{table_name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 85%."""
    return find_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(percent=85)
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens and return a checksum per piece."""
    pieces_df = packing.pack_documents(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(BYTE_VOCABULARY)
    )
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def conversation_digests(rendered_df: DataFrame) -> DataFrame:
    """Parse ``chat.render_conversations`` output and hash each conversation's turns and loss text.

    Digests are updated one part at a time, so a full conversation never has to fit in memory.
    """
    turns = chat.parse_turns(F.col("text"))
    formatted_turns = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    parts_df = rendered_df.select(
        F.col("conv_id").cast("bigint"),
        "part",
        formatted_turns.alias("turns"),
        F.array_join(
            chat.extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("text").alias("chars"),
    )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row for batch in tasks.split_batches(batches) for row in batch.to_pylist()
        )
        for conv_id, conversation in itertools.groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conversation:
                turns_hash.update("".join(part["turns"]).encode())
                loss_hash.update(part["loss"].encode())
                n_turns += len(part["turns"])
                loss_chars += len(part["loss"])
                formatted_chars += part["chars"]
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        rows = iter_digests(batches)
        while chunk := list(itertools.islice(rows, 4096)):
            yield dict(zip(_CHAT_DIGEST_SCHEMA, map(list, zip(*chunk))))

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CHAT_DIGEST_SCHEMA.items()
    )
    return tasks.map_partitions(sorted_df, iter_digest_batches, schema)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a Pitman-Yor model trained on six of seven folds."""
    docs_df = read_table(spark, sf_dir, "documents")
    model = LanguageModel.fit(docs_df.filter(~is_held_out(7)))
    return model.score(docs_df).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    return Index.build(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % 50 == 0), 5
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based findings."""
    all_spans = F.col("found")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(all_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    pattern_spans = F.filter(all_spans, lambda span: span["kind"] != "entropy")
    docs_df = read_table(spark, sf_dir, "documents")
    return docs_df.select(
        "doc_id", secret_scan.find_secret_spans("text").alias("found")
    ).select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assess document quality. ``base_failed`` flags texts that are too short or over half repeats."""
    base_rules = F.array(F.lit("too_short"), F.lit("repeated_phrases"))
    return quality.assess_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in three of four folds."""
    labels_df = read_table(spark, sf_dir, "labels").filter(~is_held_out(4))
    return ToxicityModel.fit(read_table(spark, sf_dir, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity."""
    score = fit_toxicity_model(spark, sf_dir).score()
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", is_held_out(4).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages_df = read_table(spark, sf_dir, "pages")
    texts_df = pages_df.select(
        "page_id", "url", BlockLabeller.fit(pages_df).main_text().alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents, then hash the token ids and the decoded text."""
    docs_df = read_table(spark, sf_dir, "documents")
    return bpe.encode(
        docs_df, get_tokenizer_path(WORD_VOCABULARY), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
