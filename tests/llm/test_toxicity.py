"""Tests that the toxicity model is accurate on held-out data, sparse and free of label leakage."""

import random

import numpy as np
from pyspark.sql import functions as F

from railboard.llm import queries
from railboard.llm.toxicity import ToxicityModel, TrainingConfig, drop_toxic
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, toxic int", rows))


def test_classifies_held_out_documents_accurately(spark, data_sets):
    scores_df = queries.toxicity_scores(spark, data_sets["large"]).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, data_sets["large"], "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_weights_are_independent_of_held_out_labels_and_partitioning(
    spark, data_sets, tmp_path
):
    data_dir = data_sets["medium"]
    flipped_label = F.when(queries.is_held_out(4), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_labels_df = queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    repartitioned_df = queries.read_table(spark, data_dir, "documents").repartition(3)
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    baseline, retrained = (
        queries.fit_toxicity_model(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert np.array_equal(baseline.weights, retrained.weights)
    assert 10 < len(baseline.features) < 1000


def test_learns_skip_gram_of_benign_words_across_shards(spark):
    rng = random.Random(0)

    def generate_text(toxic: int) -> str:
        # A synthetic insult that differs from the clean phrase only in the order of its outer words.
        phrase = "you {} turnip" if toxic else "turnip {} you"
        return f"{generate_prose(rng, 20)} {phrase.format(generate_prose(rng, 2).split()[1])} x{rng.random()}"

    docs_df = documents(
        spark, [(n, generate_text(n % 2)) for n in range(600)] + make_edge_case_rows()
    )
    labels_df = labels(
        spark, [*((n, n % 2) for n in range(100, 600)), (None, 1), (0, None), (101, 0)]
    )
    model = ToxicityModel.fit(
        docs_df, labels_df, TrainingConfig(max_examples=450, shard_examples=150)
    )
    model = ToxicityModel.from_table(model.to_table(spark))
    test_df = documents(spark, [(n, generate_text(n % 2)) for n in range(100)])
    assert collect_sorted(drop_toxic(test_df, model, 0.5)) == collect_sorted(
        test_df.filter("doc_id % 2 = 0")
    )
    scores = collect_sorted(
        documents(spark, make_edge_case_rows()).select(model.score().alias("score"))
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_prediction_is_invariant_to_text_repetition(spark):
    rng = random.Random(0)

    def generate_text(toxic: int) -> str:
        # The insult is synthetic test data.
        return f"{generate_prose(rng, 100)} {'turnip' if toxic else ''} "

    docs_df = documents(spark, [(n, generate_text(n % 4 == 0)) for n in range(400)])
    model = ToxicityModel.fit(
        docs_df, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    test_df = documents(
        spark,
        enumerate(
            text * n for text in (generate_text(0), generate_text(1)) for n in (1, 4000)
        ),
    )
    assert collect_sorted(drop_toxic(test_df, model), "doc_id") == [(0,), (1,)]


def test_model_trained_on_empty_data_drops_no_documents(spark):
    model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert drop_toxic(documents(spark, make_edge_case_rows()), model).count() == len(
        make_edge_case_rows()
    )
