"""Tests that quality counts match the reference SQL and the rules filter out low-quality text."""

import random
import re

import pytest

from railboard.llm import quality, queries
from railboard.llm.queries_sql import QUALITY_COUNTS
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_fixture_rows,
    connect_duckdb_documents,
)


def test_counts_match_sql_for_fixture_edge_case_and_repetitive_texts(
    spark, data_sets, tmp_path
):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "#", "é", " ", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "spam " * 50_000,
        *("".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)),
        *(doc["text"] for doc in read_fixture_rows(data_sets["medium"], "documents")),
    ]
    docs_df = documents(spark, enumerate(texts))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    quality_df = queries.quality_verdicts(spark, str(tmp_path))
    connection = connect_duckdb_documents(docs_df.select("doc_id", "text").toArrow())
    assert_same_rows(
        quality_df.drop("kept", "failed_rules"), connection, QUALITY_COUNTS
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_flags_only_its_target_defect(spark):
    rng = random.Random(1)
    # Synthetic texts, each designed to fail one rule.
    texts_by_rule = {
        "too_short": generate_prose(rng, 49),
        "repeated_phrases": " ".join([generate_prose(rng, 40)] * 2),
        "odd_word_length": f"{generate_prose(rng, 60)} {'x' * 2000}",
        "symbols": f"{generate_prose(rng, 60)} {'#' * 30}",
        "few_stop_words": " ".join(f"word{i}" for i in range(60)),
        "repeated_lines": "".join(
            f"{generate_prose(rng, 4)}\n{'=' * 24}\n" for _ in range(14)
        ),
        "bullet_lines": "\n".join(f"- {generate_prose(rng, 8)}" for _ in range(10)),
        "cut_off_lines": "\n".join(f"{generate_prose(rng, 8)}..." for _ in range(10)),
    }
    quality_df = quality.assess_quality(
        documents(spark, enumerate([*texts_by_rule.values(), generate_prose(rng, 50)]))
    )
    failures = [
        failed_rules
        for _, failed_rules in collect_sorted(quality_df, "doc_id", "failed_rules")
    ]
    assert failures == [*([rule] for rule in texts_by_rule), []]


def test_quality_results_agree_with_labels(spark, data_sets):
    quality_df = queries.quality_verdicts(spark, data_sets["medium"]).filter(
        "NOT base_failed"
    )
    labelled_df = quality_df.join(
        queries.read_table(spark, data_sets["medium"], "labels"), "doc_id"
    )
    matches = [
        passed == (label == 1)
        for passed, label in collect_sorted(labelled_df, "kept", "quality")
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_filter_preserves_valid_rows_without_python_udfs_or_shuffle(spark, capsys):
    rows = make_edge_case_rows()
    filtered_df = quality.filter_by_quality(documents(spark, rows))
    assert collect_sorted(filtered_df) == collect_sorted(
        documents(spark, rows[len(EDGE_CASE_TEXTS) :])
    )
    filtered_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert quality.filter_by_quality(documents(spark, [])).isEmpty()


def test_applies_and_validates_custom_rules(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    two_words_rule = quality.QualityRule("two_words", "n_words", 2, 2)
    assert collect_sorted(
        quality.filter_by_quality(docs_df, [two_words_rule]), "doc_id"
    ) == [(1,)]
    with pytest.raises(ValueError, match="no known measure"):
        quality.assess_quality(docs_df, [quality.QualityRule("typo", "n_wrods", 1)])
