"""Tests for running corpus queries by name from the command line."""

from railboard.llm.__main__ import main
from tests.llm.corpus import read_fixture_rows


def test_named_query_writes_all_result_rows(spark, data_sets, tmp_path):
    main(
        [
            "secrets",
            "--input",
            data_sets["small"],
            "--output",
            f"{tmp_path}/found.parquet",
        ]
    )
    assert len(read_fixture_rows(str(tmp_path), "found")) == len(
        read_fixture_rows(data_sets["small"], "documents")
    )
