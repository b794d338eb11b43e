"""Tests each query against its reference SQL, if any, on recorded, edge-case and empty data."""

import tomllib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from railboard.queries import board_sql, operations_sql
from railboard.queries.catalog import QUERIES
from tests.comparison import assert_same_rows, connect_duckdb

_LAYOUTS = tomllib.loads(Path(__file__).with_name("result_layouts.toml").read_text())

_SHARED_REFERENCE_SQL = {
    "gold_database_export": board_sql.CURRENT_TRAIN_BOARD,
    "stream_latest_state": board_sql.LATEST_EVENT_PER_TRAIN,
    "stream_stale_episodes": operations_sql.STALE_EPISODES,
}


def check_query(spark, name: str, folder: str) -> None:
    """Run a query and check it against its schema, unique key and reference SQL, where defined."""
    sql_module = import_module(f"{QUERIES[name].__module__}_sql")
    sql = getattr(sql_module, name.upper(), _SHARED_REFERENCE_SQL.get(name))
    result_df = QUERIES[name](spark, folder)
    arrow_table = result_df.toArrow()
    if name in _LAYOUTS:
        schema = [column.split() for column in _LAYOUTS[name].split(",")]
        assert result_df.dtypes == [
            (column.lstrip("*"), dtype) for column, dtype in schema
        ]
        if key_columns := [
            column[1:] for column, _ in schema if column.startswith("*")
        ]:
            assert (
                arrow_table.group_by(key_columns).aggregate([]).num_rows
                == arrow_table.num_rows
            )
    if sql:
        assert_same_rows(arrow_table, connect_duckdb(folder), sql)


@pytest.fixture(scope="module")
def checks(request, spark, data_sets) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases to a thread pool, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data_set"]): pool.submit(
            check_query, spark, case["name"], data_sets[case["data_set"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(checks, name, data_set):
    checks[name, data_set].result()
