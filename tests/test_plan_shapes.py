"""Tests for the physical plan properties that let jobs scale to much larger inputs."""

import re

import pytest
from pyspark.sql import functions as F

from railboard import tables
from railboard.jobs import steps
from railboard.operators import broadcasts
from railboard.plans import envelopes, events
from railboard.plans.network import match_circuits
from railboard.queries import board_sql, location_sql
from railboard.queries.catalog import QUERIES
from railboard.sources.inputs import InputReader
from tests.builders import poll, make_red_line_network, reports, responses
from tests.comparison import assert_same_rows, connect_duckdb
from tests.metering import measure_job_metrics


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    ["line_activity", "point_in_time_circuit_match", "line_history_replay"],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, data_sets, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_sets["small"]))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("route_position", location_sql.ROUTE_POSITION),
        ("line_activity", board_sql.LINE_ACTIVITY),
    ],
    ids=["route_position", "line_activity"],
)
def test_joins_broadcast_only_within_size_limits(
    spark, data_sets, plan_of, monkeypatch, name, sql
):
    input_dir = data_sets["small"]
    assert "SortMergeJoin" not in plan_of(QUERIES[name](spark, input_dir))

    monkeypatch.setattr(broadcasts, "MAX_FILE_BYTES", 0)
    monkeypatch.setattr(broadcasts, "MAX_ROW_BYTES", 0)
    shuffled_df = QUERIES[name](spark, input_dir)
    assert "Broadcast" not in plan_of(shuffled_df)
    assert_same_rows(shuffled_df, connect_duckdb(input_dir), sql)


def test_hot_circuit_uses_skew_join_when_routes_are_not_broadcast(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 50)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    positions_df = session.range(60_000, numPartitions=6).selectExpr(
        "id",
        "'RD' AS line_code",
        "1 AS direction_num",
        "IF(id % 3 = 0, 101, id) AS circuit_id",
    )
    matched_df = match_circuits(positions_df, make_red_line_network(session).routes)
    assert len(matched_df.collect()) == 60_000
    assert "skew=true" in plan_of(matched_df)


def test_month_filter_prunes_bronze_partitions(spark, store, plan_of):
    for second in (-1, 0):
        with store.load("test") as load:
            steps.land_responses(load, responses(spark, poll(second)))
    november_df = store.read(tables.BRONZE).filter("fetch_month = '2025-11'")
    assert re.search(
        r"PartitionFilters: .*fetch_month#\d+ = 2025-11", plan_of(november_df)
    )
    assert "/fetch_month=2025-11/" in november_df.select(F.input_file_name()).first()[0]
    assert store.read(tables.BRONZE).count() == 2


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize("name", ["current_train_board", "freshness_summary"])
def test_board_scans_history_at_most_twice_without_shuffling_it(
    spark, data_sets, tmp_path, monkeypatch, name
):
    reader = InputReader(spark, data_sets["medium"])
    shifted_report_df = (
        reader.reports()
        .orderBy("report_id")
        .limit(1)
        .withColumns(
            {
                "report_id": F.lit(10**12),
                "fetched_at": F.expr("fetched_at + INTERVAL 24 HOURS"),
            }
        )
    )
    reader.reports().union(shifted_report_df).write.parquet(
        f"{tmp_path}/position_reports.parquet"
    )
    for table in ("rail_lines", "rail_stations", "route_circuits"):
        reader.table(table).limit(10).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(broadcasts, "MAX_FILE_BYTES", 0)
    monkeypatch.setattr(broadcasts, "MAX_ROW_BYTES", 0)
    metrics = measure_job_metrics(
        spark, lambda: QUERIES[name](spark, str(tmp_path)).collect()
    )
    report_count = reader.reports().count()
    assert report_count < metrics.rows_read < 2.1 * report_count
    assert metrics.largest_shuffle < 0.05 * report_count


def test_shuffles_responses_once_and_never_flattened_records(
    spark, store, data_sets, plan_of
):
    polls_df = InputReader(spark, data_sets["small"]).position_responses()
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", plan_of(envelopes.position_messages(polls_df))
            )
        )
        == 1
    )
    with store.load("test") as load:
        metrics = measure_job_metrics(
            spark, lambda: steps.add_response_events(load, polls_df)
        )
    assert (
        metrics.largest_shuffle
        <= polls_df.count()
        < events.flatten_responses(polls_df).count()
    )
