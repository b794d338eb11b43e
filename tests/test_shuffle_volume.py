"""Tests that jobs over the full report history keep shuffle volume and rows per task low."""

import pytest

from railboard import tables
from railboard.jobs import steps
from railboard.plans import quality
from railboard.sources import splits
from railboard.sources.inputs import InputReader
from railboard.streaming import delivery
from tests.builders import report, reports, collect_sorted
from tests.metering import measure_job_metrics

TRAINS, POLLS = 50, 120
REPORTS = TRAINS * POLLS


@pytest.fixture
def history(spark):
    """Return reports for trains that dwell at a station for twenty minutes around noon."""
    seconds = range(-43_200, -43_200 + 10 * POLLS, 10)
    return reports(
        spark, *[report(f"T{n}", time, 101) for time in seconds for n in range(TRAINS)]
    )


def test_quality_rates_shuffle_each_report_once(spark, store, history):
    thresholds = delivery.DEFAULT_THRESHOLDS
    with store.load("test") as load:
        metrics = measure_job_metrics(
            spark, lambda: delivery._load_quality_rates(load, history, thresholds)
        )
    assert max(collect_sorted(store.read(delivery.QUALITY_RATES), "reports")) == (
        30 * TRAINS,
    )
    assert metrics.rows_shuffled < 1.5 * REPORTS


def test_appended_events_are_not_reshuffled_with_their_hashes(spark, store, history):
    with store.load("test") as load:
        steps.add_events(load, history.filter("report_id <= 10"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with store.load("test") as load:
            metrics = measure_job_metrics(
                spark, lambda: steps.add_events(load, history)
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert store.read(tables.EVENTS).count() == REPORTS
    assert metrics.rows_shuffled < 1.5 * REPORTS


def test_duplicate_rate_shuffles_each_report_once(spark, history):
    rows = []
    metrics = measure_job_metrics(
        spark, lambda: rows.extend(quality.duplicate_rate(history).collect())
    )
    assert [(row.reports, row.duplicates) for row in rows] == [(REPORTS, 0)]
    assert metrics.rows_shuffled < 1.5 * REPORTS


def test_large_inputs_are_read_in_small_splits(spark, history, tmp_path, monkeypatch):
    path = f"{tmp_path}/position_reports.parquet"
    history.repartition(6).write.parquet(path)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    monkeypatch.setattr(splits, "SPLIT_BYTES", 20_000)
    reports_df = InputReader(session, tmp_path).reports()
    assert reports_df.rdd.getNumPartitions() >= 6
    assert collect_sorted(reports_df) == collect_sorted(history)
    assert session.read.parquet(path).rdd.getNumPartitions() == 1
