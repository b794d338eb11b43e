"""Tests that shuffle partition counts scale with row counts without changing results."""

from pyspark.sql import functions as F

from railboard.operators import spreading
from railboard.plans import arrivals
from tests.builders import make_red_line_network, report, reports, collect_sorted


def collect_partition_sizes(df) -> list[int]:
    return [
        size
        for (size,) in collect_sorted(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]


def test_colocate_skips_repartition_when_key_exceeds_task_row_limit(spark, monkeypatch):
    monkeypatch.setattr(spreading, "MAX_ROWS_PER_TASK", 100)
    uniform_df = spark.range(2000, numPartitions=1).selectExpr("id % 1000 AS key")
    assert (
        max(collect_partition_sizes(spreading.colocate_by_key(uniform_df, "key"))) < 200
    )
    skewed_df = spark.range(2000).selectExpr("id % 2 AS key")
    assert spreading.colocate_by_key(skewed_df, "key") is skewed_df


def test_travel_time_partitions_scale_with_history_size(spark, monkeypatch):
    partition_sizes = []
    original_percentiles = arrivals.exact_percentiles

    def spy(samples_df, *args, **kwargs):
        partition_sizes.extend(collect_partition_sizes(samples_df))
        return original_percentiles(samples_df, *args, **kwargs)

    trip_reports = [
        report(f"T{n}", time, circuit)
        for n in range(1, 202)
        for time, circuit in ((0, 100), (n, 101))
    ]
    history_df = reports(spark, *trip_reports, report("running", 1000, 100))
    monkeypatch.setattr(spreading, "MAX_ROWS_PER_TASK", 20)
    monkeypatch.setattr(arrivals, "exact_percentiles", spy)
    estimates_df = arrivals.estimate_arrivals(history_df, make_red_line_network(spark))
    assert collect_sorted(
        estimates_df, "samples", "eta_p50_seconds", "eta_p90_seconds"
    ) == [(201, 101, 181)]
    assert max(partition_sizes) < 40
