"""Data quality metrics: ingestion lag, invalid and duplicate records, and constraint violations."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.feeds import POSITION_FEED
from railboard.functions.fingerprints import EVENT_KEY_COLUMNS
from railboard.functions.labels import display_line_code
from railboard.functions.times import HOUR, MINUTE, period_start, seconds_between
from railboard.functions.validity import (
    MISSING_CIRCUIT_ID,
    MISSING_TRAIN_ID,
    validation_error,
)
from railboard.operators.keyed import filter_new_rows
from railboard.operators.percentiles import exact_percentiles
from railboard.operators.sequences import with_greatest_before
from railboard.operators.spreading import colocate_by_key
from railboard.plans.dimensions import (
    DIMENSIONS,
    get_rejected_records,
    flatten_snapshots,
)
from railboard.plans.network import Network
from railboard.settings import STALE_AFTER_SECONDS


def build_load_ledger(reports: DataFrame) -> DataFrame:
    """Summarize each load, including the one-minute window its history sample is written to.

    ``rewrites_past`` flags an out-of-order load, whose window precedes that of an earlier load.
    """
    loads = reports.groupBy("loaded_at").agg(
        F.count("*").alias("reports"),
        F.count_distinct("ingestion_batch_id").alias("polls"),
        F.min("fetched_at").alias("oldest_fetched_at"),
        F.max("fetched_at").alias("observed_at"),
        period_start(F.max("fetched_at"), MINUTE).alias("window_start"),
    )
    is_out_of_order = F.coalesce(F.col("reached") > F.col("window_start"), F.lit(False))
    with_watermark = with_greatest_before(
        loads, [], ["loaded_at"], {"reached": "window_start"}
    )
    return with_watermark.select(*loads.columns, is_out_of_order.alias("rewrites_past"))


def compute_lag_by_minute(
    reports: DataFrame, late_after_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Compute ingestion lag from poll to first load, per minute of fetch time."""
    first_deliveries = reports.groupBy("ingestion_batch_id", "record_index").agg(
        period_start(F.min_by("fetched_at", "report_id"), MINUTE).alias("window_start"),
        F.min_by(seconds_between("fetched_at", "loaded_at"), "report_id").alias("lag"),
    )
    late_count = F.when(
        F.col("lag") > late_after_seconds, F.col("occurrences")
    ).otherwise(0)
    percentiles = {"lag_p50_seconds": 0.5, "lag_p95_seconds": 0.95}
    return exact_percentiles(
        first_deliveries,
        ["window_start"],
        "lag",
        percentiles,
        bucket_width=1.0,
        also=[
            F.sum("occurrences").alias("records"),
            F.sum(late_count).alias("late_records"),
            F.max("lag").alias("lag_max_seconds"),
        ],
    ).select("window_start", "records", "late_records", *percentiles, "lag_max_seconds")


def invalid_rate(reports: DataFrame) -> DataFrame:
    """Compute the invalid event rate and error counts per line and hour. Duplicates count once."""
    events = reports.groupBy(*EVENT_KEY_COLUMNS).agg(
        F.min_by("fetched_at", "report_id").alias("fetched_at")
    )
    error = F.col("validation_error")
    return (
        events.withColumn("validation_error", validation_error())
        .groupBy(
            period_start("fetched_at", HOUR).alias("hour_start"),
            display_line_code().alias("line_code"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(error == MISSING_TRAIN_ID).alias("missing_train_id"),
            F.count_if(error == MISSING_CIRCUIT_ID).alias("missing_circuit_id"),
            (F.count(error) / F.count("*")).alias("invalid_rate"),
        )
    )


def duplicate_rate(reports: DataFrame) -> DataFrame:
    """Count duplicate reports, and those that conflict with the original, per load hour.

    Identical duplicates are pre-aggregated before the window, so large numbers of them stay cheap.
    """
    value_columns = ("service_type", "car_count")
    by_poll = colocate_by_key(reports, "ingestion_batch_id")
    report_counts = by_poll.groupBy(
        *EVENT_KEY_COLUMNS,
        *value_columns,
        period_start("loaded_at", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("reports"), F.min("report_id").alias("report_id"))
    event_window = Window.partitionBy(*EVENT_KEY_COLUMNS).orderBy("report_id")
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        report_counts.withColumns(
            {
                "originals": (F.row_number().over(event_window) == 1).cast("int"),
                "agrees": F.struct(*value_columns)
                == F.first(F.struct(*value_columns)).over(running_window),
            }
        )
        .groupBy("hour_start")
        .agg(
            F.expr("sum(reports) AS reports"),
            F.expr("sum(reports - originals) AS duplicates"),
            F.expr("sum(IF(agrees, 0, reports)) AS conflicting_duplicates"),
        )
        .withColumn("duplicate_rate", F.col("duplicates") / F.col("reports"))
    )


def find_constraint_violations(
    reports: DataFrame, snapshots: DataFrame, network: Network
) -> DataFrame:
    """Find uniqueness, not-null and lineage violations. Parquet does not enforce constraints."""

    def to_violations(
        df: DataFrame, feed: str, rule: str, *ref_parts: Column | str
    ) -> DataFrame:
        row_ref = F.concat_ws(":", *ref_parts).alias("row_ref")
        return df.select(F.lit(feed).alias("feed"), F.lit(rule).alias("rule"), row_ref)

    originals = reports.groupBy(*EVENT_KEY_COLUMNS).agg(
        F.min("report_id").alias("report_id")
    )
    duplicates = filter_new_rows(reports, originals, ["report_id"])
    violations = [
        to_violations(duplicates, POSITION_FEED.name, "duplicate_key", "report_id")
    ]
    position = F.col("record_position").cast("array<string>")
    for dimension, dim_df in zip(DIMENSIONS, network, strict=True):
        feed = dimension.feed.name
        rejected = get_rejected_records(
            flatten_snapshots(snapshots, dimension), dimension
        )
        sources = snapshots.filter(F.col("source_name") == feed)
        orphans = filter_new_rows(
            dim_df,
            sources.selectExpr("ingestion_batch_id AS source_batch_id"),
            ["source_batch_id"],
        )
        violations.append(
            to_violations(rejected, feed, "null_required", "source_batch_id", position)
        )
        violations.append(
            to_violations(orphans, feed, "missing_source", *dimension.table.key)
        )
    return reduce(DataFrame.unionByName, violations)
