"""Timed run reports, built from samples of a store's row counts and lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions.times import seconds_between
from railboard.plans.board import NOT_MEASURED

_SAMPLED_COUNTS = (
    "bronze_rows",
    "silver_rows",
    "line_history_rows",
    "feed_history_rows",
)


def build_timed_run_report(samples: DataFrame) -> DataFrame:
    """Report the throughput and freshness of each timed run from its monitor samples."""

    def compute_percentile(column: str, quantile: float) -> Column:
        valid_age = f"IF({column} >= 0, {column}, NULL)"
        percentile = F.expr(
            f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {valid_age})"
        )
        return F.coalesce(percentile.cast("int"), F.lit(NOT_MEASURED))

    sample = F.struct(
        "captured_at", "sample_id", *_SAMPLED_COUNTS, "silver_lag_seconds"
    )
    runs = samples.groupBy("run_id").agg(
        F.count("*").alias("samples"),
        F.min(sample).alias("first"),
        F.max(sample).alias("last"),
        compute_percentile("age_p50_seconds", 0.5).alias("freshness_p50_seconds"),
        compute_percentile("age_p95_seconds", 0.95).alias("freshness_p95_seconds"),
    )
    elapsed = seconds_between("first.captured_at", "last.captured_at")
    row_deltas = {
        name: F.col(f"last.{name}") - F.col(f"first.{name}") for name in _SAMPLED_COUNTS
    }
    return runs.select(
        "run_id",
        "samples",
        elapsed.alias("elapsed_seconds"),
        *[delta.alias(f"{name}_added") for name, delta in row_deltas.items()],
        F.try_divide(row_deltas["silver_rows"], elapsed).alias(
            "silver_rows_per_second"
        ),
        F.col("last.silver_lag_seconds").alias("end_lag_seconds"),
        "freshness_p50_seconds",
        "freshness_p95_seconds",
    )
