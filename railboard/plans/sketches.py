"""Approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.functions.labels import display_line_code
from railboard.functions.times import HOUR, period_start, format_utc_hour
from railboard.functions.validity import is_valid_position

HEAVY_HITTER_THRESHOLD = 0.01

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
_ALL = "all"


def build_train_sketches(reports: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of train IDs per line and hour."""
    return (
        reports.filter(is_valid_position())
        .groupBy(
            display_line_code().alias("line_code"),
            period_start("fetched_at", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("train_id", _HLL_PRECISION).alias("train_sketch"),
        )
    )


def estimate_distinct_trains(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trains per line and hour, per line, and for the network, from sketches."""
    scope = F.element_at(
        F.lit(["line_hour", "line", "network"]), F.bit_count(F.grouping_id()) + 1
    )
    return (
        sketches.withColumn("period", format_utc_hour("hour_start"))
        .rollup("line_code", "period")
        .agg(
            scope.alias("scope"),
            F.sum("reports").alias("reports"),
            F.hll_sketch_estimate(F.hll_union_agg("train_sketch")).alias("trains"),
        )
        .fillna(_ALL, ["line_code", "period"])
        .select("scope", "line_code", "period", "reports", "trains")
    )


def estimate_dwell_percentiles(reports: DataFrame) -> DataFrame:
    """Estimate dwell time percentiles per circuit. Every estimate is an observed value."""
    dwell_seconds = F.col("seconds_at_location")
    percentiles = F.percentile_approx(dwell_seconds, [0.5, 0.95, 0.99], _RANK_ACCURACY)
    return (
        reports.filter(is_valid_position() & (dwell_seconds >= 0))
        .groupBy("circuit_id")
        .agg(
            F.count("*").alias("reports"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p95_seconds"),
            percentiles[2].alias("p99_seconds"),
            F.max(dwell_seconds).alias("max_seconds"),
        )
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find keys with at least ``min_share`` of the keyed messages, in one pass and bounded memory.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of all messages,
    here well under ``min_share / 4``. A cutoff of ``0.75 * min_share`` therefore keeps every heavy
    hitter and excludes all keys below ``min_share / 2``.
    """
    top_k = math.ceil(2 / min_share)
    top_keys = F.expr(f"approx_top_k(message_key, {top_k}, {20 * top_k})")
    return (
        messages.filter("message_key IS NOT NULL")
        .agg(top_keys.alias("top_keys"), F.count("*").alias("total_messages"))
        .select(
            F.inline("top_keys").alias("message_key", "estimated_messages"),
            "total_messages",
        )
        .filter(
            F.col("estimated_messages") >= F.col("total_messages") * (0.75 * min_share)
        )
    )
