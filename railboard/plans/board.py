"""The current train board and the reports derived from it.

Each report needs only a few board columns, so it also accepts the output of ``build_train_states``.
"Active" always means on the board: a train that stops reporting stays there indefinitely as stale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard import tables
from railboard.functions import labels
from railboard.functions.times import MICROS_PER_SECOND, micros_between
from railboard.operators.listings import sort_and_number_rows
from railboard.plans.network import Network, with_journey, with_location
from railboard.settings import STALE_AFTER_SECONDS

# Sentinel value for a metric with no input data.
NOT_MEASURED = -1

# Sort order and left-to-right column order of the displayed board.
_DISPLAY_ORDER = ("line_code", "direction_num", "train_number", "train_id")
_DISPLAY_COLUMNS = (
    "line_code",
    "train_number",
    "train_id",
    "current_location",
    "next_station_name",
    "origin_station_name",
    "destination_station_name",
    "direction_label",
    "car_count",
    "service_status",
    "seconds_at_location",
    "freshness_status",
    "last_seen_at",
)


def build_train_states(
    latest_events: DataFrame,
    as_of: Column,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Add the board columns that need no dimension join to each train's latest event."""
    return (
        latest_events.withColumnsRenamed(
            {"service_type": "service_status", "fetched_at": "last_seen_at"}
        )
        .withColumns({"line_code": labels.display_line_code(), "refreshed_at": as_of})
        .withColumn(
            "freshness_status",
            labels.freshness_status(
                "last_seen_at", "refreshed_at", stale_after_seconds
            ),
        )
    )


def build_train_board(
    latest_events: DataFrame,
    network: Network,
    as_of: Column,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Build the board of train locations at ``as_of`` from each train's latest valid event."""
    located = with_location(latest_events, network.routes, network.stations)
    enriched = with_journey(located, network.lines, network.stations)
    return build_train_states(enriched, as_of, stale_after_seconds).select(
        *tables.BOARD.columns
    )


def is_stale() -> Column:
    """Return whether a board row was stale when the board was built."""
    return F.col("freshness_status") == labels.STALE


def is_unassigned() -> Column:
    """Return whether a board row's train reported no line."""
    return F.col("line_code") == labels.UNASSIGNED_LINE_CODE


def is_unlocated() -> Column:
    """Return whether a board row's location could not be resolved relative to any station."""
    return F.col("current_location") == labels.LOCATION_UNAVAILABLE


def activity_conditions(
    service_type_column: str = "service_status",
) -> dict[str, Column]:
    """Return the predicate for each time-independent line activity count."""
    return {
        "active_trains": F.lit(True),
        "location_unavailable_trains": is_unlocated(),
        "normal_service_trains": F.col(service_type_column).eqNullSafe(
            labels.NORMAL_SERVICE
        ),
        "no_passenger_trains": F.col(service_type_column).eqNullSafe(
            labels.NO_PASSENGERS
        ),
    }


def build_board_listing(board: DataFrame) -> DataFrame:
    """List the whole board in display order. Train numbers sort as text, and nulls come last."""
    return sort_and_number_rows(board, _display_order())


def board_for_line(board: DataFrame, line_code: str = labels.ALL_LINES) -> DataFrame:
    """Return the display columns for one line or all lines, in display order."""
    if line_code != labels.ALL_LINES:
        board = board.filter(F.col("line_code") == line_code)
    return (
        board.withColumn(
            "direction_label", F.coalesce(labels.direction_label(), "direction_label")
        )
        .orderBy(*_display_order())
        .select(*_DISPLAY_COLUMNS)
    )


def list_line_choices(board: DataFrame) -> DataFrame:
    """List the lines that have a train on the board."""
    lines = board.select(labels.display_line_code().alias("line_code")).distinct()
    return sort_and_number_rows(lines, ["line_code"]).select(
        "line_code", "list_position"
    )


def flag_anomalies(board: DataFrame) -> DataFrame:
    """List the trains that are stale or lack a line, a destination or a location."""
    flags = {
        "is_stale": is_stale(),
        "missing_line": is_unassigned(),
        "missing_destination": F.isnull(
            labels.null_if_empty("destination_station_code")
        ),
        "location_unavailable": is_unlocated(),
    }
    anomaly_count = sum(F.col(name).cast("int") for name in flags)
    return (
        board.withColumns(flags)
        .select(
            "train_id",
            "line_code",
            "last_seen_at",
            *flags,
            anomaly_count.alias("anomalies")
        )
        .filter("anomalies > 0")
    )


def compute_board_kpis(board: DataFrame) -> DataFrame:
    """Aggregate the board into one row of KPIs. An empty board yields zeros."""
    service_line = F.when(~is_unassigned(), F.col("line_code"))
    return board.agg(
        F.count("*").alias("active_trains"),
        F.count_if(is_stale()).alias("stale_trains"),
        _stale_ratio().alias("stale_share"),
        labels.percent_label(_stale_ratio()).alias("stale_share_label"),
        F.count_distinct(service_line).alias("service_lines_active"),
        F.count_if(is_unassigned()).alias("unassigned_trains"),
    )


def line_summary(board: DataFrame) -> DataFrame:
    """Count trains per line, with the stale percentage formatted for display."""
    return board.groupBy("line_code").agg(
        F.max("line_name").alias("line_name"),
        F.count("*").alias("active_trains"),
        F.count_if(is_stale()).alias("stale_trains"),
        F.max("last_seen_at").alias("last_seen_at"),
        labels.percent_label(_stale_ratio()).alias("stale_pct"),
    )


def route_reliability(board: DataFrame) -> DataFrame:
    """List active and stale counts per line, sorted by line code. Null names default to the code."""
    lines = line_summary(board).withColumn(
        "line_name", F.coalesce("line_name", "line_code")
    )
    return sort_and_number_rows(lines.drop("stale_pct"), ["line_code"])


def line_activity(board: DataFrame) -> DataFrame:
    """Count each line's trains by freshness, location and service. The counts overlap."""
    conditions = {**activity_conditions(), "stale_trains": is_stale()}
    counts = [
        F.count_if(conditions[name]).cast("int").alias(name)
        for name in tables.ACTIVITY_COUNT_COLUMNS
    ]
    return board.groupBy("line_code").agg(
        F.max("line_name").alias("line_name"), *counts
    )


def freshness_summary(
    board: DataFrame, now: Column, latest_event_at: Column
) -> DataFrame:
    """Compute the lag of the board and the latest event at ``now``, in whole seconds.

    The percentiles cover fresh trains only. Few polls fall within the stale threshold, so there
    are few distinct ages and the exact percentile aggregate stays small.
    """

    def round_to_seconds(micros: Column) -> Column:
        return F.coalesce(
            F.round(micros / MICROS_PER_SECOND).cast("bigint"), F.lit(NOT_MEASURED)
        )

    fresh_age = F.when(~is_stale(), F.col("age"))
    return (
        board.withColumn("age", micros_between("last_seen_at", now))
        .agg(
            F.count("*").alias("board_rows"),
            F.count_if(~is_stale()).alias("fresh_rows"),
            F.count_if(is_stale()).alias("stale_rows"),
            round_to_seconds(F.percentile(fresh_age, 0.5)).alias("fresh_p50_seconds"),
            round_to_seconds(F.percentile(fresh_age, 0.95)).alias("fresh_p95_seconds"),
            round_to_seconds(F.min("age")).alias("latest_board_lag_seconds"),
        )
        .withColumn(
            "silver_lag_seconds", round_to_seconds(micros_between(latest_event_at, now))
        )
    )


def _display_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in _DISPLAY_ORDER]


def _stale_ratio() -> Column:
    return F.coalesce(F.try_divide(F.count_if(is_stale()), F.count("*")), F.lit(0.0))
