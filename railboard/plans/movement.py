"""Train movement: sightings, dwell periods, station visits, segment runs and trips.

Each transformation processes a train's rows in time order. The feed's placeholder ID can cause
heavy data skew, so every step uses the bucketed sequence operators instead of one window per train.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions.times import gap_exceeds, seconds_between
from railboard.functions.validity import is_valid_position
from railboard.operators.keyed import first_per_key
from railboard.operators.sequences import (
    RUN_ID_COLUMNS,
    find_partial_runs,
    with_neighbours,
)
from railboard.plans.events import delivery_order
from railboard.plans.network import with_adjacent_stations, match_circuits
from railboard.settings import STALE_AFTER_SECONDS

MAX_TRIP_GAP_SECONDS = 300
MAX_RUN_SECONDS = 1800
MAX_HANDOVER_CIRCUITS = 3

TRIP_STATE_COLUMNS = ("line_code", "direction_num", "destination_station_code")
VISIT_COLUMNS = (
    "train_id",
    "arrived_at",
    "departed_at",
    "line_code",
    "track_num",
    "seq_num",
    "station_code",
    "sightings",
    "dwell_seconds",
)


def sightings(reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports or events by train and fetch time, keeping the first delivered."""
    valid_reports = reports.filter(is_valid_position())
    # Reports are stored roughly in time order, so sorting by timestamp first is cheaper.
    return first_per_key(
        valid_reports, ["fetched_at", "train_id"], delivery_order(reports)
    )


def is_at_station() -> Column:
    """Return whether a matched position is on a station's circuit, or null if unmatched."""
    return F.col("station_code") != ""


def find_dwell_periods(
    reports: DataFrame,
    routes: DataFrame,
    location_filter: Column,
    route_columns: Sequence[str] = (),
    min_dwell_seconds: int | None = None,
    max_gap_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Find periods in which a train continuously reported the same circuit, line and direction.

    Only periods at locations satisfying ``location_filter`` are returned, with their matched
    ``track_num``, ``seq_num`` and ``route_columns``. All other locations collapse into a single
    null state, which keeps shuffles small.
    """
    train_sightings = sightings(reports)
    return _dwell_periods_from_sightings(
        train_sightings,
        routes,
        location_filter,
        route_columns,
        min_dwell_seconds,
        max_gap_seconds,
    )


def _dwell_periods_from_sightings(
    train_sightings: DataFrame,
    routes: DataFrame,
    location_filter: Column,
    route_columns: Sequence[str],
    min_dwell_seconds: int | None = None,
    max_gap_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    location = F.struct(
        "circuit_id",
        "line_code",
        "direction_num",
        "track_num",
        "seq_num",
        *route_columns,
    )
    dwell_filter = F.isnotnull("place")
    if min_dwell_seconds is not None:
        dwell_filter &= F.col("dwell_seconds") >= min_dwell_seconds
    partial_runs = find_partial_runs(
        match_circuits(train_sightings, routes, route_columns).withColumn(
            "place", F.when(location_filter, location)
        ),
        ["train_id"],
        ["fetched_at"],
        state=["place"],
        measures=[
            F.count("*").alias("sightings"),
            F.max("seconds_at_location").alias("dwell_seconds"),
        ],
        max_gap_seconds=max_gap_seconds,
        keep=dwell_filter,
    )
    return (
        partial_runs.groupBy("train_id", *RUN_ID_COLUMNS, "place")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("sightings").alias("sightings"),
            F.max("dwell_seconds").alias("dwell_seconds"),
        )
        .filter(dwell_filter)
        .select("*", "place.*")
        .drop("place", *RUN_ID_COLUMNS)
    )


def find_station_visits(
    reports: DataFrame, routes: DataFrame, route_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each station visit with its arrival, departure and dwell time."""
    return visits_from_sightings(sightings(reports), routes, route_columns)


def visits_from_sightings(
    train_sightings: DataFrame, routes: DataFrame, route_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the same result as ``find_station_visits`` from precomputed sightings."""
    visits = _dwell_periods_from_sightings(
        train_sightings, routes, is_at_station(), ["station_code", *route_columns]
    )
    renamed = visits.withColumnsRenamed(
        {"started_at": "arrived_at", "ended_at": "departed_at"}
    )
    return renamed.select(*VISIT_COLUMNS, *route_columns)


def find_segment_runs(
    reports: DataFrame, routes: DataFrame, max_run_seconds: int = MAX_RUN_SECONDS
) -> DataFrame:
    """Compute the duration and distance of each run between consecutive stations on a track.

    ``circuits`` is the distance covered; ``planned_circuits`` is the distance expected at departure.
    """
    reaches_next_station = F.expr(
        "next.line_code = line_code AND next.track_num = track_num"
        " AND next.station_code = next_station_code"
    )
    runs = with_neighbours(
        find_station_visits(
            reports,
            with_adjacent_stations(routes),
            ["next_station_code", "next_seq_num"],
        ),
        ["train_id"],
        ["arrived_at"],
        carry=["arrived_at", "line_code", "track_num", "seq_num", "station_code"],
        keep=reaches_next_station
        & ~gap_exceeds("departed_at", "next.arrived_at", max_run_seconds),
    )
    return runs.select(
        "train_id",
        "departed_at",
        "next.arrived_at",
        "line_code",
        "track_num",
        F.col("station_code").alias("from_station_code"),
        F.col("next.station_code").alias("to_station_code"),
        F.expr("next.seq_num - seq_num AS circuits"),
        seconds_between("departed_at", "next.arrived_at").alias("run_seconds"),
        F.expr("next_seq_num - seq_num AS planned_circuits"),
    )


def find_turnarounds(
    visits: DataFrame, max_gap_seconds: int = MAX_RUN_SECONDS
) -> DataFrame:
    """Compute each layover, from arrival at a station to departure on another track of the line."""
    is_turnaround = F.expr(
        "next.line_code = line_code AND next.station_code = station_code"
        " AND next.track_num != track_num"
    )
    return with_neighbours(
        visits,
        ["train_id"],
        ["arrived_at"],
        carry=["arrived_at", "departed_at", "line_code", "track_num", "station_code"],
        keep=is_turnaround
        & ~gap_exceeds("departed_at", "next.arrived_at", max_gap_seconds),
    ).select(
        "train_id",
        "arrived_at",
        "next.departed_at",
        "line_code",
        "station_code",
        seconds_between("arrived_at", "next.departed_at").alias("layover_seconds"),
    )


def find_id_handovers(
    reports: DataFrame,
    routes: DataFrame,
    within_circuits: int = MAX_HANDOVER_CIRCUITS,
    max_gap_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Find where the feed assigned a new ID to a running train, leaving the old ID to go stale.

    A handover is two consecutive session boundaries for the same line, track and train number: one
    ID stops reporting and another starts within ``max_gap_seconds``, at most ``within_circuits``
    circuits ahead.
    """

    def is_session_boundary(start: str, end: str) -> Column:
        return F.coalesce(gap_exceeds(start, end, max_gap_seconds), F.lit(True))

    is_start = is_session_boundary("previous.fetched_at", "fetched_at")
    is_end = is_session_boundary("fetched_at", "next.fetched_at")
    boundaries = with_neighbours(
        sightings(reports),
        ["train_id"],
        ["fetched_at"],
        ["fetched_at"],
        keep=is_start | is_end,
    ).withColumns({"appears": is_start, "vanishes": is_end})
    is_id_change = F.expr("vanishes AND next.appears AND next.train_id != train_id")
    within_distance = F.expr("bigint(next.seq_num) - seq_num").between(
        0, within_circuits
    )
    within_max_gap = ~gap_exceeds("fetched_at", "next.fetched_at", max_gap_seconds)
    return with_neighbours(
        match_circuits(boundaries, routes).filter(
            "train_number != '' AND seq_num IS NOT NULL"
        ),
        ["line_code", "track_num", "train_number"],
        ["fetched_at", "train_id"],
        carry=["fetched_at", "train_id", "seq_num", "appears"],
        keep=is_id_change & within_distance & within_max_gap,
    ).selectExpr(
        "train_id AS old_train_id",
        "fetched_at AS last_seen_at",
        "next.train_id AS new_train_id",
        "next.fetched_at AS first_seen_at",
        "line_code",
        "train_number",
    )


def find_partial_trips(
    train_sightings: DataFrame,
    measures: Sequence[Column],
    max_gap_seconds: int = MAX_TRIP_GAP_SECONDS,
) -> DataFrame:
    """Sessionize sightings, splitting on a long gap or a line, direction or destination change."""
    return find_partial_runs(
        train_sightings,
        ["train_id"],
        ["fetched_at"],
        TRIP_STATE_COLUMNS,
        measures,
        max_gap_seconds,
    )


def trips(
    reports: DataFrame, routes: DataFrame, max_gap_seconds: int = MAX_TRIP_GAP_SECONDS
) -> DataFrame:
    """Return each trip with its time range, distinct circuit count, and first and last station."""
    return trips_from_sightings(sightings(reports), routes, max_gap_seconds)


def trips_from_sightings(
    train_sightings: DataFrame,
    routes: DataFrame,
    max_gap_seconds: int = MAX_TRIP_GAP_SECONDS,
) -> DataFrame:
    """Return the same result as ``trips`` from precomputed sightings."""
    station_stop = F.when(is_at_station(), F.struct("fetched_at", "station_code"))
    measures = [
        F.count("*").alias("sightings"),
        F.collect_set("circuit_id").alias("circuit_ids"),
        F.min(station_stop).alias("first_call"),
        F.max(station_stop).alias("last_call"),
    ]
    distinct_circuits = F.array_distinct(F.flatten(F.collect_set("circuit_ids")))
    return (
        find_partial_trips(
            match_circuits(train_sightings, routes), measures, max_gap_seconds
        )
        .groupBy("train_id", *RUN_ID_COLUMNS, *TRIP_STATE_COLUMNS)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("sightings").alias("sightings"),
            F.size(distinct_circuits).cast("bigint").alias("circuits"),
            F.min("first_call")["station_code"].alias("first_station_code"),
            F.max("last_call")["station_code"].alias("last_station_code"),
        )
        .select(
            "train_id",
            "started_at",
            "ended_at",
            *TRIP_STATE_COLUMNS,
            "sightings",
            "circuits",
            "first_station_code",
            "last_station_code",
        )
    )
