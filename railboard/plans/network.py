"""Enrich train positions with route, station and line attributes.

Attributes that depend only on the circuit are precomputed on the route table. Positions then
need a single join, which neither drops nor duplicates rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railboard.functions import labels
from railboard.operators.broadcasts import broadcast_by_file_size

# How a position was matched to a route.
EXACT_MATCH = "exact"
FALLBACK_MATCH = "fallback"
NO_MATCH = "none"

LOCATION_COLUMNS = (
    "current_location",
    "current_station_code",
    "current_station_name",
    "next_station_code",
    "next_station_name",
)


class Network(NamedTuple):
    """The three dimension tables."""

    lines: DataFrame
    stations: DataFrame
    routes: DataFrame


def with_adjacent_stations(routes: DataFrame) -> DataFrame:
    """Add each circuit's ``previous_station_code``, ``next_station_code`` and ``next_seq_num``.

    A station is its own previous station. Range frames are used because circuits may share a
    ``seq_num``. The lookahead window sorts descending because Spark rescans an unbounded following
    frame for every row.
    """
    stop = F.when(
        F.isnotnull("station_code"), F.struct("seq_num", "circuit_id", "station_code")
    )
    track_window = Window.partitionBy("line_code", "track_num")
    seq_num = F.col("seq_num").cast("bigint")
    prev_window = track_window.orderBy(seq_num).rangeBetween(
        Window.unboundedPreceding, 0
    )
    next_window = track_window.orderBy(seq_num.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    # Partition by line only, so the grouping by circuit that usually follows needs no new shuffle.
    enriched_routes = routes.repartition("line_code").withColumns(
        {
            "_behind": F.max(stop).over(prev_window),
            "_ahead": F.min(stop).over(next_window),
        }
    )
    return enriched_routes.selectExpr(
        *routes.columns,
        "_behind.station_code AS previous_station_code",
        "_ahead.station_code AS next_station_code",
        "_ahead.seq_num AS next_seq_num",
    )


def match_circuits(
    positions: DataFrame,
    routes: DataFrame,
    columns: Sequence[str] = ("station_code",),
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Add ``match_kind`` and the matched route row's ``track_num``, ``seq_num`` and ``columns``.

    A position matches the first row with its line and circuit on the track for its direction,
    falling back to the first on any track. Without a line, direction or circuit it is unmatched.
    ``also_on`` lists additional join keys.
    """
    join_keys = [*also_on, "line_code", "circuit_id"]
    location = F.struct("track_num", "seq_num", *columns)
    lookup = (
        routes.filter("line_code != ''")
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(location)).alias("_places"))
        .withColumn("_tracks", F.col("_places.track_num"))
    )
    track_index = F.array_position("_tracks", F.col("direction_num"))
    is_exact = track_index > 0
    is_fallback = track_index == 0
    kind = F.when(is_exact, EXACT_MATCH).when(is_fallback, FALLBACK_MATCH)
    index = F.when(is_exact, track_index).when(is_fallback, 1).cast("int")
    return (
        positions.join(broadcast_by_file_size(lookup, routes), join_keys, "left")
        .withColumns(
            {
                "match_kind": kind.otherwise(NO_MATCH),
                "_place": F.try_element_at("_places", index),
            }
        )
        .select("*", "_place.*")
        .drop("_place", "_places", "_tracks")
    )


def with_circuit_lines(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``circuit_lines``: the sorted lines whose routes include the circuit, or null if none."""
    line_codes = F.sort_array(F.collect_set("line_code")).alias("circuit_lines")
    lookup = routes.groupBy("circuit_id").agg(line_codes)
    return positions.join(broadcast_by_file_size(lookup, routes), "circuit_id", "left")


def with_station_names(df: DataFrame, stations: DataFrame, *prefixes: str) -> DataFrame:
    """Add ``<prefix>station_name`` for each ``<prefix>station_code``; null for unknown codes."""
    lookup = stations.filter("station_code != ''").select(
        "station_code", "station_name"
    )
    lookup = broadcast_by_file_size(lookup, stations)
    for prefix in prefixes:
        join_key = f"{prefix}station_code"
        df = df.join(lookup.toDF(join_key, f"{prefix}station_name"), join_key, "left")
    return df


def with_location(
    positions: DataFrame, routes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add ``LOCATION_COLUMNS``, which locate a position relative to the stations on its route."""
    station_code = labels.null_if_empty("station_code")
    locations = with_adjacent_stations(routes).withColumn(
        "current_station_code", F.coalesce(station_code, "previous_station_code")
    )
    locations = with_station_names(locations, stations, "current_", "next_").withColumn(
        "current_location",
        labels.location_label(
            station_code.isNotNull(), "current_station_name", "next_station_name"
        ),
    )
    return match_circuits(positions, locations, LOCATION_COLUMNS).fillna(
        {"current_location": labels.LOCATION_UNAVAILABLE}
    )


def with_line(positions: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace ``line_code`` with its display code, and add ``line_name`` and the terminals."""
    lookup = lines.filter("line_code != ''").select(
        "line_code", "display_name", "start_station_code", "end_station_code"
    )
    return (
        positions.join(broadcast_by_file_size(lookup, lines), "line_code", "left")
        .withColumns(
            {
                "line_code": labels.display_line_code(),
                "line_name": labels.display_line_name("display_name"),
            }
        )
        .drop("display_name")
    )


def with_journey(
    positions: DataFrame, lines: DataFrame, stations: DataFrame
) -> DataFrame:
    """Enrich positions with their line, inferred origin, destination name and direction label."""
    origin = labels.opposite_terminal(
        F.col("destination_station_code"),
        F.col("start_station_code"),
        F.col("end_station_code"),
    )
    enriched_positions = with_line(positions, lines).withColumns(
        {"origin_station_code": origin, "direction_label": labels.direction_label()}
    )
    return with_station_names(enriched_positions, stations, "origin_", "destination_")
