"""Queries for position report locations and network topology."""

from pyspark.sql import DataFrame, SparkSession

from railboard import tables
from railboard.plans import dimensions, movement, network, topology
from railboard.session import run_concurrently
from railboard.sources.inputs import InputReader

_MATCH = ("match_kind", "track_num", "seq_num", "station_code")


def circuit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report to a route circuit on its own track, falling back to any track of its line."""
    inputs = InputReader(spark, data_dir)
    return network.match_circuits(inputs.reports(), inputs.routes()).select(
        "report_id", *_MATCH
    )


def point_in_time_circuit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report against the route snapshot in effect at its fetch time."""
    inputs = InputReader(spark, data_dir)
    matched = dimensions.match_circuits_as_of(
        inputs.reports(), inputs.reference_responses()
    )
    return matched.select("report_id", "route_batch_id", *_MATCH)


def route_adjacent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and next station along the track for each route circuit."""
    return network.with_adjacent_stations(InputReader(spark, data_dir).routes()).select(
        *tables.ROUTES.key, "previous_station_code", "next_station_code"
    )


def route_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's location relative to stations: at, between or approaching."""
    inputs = InputReader(spark, data_dir)
    located_reports = network.with_location(
        inputs.reports(), inputs.routes(), inputs.stations()
    )
    return located_reports.select("report_id", *network.LOCATION_COLUMNS)


def journey_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every report with its line name, inferred origin, destination name and direction."""
    inputs = InputReader(spark, data_dir)
    return network.with_journey(
        inputs.reports(), inputs.lines(), inputs.stations()
    ).select(
        "report_id",
        "line_code",
        "line_name",
        "origin_station_code",
        "origin_station_name",
        "destination_station_name",
        "direction_label",
    )


def unmapped_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reports that match no route, by line, circuit and reason."""
    inputs = InputReader(spark, data_dir)
    return topology.summarize_unmapped_circuits(inputs.reports(), inputs.routes())


def unmapped_circuit_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link depot and other unmapped circuits to the nearest route circuit using observed train movements."""
    inputs = InputReader(spark, data_dir)
    return topology.find_circuit_anchors(inputs.reports(), inputs.routes())


def station_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station platforms into interchanges."""
    return topology.find_station_complexes(InputReader(spark, data_dir).stations())


def fastest_journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest journey time for all station pairs from observed runs and interchange transfers."""
    inputs = InputReader(spark, data_dir)
    leg_times, complexes = run_concurrently(
        spark,
        lambda: topology.compute_median_leg_times(
            movement.find_segment_runs(inputs.reports(), inputs.routes())
        ),
        lambda: topology.find_station_complexes(inputs.stations()),
    )
    return topology.find_fastest_journeys(leg_times, complexes)
