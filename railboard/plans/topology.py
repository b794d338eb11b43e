"""Network topology: interchanges, journey times and unmapped circuits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.functions.labels import display_line_code, null_if_empty
from railboard.functions.times import gap_exceeds
from railboard.functions.validity import is_valid_position
from railboard.operators.graphs import (
    find_shortest_paths,
    connected_components,
    find_nearest_origins,
)
from railboard.operators.percentiles import exact_percentiles
from railboard.operators.sequences import with_neighbours
from railboard.plans.movement import sightings
from railboard.plans.network import with_circuit_lines
from railboard.session import checkpoint_dataframe
from railboard.settings import STALE_AFTER_SECONDS

WALK_SECONDS = 120

# Neighbours with less than 1 / STEP_FREQUENCY_DIVISOR of a circuit's transitions count as noise.
STEP_FREQUENCY_DIVISOR = 20

_STATION, _CONCOURSE = "station:", "concourse:"


def find_station_complexes(stations: DataFrame) -> DataFrame:
    """Group stations into interchanges: the connected components of their undirected links."""
    station_codes = stations.select("station_code")
    edges = (
        stations.selectExpr(
            "station_code AS source",
            "explode(array(station_together_1, station_together_2)) AS target",
        )
        .filter("target != ''")
        .join(station_codes.toDF("target"), "target", "left_semi")
    )
    components = connected_components(edges).toDF("station_code", "component")
    component_window = Window.partitionBy(F.coalesce("component", "station_code"))
    return station_codes.join(components, "station_code", "left").select(
        "station_code",
        F.min("station_code").over(component_window).alias("complex_code"),
        F.count("*").over(component_window).alias("platforms"),
    )


def compute_median_leg_times(runs: DataFrame) -> DataFrame:
    """Compute the median ``leg_seconds`` per pair of consecutive stations, across all lines."""
    leg_key = ["from_station_code", "to_station_code"]
    return exact_percentiles(
        runs, leg_key, "run_seconds", {"leg_seconds": 0.5}, bucket_width=1.0
    )


def find_fastest_journeys(
    legs: DataFrame, complexes: DataFrame, walk_seconds: float = WALK_SECONDS
) -> DataFrame:
    """Compute the shortest travel time for all station pairs connected by legs and transfers.

    Walking transfers use one concourse node per interchange instead of an edge per platform pair.
    """

    def node_id(prefix: str, code_column: str) -> Column:
        return F.concat(F.lit(prefix), code_column)

    def extract_station_code(node_column: str) -> Column:
        return F.substr(node_column, F.lit(len(_STATION) + 1))

    source = node_id(_STATION, "from_station_code")
    target = node_id(_STATION, "to_station_code")
    platform = node_id(_STATION, "station_code")
    concourse = node_id(_CONCOURSE, "complex_code")
    interchanges = complexes.filter("platforms > 1")
    edges = (
        legs.select(source, target, "leg_seconds")
        .union(interchanges.select(platform, concourse, F.lit(float(walk_seconds))))
        .union(interchanges.select(concourse, platform, F.lit(0.0)))
    )
    edges = checkpoint_dataframe(edges.toDF("source", "target", "cost"))
    origins = edges.filter(F.col("source").startswith(_STATION)).selectExpr(
        "source AS origin"
    )
    return (
        find_shortest_paths(edges, origins)
        .filter(F.col("node").startswith(_STATION) & F.expr("node != origin"))
        .select(
            extract_station_code("origin").alias("from_station_code"),
            extract_station_code("node").alias("to_station_code"),
            F.col("cost").alias("journey_seconds"),
        )
    )


def summarize_unmapped_circuits(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the valid reports that match no route, by line, circuit and reason."""
    reason = (
        F.when(F.isnull("circuit_lines"), "unknown_circuit")
        .when(F.isnull(null_if_empty("line_code")), "no_line")
        .when(~F.array_contains("circuit_lines", F.col("line_code")), "off_line")
        .when(F.isnull("direction_num"), "no_direction")
    )
    return (
        with_circuit_lines(reports.filter(is_valid_position()), routes)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .groupBy(display_line_code().alias("line_code"), "circuit_id", "reason")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("train_id").alias("trains"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def find_circuit_anchors(
    reports: DataFrame, routes: DataFrame, max_gap_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Find the nearest mapped circuit for each observed circuit that is not on any route.

    Distance is measured in hops over frequently observed circuit transitions.
    """
    train_sightings = with_circuit_lines(sightings(reports), routes)
    unmapped_sightings = with_neighbours(
        train_sightings.withColumn("unlisted", F.isnull("circuit_lines")),
        ["train_id"],
        ["fetched_at"],
        carry=["fetched_at", "circuit_id", "unlisted"],
        keep=F.col("unlisted"),
    )

    def get_transition(neighbour: str, start: str, end: str) -> Column:
        circuit = F.struct(
            F.col(f"{neighbour}.circuit_id"), F.col(f"{neighbour}.unlisted")
        )
        within_max_gap = ~gap_exceeds(start, end, max_gap_seconds)
        return F.when(
            within_max_gap & F.expr(f"{neighbour}.circuit_id != circuit_id"), circuit
        )

    transition_counts = checkpoint_dataframe(
        unmapped_sightings.groupBy(
            "circuit_id",
            get_transition("previous", "previous.fetched_at", "fetched_at").alias(
                "came_from"
            ),
            get_transition("next", "fetched_at", "next.fetched_at").alias("went_to"),
        ).agg(F.count("*").alias("sightings"))
    )
    edges = (
        transition_counts.withColumn("to", F.explode(F.array("came_from", "went_to")))
        .filter("to IS NOT NULL")
        .groupBy("circuit_id", "to")
        .agg(F.sum("sightings").alias("moves"))
        .withColumn("all_moves", F.sum("moves").over(Window.partitionBy("circuit_id")))
        .filter(F.col("moves") * STEP_FREQUENCY_DIVISOR >= F.col("all_moves"))
    )
    anchors = find_nearest_origins(
        edges.selectExpr(
            "to.circuit_id AS source", "circuit_id AS target", "1 AS cost"
        ),
        edges.filter("NOT to.unlisted").selectExpr("to.circuit_id AS origin"),
    ).selectExpr(
        "node AS circuit_id", "int(cost) AS hops", "origin AS anchor_circuit_id"
    )
    totals = transition_counts.groupBy("circuit_id").agg(
        F.sum("sightings").alias("sightings")
    )
    return totals.join(anchors, "circuit_id", "left")
