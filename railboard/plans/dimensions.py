"""Line, station and route dimensions, flattened from feed snapshots."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard import feeds, tables
from railboard.functions.documents import with_json_object
from railboard.functions.validity import is_success_status, is_usable_response
from railboard.operators.keyed import last_per_key
from railboard.operators.sequences import with_neighbours
from railboard.operators.spans import join_spans
from railboard.plans.bronze import RESPONSE_ORDER
from railboard.plans.network import match_circuits

# Orders snapshots from oldest to newest. Imported rows have no timestamp, so they sort as oldest.
_SNAPSHOT_ORDER = ("fetched_at", "source_batch_id", *tables.MESSAGE_OFFSET_COLUMNS)


class Dimension(NamedTuple):
    """Mapping from a feed to a dimension table. Records with a null in ``required`` are rejected."""

    feed: feeds.Feed
    fields: Sequence[feeds.Field]
    table: tables.Table
    required: Sequence[str]


LINE_DIMENSION = Dimension(
    feeds.LINE_FEED, feeds.LINE_FIELDS, tables.LINES, ("line_code",)
)
STATION_DIMENSION = Dimension(
    feeds.STATION_FEED,
    feeds.STATION_FIELDS,
    tables.STATIONS,
    ("station_code", "station_name"),
)
ROUTE_DIMENSION = Dimension(
    feeds.ROUTE_FEED, feeds.ROUTE_FIELDS, tables.ROUTES, tables.ROUTES.key
)
DIMENSIONS = (LINE_DIMENSION, STATION_DIMENSION, ROUTE_DIMENSION)


def flatten_snapshots(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Flatten the successful snapshots of a dimension's feed into rows of its table.

    ``record_position`` locates the record in its snapshot: one index, or two for a circuit
    within a route. Each row also has lineage columns identifying its source snapshot.
    """
    feed = dimension.feed
    feed_snapshots = snapshots.filter(
        is_success_status() & (F.col("source_name") == feed.name)
    )
    lineage = [name for name in dimension.table.lineage if name in snapshots.columns]
    records = with_json_object(
        feed_snapshots, "body", "response_body", feed.body_schema
    ).selectExpr(
        "source_name",
        "ingestion_batch_id AS source_batch_id",
        *lineage,
        f"posexplode(body.{feed.list_name}) AS (index, record)",
    )
    rows = records.selectExpr(
        "*",
        "array(index) AS record_position",
        *feeds.select_expressions("record", dimension.fields),
    )
    if dimension is ROUTE_DIMENSION:
        rows = _explode_circuits(rows)
    return rows.select(
        *dimension.table.columns, *lineage, "source_name", "record_position"
    )


def _explode_circuits(routes: DataFrame) -> DataFrame:
    circuits = F.posexplode(f"record.{feeds.CIRCUIT_LIST}").alias(
        "circuit_index", "circuit"
    )
    return (
        routes.select("*", circuits)
        .selectExpr("*", *feeds.select_expressions("circuit", feeds.CIRCUIT_FIELDS))
        .withColumn("record_position", F.array("index", "circuit_index"))
    )


def filter_accepted_records(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the records whose required columns are all non-null."""
    return records.filter(_has_required_values(dimension))


def get_rejected_records(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the records missing a required value, deduplicated and serialized as JSON."""
    record_json = F.to_json(
        F.struct(*dimension.table.columns), {"ignoreNullFields": "false"}
    )
    rejected = records.filter(~_has_required_values(dimension))
    return rejected.groupBy(*tables.REJECTED_RECORDS.key).agg(
        F.max(record_json).alias("record")
    )


def get_latest_records(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest accepted record per key, by snapshot order and then record position."""
    order = [name for name in _SNAPSHOT_ORDER if name in records.columns]
    accepted = filter_accepted_records(records, dimension)
    return last_per_key(accepted, dimension.table.key, [*order, "record_position"])


def upsert_dimension(
    existing: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert records into an existing dimension.

    A record replaces a row entirely, nulls included, unless the row is from a newer snapshot.
    Rows are never deleted, since old events may still reference a closed station or line.
    """
    return get_latest_records(
        existing.unionByName(updates, allowMissingColumns=True), dimension
    )


def build_load_lineage(
    existing: DataFrame,
    dimension: Dimension,
    responses: DataFrame,
    overdue_before: Column,
) -> DataFrame:
    """Return each dimension row's load time and, if known, its source snapshot's fetch time."""
    sources = (
        responses.filter(F.col("source_name") == dimension.feed.name)
        .groupBy(F.col("ingestion_batch_id").alias("source_batch_id"))
        .agg(F.min("fetched_at").alias("source_fetched_at"))
    )
    return existing.join(sources, "source_batch_id", "left").select(
        F.lit(dimension.feed.name).alias("feed"),
        F.concat_ws(":", *dimension.table.key).alias("row_ref"),
        "source_batch_id",
        "loaded_at",
        "source_fetched_at",
        (F.col("loaded_at") < overdue_before).eqNullSafe(True).alias("is_overdue"),
    )


def build_station_versions(responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of station names and coordinates, which the dimension overwrites."""
    tracked_columns = ("station_name", "lat", "lon")
    order = ("fetched_at", "source_batch_id")
    records = _get_deduplicated_snapshot_records(responses, STATION_DIMENSION)
    changes = with_neighbours(
        records.select("station_code", *order, *tracked_columns),
        ["station_code"],
        order,
        carry=tracked_columns,
        keep=~F.struct(*tracked_columns).eqNullSafe(F.col("previous")),
    )
    station_window = Window.partitionBy("station_code").orderBy(*order)
    return changes.select(
        "station_code",
        F.row_number().over(station_window).alias("version"),
        *tracked_columns,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(station_window).alias("valid_to"),
    )


def match_circuits_as_of(positions: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each position to the route snapshot that was valid at its fetch time.

    Adds ``route_batch_id``, null before the first snapshot, and the columns of ``match_circuits``.
    """
    snapshots = responses.filter(F.col("source_name") == feeds.ROUTE_FEED.name)
    validity_intervals = with_neighbours(
        snapshots.filter(is_usable_response()).select(*RESPONSE_ORDER).distinct(),
        [],
        RESPONSE_ORDER,
        carry=["fetched_at"],
    ).selectExpr(
        "ingestion_batch_id AS route_batch_id",
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
    )
    routes = _get_deduplicated_snapshot_records(snapshots, ROUTE_DIMENSION)
    return match_circuits(
        join_spans(positions, "fetched_at", validity_intervals, "left"),
        routes.withColumnRenamed("source_batch_id", "route_batch_id"),
        also_on=["route_batch_id"],
    )


def _get_deduplicated_snapshot_records(
    responses: DataFrame, dimension: Dimension
) -> DataFrame:
    records = filter_accepted_records(
        flatten_snapshots(responses, dimension), dimension
    )
    return last_per_key(
        records, ["source_batch_id", *dimension.table.key], ["record_position"]
    )


def _has_required_values(dimension: Dimension) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in dimension.required))
