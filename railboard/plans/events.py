"""Build typed, hashed, validated and deduplicated position events.

Records arrive in three formats: typed reports, full responses and single-train envelopes. Each has
its own lineage columns, and the sort orders below use whichever of them a table contains.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard import feeds
from railboard.feeds import POSITION_FEED
from railboard.functions.documents import with_json_object
from railboard.functions.fingerprints import EVENT_KEY_COLUMNS, with_event_hash
from railboard.functions.times import instant, utc_date
from railboard.functions.validity import (
    is_success_status,
    is_valid_position,
    validation_error,
)
from railboard.operators.keyed import first_per_key, last_per_key
from railboard.tables import MESSAGE_ARRIVAL_COLUMNS

# Hash polls into a fixed number of buckets so the bucket list stays small enough for a scan filter.
POLL_BUCKET = f"pmod(hash(ingestion_batch_id), {2**18})"

_ARRIVAL_ORDER = ("report_id", "appended_at", "partition_num", "message_offset")
_RECENCY_ORDER = (
    "fetched_at",
    "ingestion_batch_id",
    "record_index",
    "load_number",
    *_ARRIVAL_ORDER,
)


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten successful position responses into one record per train."""
    parsed_responses = with_json_object(
        responses.filter(is_success_status()),
        "body",
        "response_body",
        POSITION_FEED.body_schema,
    )
    records = F.posexplode(f"body.{POSITION_FEED.list_name}").alias(
        "record_index", "record"
    )
    field_exprs = feeds.select_expressions("record", feeds.TRAIN_FIELDS)
    return parsed_responses.select(
        "ingestion_batch_id", "fetched_at", records
    ).selectExpr("ingestion_batch_id", "record_index", "fetched_at", *field_exprs)


def extract_envelope_records(parsed_messages: DataFrame) -> DataFrame:
    """Extract the record from each parsed train envelope. A missing record yields null fields."""
    return parsed_messages.selectExpr(
        *MESSAGE_ARRIVAL_COLUMNS,
        "envelope.ingestion_batch_id",
        "envelope.record_index",
        "fetched_at",
        *feeds.select_expressions("envelope.record", feeds.TRAIN_FIELDS),
    )


def flatten_raw_log(raw_log: DataFrame) -> DataFrame:
    """Flatten a raw position log that contains both full responses and train envelopes."""
    messages = raw_log.filter("message_offset IS NOT NULL")
    parsed = with_json_object(
        messages, "envelope", "response_body", feeds.POSITION_ENVELOPE_SCHEMA
    )
    return flatten_responses(raw_log.filter("message_offset IS NULL")).unionByName(
        extract_envelope_records(parsed), allowMissingColumns=True
    )


def infer_record_format() -> Column:
    """Infer a stored event's source format from its lineage columns."""
    return (
        F.when(F.isnotnull("report_id"), "report")
        .when(F.isnotnull("message_offset"), "envelope")
        .otherwise("response")
    )


def with_validity(records: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``validation_error``. No record is dropped."""
    return records.withColumns(
        {"is_valid": is_valid_position(), "validation_error": validation_error()}
    )


def delivery_order(records: DataFrame) -> list[str]:
    """Return the sort columns for delivery order. Within a load, full responses sort first."""
    lineage = _existing_columns(records, ["load_number", *_ARRIVAL_ORDER])
    is_unique = lineage == ["report_id"]
    return lineage if is_unique else [*lineage, "ingestion_batch_id", "record_index"]


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by event key, keeping the first delivered."""
    return first_per_key(records, EVENT_KEY_COLUMNS, delivery_order(records))


def build_position_events(records: DataFrame) -> DataFrame:
    """Deduplicate, validate and hash records, returning both valid and invalid events."""
    return with_event_hash(with_validity(deduplicate_records(records)))


def compute_poll_time_ranges(df: DataFrame) -> DataFrame:
    """Compute the earliest and latest fetch time per poll and UTC fetch date."""
    return df.groupBy(
        "ingestion_batch_id", utc_date("fetched_at").alias("fetch_date")
    ).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.expr(POLL_BUCKET).alias("poll_bucket"),
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event per train, regardless of its age or later invalid events."""
    valid_events = events.filter(is_valid_position())
    return last_per_key(
        valid_events, ["train_id"], _existing_columns(events, _RECENCY_ORDER)
    )


class PollTimeStats(NamedTuple):
    """Timestamp statistics from one column-pruned scan of reports, inlined as literals.

    Duplicates of an event share a poll, and normally a fetch time. ``may_be_restamped`` is true for
    reports from polls with multiple fetch times, and from the few other polls in the same buckets.
    """

    newest_fetch: Column
    newest_load: Column
    may_be_restamped: Column


def collect_poll_time_stats(reports: DataFrame) -> PollTimeStats:
    """Collect the latest fetch and load times, and identify polls with multiple fetch times."""
    fetch_micros = F.unix_micros("fetched_at")
    polls = reports.groupBy("ingestion_batch_id").agg(
        F.max(fetch_micros).alias("fetched"),
        F.max(F.unix_micros("loaded_at")).alias("loaded"),
        F.when(F.min(fetch_micros) < F.max(fetch_micros), F.expr(POLL_BUCKET)).alias(
            "bucket"
        ),
    )
    *max_times, buckets = polls.agg(
        F.max("fetched"), F.max("loaded"), F.collect_set("bucket")
    ).first()
    return PollTimeStats(
        *map(instant, max_times), in_poll_buckets(buckets, POLL_BUCKET)
    )


def in_poll_buckets(buckets: Sequence[int], bucket_expr: str = "poll_bucket") -> Column:
    """Return whether a row's poll is in ``buckets``. Enables data skipping on a stored column."""
    return (
        F.expr(f"{bucket_expr} IN ({', '.join(map(str, buckets))})")
        if buckets
        else F.lit(False)
    )


def get_latest_events_from_records(
    reports: DataFrame, stats: PollTimeStats | None = None
) -> DataFrame:
    """Compute ``get_latest_events(deduplicate_records(reports))`` without shuffling all history."""
    valid_reports = reports.filter(is_valid_position())
    return get_latest_events(
        filter_latest_event_candidates(
            valid_reports, stats or collect_poll_time_stats(reports)
        )
    )


def filter_latest_event_candidates(
    reports: DataFrame, stats: PollTimeStats, since: Column | None = None
) -> DataFrame:
    """Keep candidates for each train's latest valid or invalid event, now or from ``since`` on.

    A single window group limit prunes rows before the shuffle. Recent or possibly restamped reports
    are ranked only against their own duplicates. Of the remaining reports, only those from each
    train's latest poll are kept.
    """
    rank_by_event = stats.may_be_restamped
    if since is not None:
        rank_by_event |= F.col("fetched_at") >= since
    event_key = F.when(rank_by_event, F.struct(*EVENT_KEY_COLUMNS))
    report_id = F.when(rank_by_event, F.col("report_id"))
    rank_window = Window.partitionBy(
        "train_id", is_valid_position(), event_key
    ).orderBy(report_id, F.desc("fetched_at"), F.desc("ingestion_batch_id"))
    ranked = reports.withColumn("_rank", F.rank().over(rank_window))
    return deduplicate_records(ranked.filter("_rank = 1").drop("_rank"))


def latest_fetch_time(df: DataFrame) -> Column:
    """Return the maximum ``fetched_at`` as a scalar subquery."""
    return df.agg(F.max("fetched_at")).scalar()


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name in df.columns]
