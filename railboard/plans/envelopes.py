"""Serialize responses into message envelopes for publishing, and parse consumed envelopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard import feeds
from railboard.feeds import POSITION_FEED
from railboard.functions.documents import (
    canonicalize_json_body,
    prevent_filter_pushdown,
    to_sorted_json,
    with_json_object,
)
from railboard.functions.labels import null_if_empty, map_values
from railboard.functions.times import parse_iso_timestamp, utc_text
from railboard.functions.validity import is_success_status
from railboard.operators.keyed import first_per_key
from railboard.plans.bronze import (
    RESPONSE_ORDER,
    record_list_name,
    with_content_metadata,
)
from railboard.session import limit_arrow_batch_size
from railboard.settings import DEFAULT_SETTINGS, Settings
from railboard.tables import MESSAGE_ARRIVAL_COLUMNS, MESSAGE_COLUMNS

# Dead-letter reason codes.
NOT_JSON_OBJECT = "not_json_object"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
UNKNOWN_FEED = "unknown_feed"
BAD_BODY = "bad_body"

# Required envelope fields, in validation order. Only the first missing field is reported.
_REQUIRED_POSITION_FIELDS = (
    "fetched_at",
    "response_status",
    "endpoint",
    "content_hash",
    "ingestion_batch_id",
)
_REQUIRED_SNAPSHOT_FIELDS = (
    "source_name",
    "fetched_at",
    "response_status",
    "endpoint",
    "ingestion_batch_id",
)


def position_messages(
    responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split successful position polls into one message per record, in poll order.

    Records are passed through with nulls and unknown fields intact. Messages are keyed by train id
    to preserve per-train ordering; records without one fall back to the poll's batch id.
    """
    list_name = POSITION_FEED.list_name
    polls = _prepare_for_publishing(responses, [POSITION_FEED.name], "record")
    parsed = with_json_object(
        polls, "body", "canonical_text", f"{list_name} array<string>"
    )
    records = parsed.select(
        "ingestion_batch_id",
        "header",
        F.posexplode(f"body.{list_name}").alias("record_index", "record"),
    )
    payload = F.concat(
        F.lit('"record_index":'),
        F.col("record_index").cast("string"),
        F.lit(',"record":'),
        F.when(F.startswith("record", F.lit("{")), F.col("record")).otherwise("null"),
    )
    return (
        with_json_object(records, "train", "record", "TrainId string")
        .withColumn(
            "message_key",
            F.coalesce(null_if_empty("train.TrainId"), "ingestion_batch_id"),
        )
        .select(
            F.lit(settings.topic(POSITION_FEED.name)).alias("topic"),
            _hash_partition(F.lit(settings.partitions(POSITION_FEED.name))),
            "message_key",
            _build_envelope_json(payload).alias("message_value"),
        )
    )


def build_snapshot_messages(
    responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one message per usable response from the lines, stations and routes feeds."""
    topics = {name: settings.topic(name) for name in feeds.REFERENCE_FEED_NAMES}
    partition_counts = {name: settings.partitions(name) for name in topics}
    payload = F.concat(F.lit('"response_body":'), "canonical_text")
    return (
        _prepare_for_publishing(responses, feeds.REFERENCE_FEED_NAMES, "snapshot")
        .withColumn(
            "message_key", F.concat_ws(":", "source_name", "ingestion_batch_id")
        )
        .select(
            map_values("source_name", topics).alias("topic"),
            _hash_partition(map_values("source_name", partition_counts)),
            "message_key",
            prevent_filter_pushdown(_build_envelope_json(payload)).alias(
                "message_value"
            ),
        )
        .filter("message_value IS NOT NULL")
    )


def _hash_partition(partition_count: Column) -> Column:
    return (
        F.pmod(F.xxhash64("message_key"), partition_count)
        .cast("int")
        .alias("partition_num")
    )


def _prepare_for_publishing(
    responses: DataFrame, feed_names: Sequence[str], payload_kind: str
) -> DataFrame:
    """Deduplicate and sort successful responses, serializing ``header`` once per response."""
    successful = responses.filter(
        is_success_status() & F.col("source_name").isin(*feed_names)
    )
    request_params = F.from_json(
        F.coalesce("request_params", F.lit("{}")), "map<string, string>"
    )
    header = F.struct(
        F.lit(feeds.MESSAGE_VERSION).alias("message_version"),
        "source_name",
        "endpoint",
        request_params.alias("request_params"),
        utc_text("fetched_at").alias("fetched_at"),
        "ingestion_batch_id",
        "response_status",
        "record_count",
        "content_hash",
        F.lit(payload_kind).alias("payload_kind"),
    )
    # Duplicates are identical, so one range shuffle serves both sorting and deduplication.
    range_partitioned = successful.repartitionByRange(*RESPONSE_ORDER)
    deduplicated = first_per_key(
        range_partitioned, [*RESPONSE_ORDER, "source_name"], ["response_status"]
    )
    return with_content_metadata(
        deduplicated.sortWithinPartitions(*RESPONSE_ORDER), keep_text=True
    ).withColumn("header", F.to_json(header, {"ignoreNullFields": "false"}))


def _build_envelope_json(payload_fields: Column) -> Column:
    """Append pre-serialized JSON fields to the header object."""
    header_prefix = F.expr("trim(TRAILING '}' FROM header)")
    return F.concat(header_prefix, F.lit(","), payload_fields, F.lit("}"))


def parse_position_envelopes(messages: DataFrame) -> DataFrame:
    """Parse each message once, adding ``envelope``, ``fetched_at`` and ``fault`` (null if valid)."""
    parsed = _parse_envelopes(messages, feeds.POSITION_ENVELOPE_SCHEMA)
    return parsed.withColumn("fault", _validate_header(_REQUIRED_POSITION_FIELDS))


def parse_snapshot_envelopes(messages: DataFrame) -> DataFrame:
    """Parse messages, adding ``envelope``, ``fetched_at``, ``body`` and ``fault`` (null if valid).

    The feed is taken from the envelope's ``source_name``, regardless of the topic.
    """
    limit_arrow_batch_size(messages.sparkSession)
    body = canonicalize_json_body(
        "message_value", record_list_name(), inside="response_body"
    )
    is_known_feed = F.col("source_name").isin(*feeds.REFERENCE_FEED_NAMES)
    error = (
        _validate_header(_REQUIRED_SNAPSHOT_FIELDS)
        .when(~is_known_feed, _error_struct(UNKNOWN_FEED, "source_name"))
        .when(F.isnull("body.text"), _error_struct(BAD_BODY, "response_body"))
    )
    return (
        _parse_envelopes(messages, feeds.ENVELOPE_HEADER_SCHEMA)
        .withColumn("source_name", F.col("envelope.source_name"))
        .withColumn("body", prevent_filter_pushdown(body))
        .withColumn("fault", error)
    )


def _parse_envelopes(messages: DataFrame, schema: str) -> DataFrame:
    return with_json_object(messages, "envelope", "message_value", schema).withColumn(
        "fetched_at",
        prevent_filter_pushdown(parse_iso_timestamp(F.col("envelope.fetched_at"))),
    )


def _error_struct(reason: str, field: str | None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(field).cast("string").alias("field")
    )


def _validate_header(required_fields: Sequence[str]) -> Column:
    error = F.when(F.isnull("envelope"), _error_struct(NOT_JSON_OBJECT, None))
    for field in required_fields:
        error = error.when(
            F.isnull(f"envelope.{field}"), _error_struct(MISSING_FIELD, field)
        )
    return error.when(
        F.isnull("fetched_at"), _error_struct(BAD_TIMESTAMP, "fetched_at")
    )


def filter_accepted_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation."""
    return parsed.filter("fault IS NULL")


def filter_dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, with ``reason`` and ``field``."""
    return parsed.filter("fault IS NOT NULL").select(*MESSAGE_COLUMNS, "fault.*")


def to_position_log_rows(parsed: DataFrame) -> DataFrame:
    """Convert accepted position messages to raw log rows, storing each envelope as a one-record body."""
    return _to_log_rows(
        parsed,
        F.lit(POSITION_FEED.name).alias("source_name"),
        F.col("message_value").alias("response_body"),
        F.lit(1).alias("record_count"),
        F.col("envelope.content_hash"),
    )


def to_snapshot_log_rows(parsed: DataFrame) -> DataFrame:
    """Convert accepted snapshots to raw log rows.

    The record count and content hash are recomputed because the envelope's values are not trusted.
    """
    return _to_log_rows(
        parsed,
        F.col("source_name"),
        F.col("body.text").alias("response_body"),
        F.col("body.record_count"),
        F.sha2("body.text", 256).alias("content_hash"),
    )


def _to_log_rows(parsed: DataFrame, *content_columns: Column) -> DataFrame:
    return filter_accepted_messages(parsed).select(
        *MESSAGE_ARRIVAL_COLUMNS,
        "envelope.ingestion_batch_id",
        "fetched_at",
        "envelope.response_status",
        F.col("envelope.endpoint").alias("request_url"),
        to_sorted_json(F.col("envelope.request_params")).alias("request_params"),
        *content_columns,
    )


def summarize_timestamp_strings(messages: DataFrame) -> DataFrame:
    """Count messages per raw ``fetched_at`` string, with its parsed timestamp and normalized UTC text."""
    return (
        with_json_object(messages, "envelope", "message_value", "fetched_at string")
        .groupBy(F.col("envelope.fetched_at").alias("fetched_text"))
        .agg(F.count("*").alias("messages"))
        .filter("fetched_text IS NOT NULL")
        .withColumn("fetched_at", parse_iso_timestamp(F.col("fetched_text")))
        .select(
            "fetched_text",
            "fetched_at",
            utc_text("fetched_at").alias("utc_text"),
            "messages",
        )
    )
