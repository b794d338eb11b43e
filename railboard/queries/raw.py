"""Raw-layer queries: landing, publishing and parsing records before they become events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard import feeds, tables
from railboard.jobs import publish, steps
from railboard.plans import bronze, envelopes
from railboard.queries.workspace import create_store
from railboard.session import new_work_dir, run_concurrently
from railboard.settings import DEFAULT_SETTINGS, Settings
from railboard.sources.inputs import InputReader
from railboard.sources.landing import read_landed_responses, write_landed_responses
from railboard.sources.topics import FileTopicBackend

_REQUEST = ("fetched_at", "response_status", "request_url", "request_params")
_CONTENT = ("record_count", "content_hash")


def landed_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses as JSON Lines, read them back, and store the usable ones separately."""
    landing_dir = new_work_dir(spark, "landing")
    write_landed_responses(InputReader(spark, data_dir).responses(), landing_dir)
    store = create_store(spark)
    with store.load("screen_responses") as load:
        load.append(
            tables.SCREENED_RESPONSES, read_landed_responses(spark, landing_dir)
        )
    return store.read(tables.SCREENED_RESPONSES)


def bronze_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every response into the bronze table with its record count and content hash."""
    bronze_df = _build_raw_log(InputReader(spark, data_dir).responses())
    return bronze_df.select(*bronze.RESPONSE_KEY, *_REQUEST, *_CONTENT)


def bronze_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the bronze position responses by UTC month and compute monthly volumes."""
    return bronze.compute_monthly_volumes(
        _build_raw_log(InputReader(spark, data_dir).position_responses())
    )


def _build_raw_log(responses: DataFrame) -> DataFrame:
    store = create_store(responses.sparkSession)
    with store.load("land_responses") as load:
        steps.land_responses(load, responses)
    return store.read(tables.BRONZE)


def latest_snapshot_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response and the latest usable response for each feed."""
    return bronze.get_latest_snapshots(InputReader(spark, data_dir).responses())


def publish_position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed envelope per train to a file-backed topic and read the topic back."""
    topics = FileTopicBackend(spark, new_work_dir(spark, "topics"))
    publish.publish_positions(topics, InputReader(spark, data_dir).position_responses())
    return _with_headers(topics.read()).select(
        "ingestion_batch_id",
        "record_index",
        "topic",
        "partition_num",
        "message_key",
        *_CONTENT,
        "message_value",
    )


def publish_reference_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one envelope per usable snapshot to file-backed topics and read the topics back."""
    topics = FileTopicBackend(spark, new_work_dir(spark, "topics"))
    publish.publish_snapshots(
        topics, InputReader(spark, data_dir).reference_responses()
    )
    return _with_headers(topics.read()).select(
        "message_key",
        "topic",
        "partition_num",
        *bronze.RESPONSE_KEY,
        *_CONTENT,
        "message_value",
    )


def _with_headers(messages: DataFrame) -> DataFrame:
    header = F.from_json(
        "message_value", f"{feeds.ENVELOPE_HEADER_SCHEMA}, record_index int"
    )
    return messages.withColumn("header", header).select("*", "header.*")


def bronze_position_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid position message into bronze, with the full envelope as its body."""
    parsed_df = envelopes.parse_position_envelopes(
        InputReader(spark, data_dir).position_messages()
    )
    store = create_store(spark)
    with store.load("land_position_messages") as load:
        load.append(tables.BRONZE, envelopes.to_position_log_rows(parsed_df))
    return store.read(tables.BRONZE).select(
        "partition_num",
        "message_offset",
        *_REQUEST,
        "response_body",
        *_CONTENT,
        "ingestion_batch_id",
    )


def bronze_reference_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid snapshot messages into bronze under their source feed and quarantine the rest."""
    parsed_df = envelopes.parse_snapshot_envelopes(
        InputReader(spark, data_dir).reference_messages()
    )
    store = create_store(spark)
    with store.load("land_snapshot_messages") as load:
        run_concurrently(
            spark,
            partial(
                load.append, tables.BRONZE, envelopes.to_snapshot_log_rows(parsed_df)
            ),
            partial(steps.quarantine_messages, load, parsed_df, DEFAULT_SETTINGS),
        )
    return store.read(tables.BRONZE).select(
        *tables.MESSAGE_OFFSET_COLUMNS,
        "source_name",
        *_REQUEST,
        *_CONTENT,
        "ingestion_batch_id",
    )


def position_dead_letters(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid position messages with a rejection reason, or fail in strict mode."""
    parsed_df = envelopes.parse_position_envelopes(
        InputReader(spark, data_dir).position_messages()
    )
    store = create_store(spark)
    with store.load("quarantine_messages") as load:
        steps.quarantine_messages(load, parsed_df, Settings(strict=strict))
    return store.read(tables.DEAD_LETTERS).select(
        "partition_num",
        "message_offset",
        "message_key",
        "message_value",
        "reason",
        "field",
    )


def normalize_envelope_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize envelope timestamp strings to UTC timestamps and a canonical string format."""
    return envelopes.summarize_timestamp_strings(
        InputReader(spark, data_dir).position_messages()
    )
