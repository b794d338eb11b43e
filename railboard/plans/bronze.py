"""The bronze raw log: full responses with their record count and content hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.feeds import FEEDS
from railboard.functions.documents import canonicalize_json_body
from railboard.functions.labels import map_values
from railboard.functions.validity import is_success_status, is_usable_response
from railboard.operators.keyed import first_per_key, last_per_key
from railboard.session import limit_arrow_batch_size

RESPONSE_KEY = ("source_name", "ingestion_batch_id")
RESPONSE_ORDER = ("fetched_at", "ingestion_batch_id")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by key. Duplicates are identical, so bodies need not be compared."""
    return first_per_key(responses, RESPONSE_KEY, ["fetched_at"])


def record_list_name() -> Column:
    """Return the name of the JSON record array for the row's feed, or null for an unknown feed."""
    return map_values("source_name", {feed.name: feed.list_name for feed in FEEDS})


def with_content_metadata(responses: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add ``content_hash`` and ``record_count``, plus ``canonical_text`` if ``keep_text`` is set.

    The hash ignores key order, whitespace and escaping. It is null unless the body is a JSON object.
    """
    limit_arrow_batch_size(responses.sparkSession)
    body = canonicalize_json_body(
        "response_body", record_list_name(), hashed=not keep_text
    )
    content_exprs = ["_body.text AS content_hash"]
    if keep_text:
        content_exprs = [
            "_body.text AS canonical_text",
            "sha2(_body.text, 256) AS content_hash",
        ]
    parsed = responses.withColumn("_body", body)
    return parsed.selectExpr(*responses.columns, *content_exprs, "_body.record_count")


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return metadata for each distinct response, dropping bodies first to avoid shuffling them."""
    columns = ("fetched_at", "response_status", "record_count", "content_hash")
    return deduplicate_responses(
        with_content_metadata(responses).select(*RESPONSE_KEY, *columns)
    )


def to_raw_log_rows(responses: DataFrame) -> DataFrame:
    """Convert responses to raw log rows, keeping failures, unknown feeds and the original bodies."""
    return (
        with_content_metadata(deduplicate_responses(responses))
        .withColumnRenamed("endpoint", "request_url")
        .fillna({"request_params": "{}"})
    )


def is_loadable() -> Column:
    """Return whether a raw log row can be loaded into silver, without reparsing its body."""
    return is_success_status() & F.isnotnull("content_hash")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each feed, regardless of status."""
    return last_per_key(responses, ["source_name"], RESPONSE_ORDER)


def get_latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Return the latest usable response for each feed. This parses every body."""
    return last_per_key(
        responses.filter(is_usable_response()), ["source_name"], RESPONSE_ORDER
    )


def get_latest_snapshots(responses: DataFrame) -> DataFrame:
    """Return each feed's latest response, with the batch id and fetch time of its latest usable one."""
    flagged = responses.withColumn("is_usable", is_usable_response())
    latest = F.max(F.struct(*RESPONSE_ORDER, "response_status", "response_body"))
    latest_usable = F.max(F.when(F.col("is_usable"), F.struct(*RESPONSE_ORDER)))
    return (
        last_per_key(flagged, ["source_name", "is_usable"], RESPONSE_ORDER)
        .groupBy("source_name")
        .agg(latest.alias("newest"), latest_usable.alias("usable"))
        .selectExpr(
            "source_name",
            "newest.ingestion_batch_id",
            "newest.fetched_at",
            "newest.response_status",
            "newest.response_body",
            "usable.ingestion_batch_id AS usable_batch_id",
            "usable.fetched_at AS usable_fetched_at",
        )
    )


def compute_monthly_volumes(raw_log: DataFrame) -> DataFrame:
    """Compute response counts, body bytes and the fetch time range per month of a stored raw log."""
    return raw_log.groupBy("fetch_month").agg(
        F.count("*").alias("responses"),
        F.count_if(~is_success_status()).alias("failed_responses"),
        F.sum(F.zeroifnull(F.octet_length("response_body"))).alias("body_bytes"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
