"""Streaming data quality checks for invalid, duplicate and late records, and poll completeness."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railboard.functions.fingerprints import EVENT_KEY_COLUMNS
from railboard.functions.times import MINUTE, gap_exceeds, period_number, utc_date
from railboard.functions.validity import is_valid_position
from railboard.jobs import steps
from railboard.operators.broadcasts import (
    broadcast_by_measured_size,
    prepare_for_skew_join,
)
from railboard.operators.spreading import colocate_by_key
from railboard.plans import envelopes
from railboard.plans.events import POLL_BUCKET, in_poll_buckets
from railboard.settings import STALE_AFTER_SECONDS
from railboard.sources.store import LoadTransaction, Snapshot, Store
from railboard.streaming.sink import Trigger, cached, start_loading
from railboard.tables import RECORD_COLUMNS, PartitionColumn, Table, partition_by_date


def _minute_start(minute_number: Column) -> Column:
    return F.timestamp_seconds(minute_number * MINUTE)


DELIVERIES = Table(
    "silver_deliveries",
    {
        **{name: RECORD_COLUMNS[name] for name in EVENT_KEY_COLUMNS},
        "minute": "bigint",
        "is_late": "boolean",
    },
    partition_by=(
        PartitionColumn(
            "load_date", "date", lambda: utc_date(_minute_start(F.col("minute")))
        ),
    ),
)
QUALITY_RATES = Table(
    "gold_quality_rates",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "metric": "string",
        "reports": "bigint",
        "affected": "bigint",
        "rate": "double",
        "is_alert": "boolean",
    },
    key=("window_start", "metric"),
    partition_by=(partition_by_date("window_date", "window_start"),),
)
POLL_RECEIPTS = Table(
    "silver_poll_receipts",
    {
        "ingestion_batch_id": "string",
        "record_index": "int",
        "record_count": "int",
        "fetched_at": "timestamp",
        "appended_at": "timestamp",
        "opened_at": "timestamp",
    },
    partition_by=(partition_by_date("opened_date", "opened_at"),),
)
POLL_STATUS = Table(
    "gold_poll_status",
    {
        "ingestion_batch_id": "string",
        "fetched_at": "timestamp",
        "messages": "bigint",
        "expected_records": "int",
        "received_records": "int",
        "is_complete": "boolean",
        "completed_at": "timestamp",
    },
    lineage={"opened_at": "timestamp", "poll_bucket": "int"},
    key=("ingestion_batch_id",),
    partition_by=POLL_RECEIPTS.partition_by,
    lookup_by="poll_bucket",
)


class QualityThresholds(NamedTuple):
    """Rates above which an alert is raised, measured over a window that slides every minute."""

    invalid_rate: float = 0.05
    duplicate_rate: float = 0.05
    late_rate: float = 0.10
    late_after_seconds: int = STALE_AFTER_SECONDS
    period_minutes: int = 5


DEFAULT_THRESHOLDS = QualityThresholds()


def start_quality_alerts(
    reports: DataFrame,
    store: Store,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query tracking invalid, duplicate and late rates. See ``read_quality_alerts``."""
    load_batch = partial(_load_quality_rates, limits=limits)
    return start_loading(
        reports, store, "quality_alerts", load_batch, checkpoint, trigger
    )


def read_quality_alerts(store: Snapshot) -> DataFrame:
    """Return the windows and metrics whose rate exceeds the threshold."""
    rates = store.read(QUALITY_RATES).select(*QUALITY_RATES.columns)
    return rates.filter("is_alert").drop("is_alert")


def _load_quality_rates(
    load: LoadTransaction, reports: DataFrame, limits: QualityThresholds
) -> None:
    """Append the deliveries and recompute the rates for every window that contains one."""
    deliveries = reports.withColumns(
        {
            "minute": period_number("loaded_at", MINUTE),
            "is_late": gap_exceeds(
                "fetched_at", "loaded_at", limits.late_after_seconds
            ),
        }
    )
    min_minute, max_minute = (
        load.append(DELIVERIES, deliveries)
        .agg(F.min("minute"), F.max("minute"))
        .first()
    )
    if min_minute is None:
        return
    minute_range = (
        min_minute - limits.period_minutes + 1,
        max_minute + limits.period_minutes - 1,
    )
    date_range = [
        utc_date(_minute_start(F.lit(minute).cast("bigint"))) for minute in minute_range
    ]
    deliveries_in_range = load.read(DELIVERIES).filter(
        F.col("load_date").between(*date_range) & F.col("minute").between(*minute_range)
    )
    window_counts = _aggregate_sliding_windows(
        colocate_by_key(deliveries_in_range, "ingestion_batch_id"),
        limits.period_minutes,
    )
    affected_windows = window_counts.filter(
        F.col("start").between(minute_range[0], max_minute)
    )
    load.upsert(QUALITY_RATES, _compute_quality_rates(affected_windows, limits))


def _aggregate_sliding_windows(deliveries: DataFrame, window_minutes: int) -> DataFrame:
    """Count reports and distinct events per sliding window, without exploding the input rows.

    For each minute in which an event was delivered, it counts as distinct only in the windows
    that start after its previous delivery minute.
    """
    sums = [F.sum(name).alias(name) for name in ("reports", "invalid", "late")]
    previous_minute = F.lag("minute").over(
        Window.partitionBy(*EVENT_KEY_COLUMNS).orderBy("minute")
    )
    earliest_start = F.col("minute") - (window_minutes - 1)
    return (
        deliveries.groupBy(*EVENT_KEY_COLUMNS, "minute")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(~is_valid_position()).alias("invalid"),
            F.count_if("is_late").alias("late"),
        )
        .withColumn("first_from", F.greatest(previous_minute + 1, earliest_start))
        .groupBy("minute", "first_from")
        .agg(F.count("*").alias("events"), *sums)
        .withColumn("start", F.explode(F.sequence(earliest_start, "minute")))
        .groupBy("start")
        .agg(F.expr("sum(IF(start >= first_from, events, 0)) AS events"), *sums)
    )


def _compute_quality_rates(
    window_counts: DataFrame, limits: QualityThresholds
) -> DataFrame:
    count_exprs = dict(
        invalid_rate="invalid", duplicate_rate="reports - events", late_rate="late"
    )
    metrics = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.expr(count_expr).alias("affected"),
            F.lit(float(getattr(limits, metric))).alias("limit"),
        )
        for metric, count_expr in count_exprs.items()
    ]
    return (
        window_counts.select(
            _minute_start(F.col("start")).alias("window_start"),
            _minute_start(F.col("start") + limits.period_minutes).alias("window_end"),
            "reports",
            F.inline(F.array(*metrics)),
        )
        .withColumn("rate", F.col("affected") / F.col("reports"))
        .withColumn("is_alert", F.col("rate") > F.col("limit"))
    )


def start_poll_completeness(
    messages: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query tracking whether and when all train messages of each poll have arrived."""
    return start_loading(
        messages, store, "poll_completeness", _load_poll_status, checkpoint, trigger
    )


def _load_poll_status(load: LoadTransaction, messages: DataFrame) -> None:
    """Append receipts, partitioned by their poll's first-seen date, and update poll status."""
    key = list(POLL_STATUS.key)
    headers = envelopes.filter_accepted_messages(
        envelopes.parse_position_envelopes(messages)
    ).select(
        "envelope.ingestion_batch_id",
        "envelope.record_index",
        "envelope.record_count",
        "fetched_at",
        "appended_at",
    )
    with cached(headers) as receipts:
        polls = receipts.groupBy(*key).agg(F.min("appended_at").alias("first_in_batch"))
        poll_ids = broadcast_by_measured_size(polls.select(*key))
        buckets = polls.agg(F.collect_set(F.expr(POLL_BUCKET))).first()[0]
        candidate_polls = load.read(POLL_STATUS).filter(in_poll_buckets(buckets))
        existing_polls = candidate_polls.join(poll_ids, key, "left_semi")
        first_seen = polls.join(existing_polls, key, "left").select(
            *key, F.coalesce("opened_at", "first_in_batch").alias("opened_at")
        )
        new_receipts = receipts.join(prepare_for_skew_join(first_seen), key)
        stored_receipts = steps.append_and_read_affected_groups(
            load, POLL_RECEIPTS, new_receipts, key
        )
    load.upsert(
        POLL_STATUS,
        _compute_poll_status(stored_receipts).withColumn(
            "poll_bucket", F.expr(POLL_BUCKET)
        ),
    )


def _compute_poll_status(receipts: DataFrame) -> DataFrame:
    summary = F.struct(
        "ingestion_batch_id",
        F.min("opened_at").alias("opened_at"),
        F.min("fetched_at").alias("fetched_at"),
        F.count("*").alias("messages"),
        F.zeroifnull(F.max("record_count")).alias("expected_records"),
    )
    polls = receipts.groupBy("ingestion_batch_id").agg(summary.alias("poll"))
    arrivals = receipts.groupBy("ingestion_batch_id", "record_index").agg(
        F.min("appended_at").alias("arrived_at")
    )
    expected_count = F.col("poll.expected_records")
    valid_arrival = F.when(
        F.col("record_index").between(0, expected_count - 1), F.col("arrived_at")
    )
    is_complete = F.count(valid_arrival) >= expected_count
    return (
        arrivals.join(prepare_for_skew_join(polls), "ingestion_batch_id")
        .groupBy("poll")
        .agg(
            F.count(valid_arrival).alias("received_records"),
            is_complete.alias("is_complete"),
            F.when(is_complete, F.max(valid_arrival)).alias("completed_at"),
        )
        .select("poll.*", "*")
    )
