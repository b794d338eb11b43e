"""Redrive position messages that were dead-lettered because of an invalid header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard import tables
from railboard.feeds import POSITION_FEED
from railboard.functions.fingerprints import with_event_hash
from railboard.jobs import steps
from railboard.operators.broadcasts import prepare_for_skew_join
from railboard.operators.keyed import filter_new_rows, first_per_key
from railboard.plans import envelopes, events
from railboard.session import materialize_as_parquet
from railboard.sources.store import Snapshot, Store

RECOVERED = "recovered"
DUPLICATE = "duplicate"
UNREPAIRABLE = "unrepairable"

_MESSAGE_POSITION_COLUMNS = list(tables.MESSAGE_OFFSET_COLUMNS)


def redrive_dead_letters(store: Store) -> None:
    """Repair dead letters using the header of the first valid message in the same poll.

    Appends any events not already stored and records an outcome for each dead letter. The
    dead-letter table is not modified, and unrepairable messages are retried on the next run.
    """
    with store.load("redrive_dead_letters") as load:
        resolved = load.read(tables.REDRIVE_OUTCOMES).filter(
            F.col("outcome") != UNREPAIRABLE
        )
        dead_letters = filter_new_rows(
            load.read(tables.DEAD_LETTERS), resolved, _MESSAGE_POSITION_COLUMNS
        )
        records = materialize_as_parquet(_repair_records(load, dead_letters))
        added_events = steps.add_events(load, records)
        steps.update_latest_events(load, added_events)

        repaired = with_event_hash(events.with_validity(records))
        recovered = added_events.select(
            *_MESSAGE_POSITION_COLUMNS, F.lit(RECOVERED).alias("outcome")
        )
        fallback_outcome = F.when(F.isnull("event_hash"), UNREPAIRABLE).otherwise(
            DUPLICATE
        )
        outcomes = (
            dead_letters.select(*_MESSAGE_POSITION_COLUMNS, "reason")
            .join(repaired, _MESSAGE_POSITION_COLUMNS, "left")
            .join(recovered, _MESSAGE_POSITION_COLUMNS, "left")
            .withColumn("outcome", F.coalesce("outcome", fallback_outcome))
        )
        load.upsert(tables.REDRIVE_OUTCOMES, outcomes)


def _repair_records(store: Snapshot, dead_letters: DataFrame) -> DataFrame:
    """Backfill ``fetched_at``, the only header field events need from the poll's first valid message."""
    is_position_message = (F.col("feed") == POSITION_FEED.name) & F.isnotnull(
        "message_offset"
    )
    arrival_order = ["appended_at", "partition_num", "message_offset"]
    valid_messages = store.read(tables.BRONZE).filter(is_position_message)
    poll_headers = first_per_key(valid_messages, ["ingestion_batch_id"], arrival_order)
    poll_headers = prepare_for_skew_join(
        poll_headers.selectExpr("ingestion_batch_id AS poll", "fetched_at")
    )
    parsed = envelopes.parse_position_envelopes(dead_letters).drop("fetched_at")
    repaired = parsed.join(poll_headers, F.expr("envelope.ingestion_batch_id = poll"))
    return events.extract_envelope_records(repaired)
