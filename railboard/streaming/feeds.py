"""The two main streams: train positions, and snapshots of lines, stations and routes.

Both can write to the same store concurrently. Neither uses a watermark: late data is not dropped,
and it never overwrites newer data.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railboard import tables
from railboard.feeds import POSITION_FEED, REFERENCE_FEED_NAMES
from railboard.functions.times import instant
from railboard.jobs import steps
from railboard.plans import envelopes
from railboard.plans.bronze import is_loadable
from railboard.plans.events import extract_envelope_records
from railboard.session import run_concurrently
from railboard.settings import DEFAULT_SETTINGS, Settings
from railboard.sources.store import LoadTransaction, Store
from railboard.streaming.intake import IntakeBatch, register_new_messages
from railboard.streaming.sink import Trigger, staged, start_loading


def start_position_stream(
    messages: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Stream train messages into the bronze, event, board, feed health and history tables."""
    load_batch = partial(load_position_messages, settings=settings)
    return start_loading(messages, store, "positions", load_batch, checkpoint, trigger)


def start_snapshot_stream(
    messages: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Stream snapshot messages into bronze and update dimensions, board labels and feed health."""
    load_batch = partial(load_snapshot_messages, settings=settings)
    return start_loading(messages, store, "snapshots", load_batch, checkpoint, trigger)


def load_position_messages(
    load: LoadTransaction, messages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Load one micro-batch of train messages and sample the histories at its latest fetch time."""
    with staged(envelopes.parse_position_envelopes(messages)) as parsed:
        intake = register_new_messages(load, parsed, [POSITION_FEED.name])
        observed_at = instant(intake.observed_micros)
        load.advance_clock(intake.observed_micros)

        def write_train_tables() -> None:
            new_events = steps.add_events(
                load,
                extract_envelope_records(
                    envelopes.filter_accepted_messages(intake.messages)
                ),
            )
            steps.update_latest_events(load, new_events)
            steps.refresh_board(load, settings)
            steps.sample_line_history(load, observed_at, settings)

        def write_feed_tables() -> None:
            bronze_rows = load.append(
                tables.BRONZE, envelopes.to_position_log_rows(intake.messages)
            )
            steps.update_feed_health(load, bronze_rows, settings)
            steps.sample_feed_history(load, observed_at)

        _write(load, intake, settings, write_train_tables, write_feed_tables)


def load_snapshot_messages(
    load: LoadTransaction, messages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Load one micro-batch of snapshots and refresh the board labels. No history is written."""
    with staged(envelopes.parse_snapshot_envelopes(messages)) as parsed:
        intake = register_new_messages(load, parsed, REFERENCE_FEED_NAMES)
        snapshots = envelopes.to_snapshot_log_rows(intake.messages)

        def write_dimensions_and_board() -> None:
            steps.update_dimensions(load, snapshots.filter(is_loadable()))
            steps.refresh_board(load, settings)

        def write_feed_tables() -> None:
            steps.update_feed_health(
                load, load.append(tables.BRONZE, snapshots), settings
            )

        _write(load, intake, settings, write_dimensions_and_board, write_feed_tables)


def _write(
    load: LoadTransaction,
    intake: IntakeBatch,
    settings: Settings,
    *writes: Callable[[], None]
) -> None:
    """Run the writes concurrently if any message was accepted, and quarantine rejected messages."""
    tasks = [] if intake.observed_micros is None else list(writes)
    if intake.rejected:
        tasks.append(
            partial(steps.quarantine_messages, load, intake.messages, settings)
        )
    run_concurrently(load.spark, *tasks)
