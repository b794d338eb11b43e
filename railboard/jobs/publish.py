"""Publish landed responses to the feed topics."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.functions.times import instant
from railboard.plans.envelopes import position_messages, build_snapshot_messages
from railboard.settings import DEFAULT_SETTINGS, Settings
from railboard.sources.topics import TopicBackend

POLLS_PER_SEND = 100_000


def publish_positions(
    topics: TopicBackend,
    responses: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    polls_per_send: int = POLLS_PER_SEND,
) -> None:
    """Publish one message per train for each successful position poll, in poll order.

    The broker preserves per-key ordering only if a single task sends that key. Polls are therefore
    batched into consecutive time ranges, which bounds task size even when keys are skewed.
    """
    num_batches = math.ceil(responses.count() / polls_per_send)
    boundaries = []
    if probabilities := [i / num_batches for i in range(1, num_batches)]:
        fetch_times = responses.select(F.unix_micros("fetched_at").alias("micros"))
        boundaries = sorted(
            set(
                map(
                    int,
                    fetch_times.approxQuantile(
                        "micros", probabilities, 0.1 / num_batches
                    ),
                )
            )
        )
    for start, end in itertools.pairwise([None, *boundaries, None]):
        start_filter = (
            F.lit(True) if start is None else F.col("fetched_at") > instant(start)
        )
        end_filter = F.lit(True) if end is None else F.col("fetched_at") <= instant(end)
        topics.publish(
            position_messages(responses.filter(start_filter & end_filter), settings)
        )


def publish_snapshots(
    topics: TopicBackend, responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Publish each usable lines, stations or routes response to its feed's topic."""
    topics.publish(build_snapshot_messages(responses, settings))


def publish_all(
    topics: TopicBackend, responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Publish all four feeds, snapshots first so consumers can enrich the positions that follow."""
    publish_snapshots(topics, responses, settings)
    publish_positions(topics, responses, settings)
