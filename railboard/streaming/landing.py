"""Streaming jobs that load or publish responses as they arrive in a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railboard.jobs.batch import load_responses
from railboard.jobs.publish import publish_all
from railboard.settings import DEFAULT_SETTINGS, Settings
from railboard.sources.store import LoadTransaction, Store
from railboard.sources.topics import TopicBackend
from railboard.streaming.sink import Trigger, cached, start_loading


def start_refresh(
    responses: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    refresh_reference: bool = True,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Run the batch refresh on each micro-batch of landed responses, without a message broker."""

    def load_batch(load: LoadTransaction, batch: DataFrame) -> None:
        with cached(batch):
            load_responses(load, batch, settings, refresh_reference)

    return start_loading(responses, store, "refresh", load_batch, checkpoint, trigger)


def start_publisher(
    responses: DataFrame,
    topics: TopicBackend,
    checkpoint: str,
    settings: Settings = DEFAULT_SETTINGS,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish each landed response at least once. Consumers deduplicate redelivered events."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish_all(topics, batch, settings)

    query = responses.writeStream.foreachBatch(publish_batch).options(
        checkpointLocation=checkpoint
    )
    return (query.trigger(**trigger) if trigger else query).start()
