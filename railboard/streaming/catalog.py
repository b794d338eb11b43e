"""Registry of streaming views and their output tables, used by the CLI."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railboard.sources.store import Store
from railboard.streaming import delivery, trains
from railboard.tables import ROUTES


def _start_platform_view(reports: DataFrame, store: Store, **pace) -> StreamingQuery:
    return trains.start_platform_view(reports, store.read(ROUTES), store, **pace)


REPORT_VIEWS = {
    "latest-state": trains.start_latest_state,
    "line-minute-counts": trains.start_line_minute_counts,
    "stale-episodes": trains.start_stale_episodes,
    "platforms": _start_platform_view,
    "quality-alerts": delivery.start_quality_alerts,
}
MESSAGE_VIEWS = {
    "events": trains.start_event_stream,
    "poll-completeness": delivery.start_poll_completeness,
}

VIEW_TABLES = (
    trains.LINE_MINUTE_COUNTS,
    trains.PRESENCE_SPANS,
    trains.PLATFORM_CALLS,
    delivery.QUALITY_RATES,
    delivery.POLL_STATUS,
)
