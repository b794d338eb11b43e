"""Turn rail position feeds into a live train board, feed health and their history."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railboard import feeds, tables
from railboard.functions.labels import ALL_LINES
from railboard.jobs import archive, batch, monitor, publish, redrive, scorecard, serving
from railboard.plans.board import board_for_line
from railboard.queries.catalog import QUERIES
from railboard.session import build_session
from railboard.settings import DEFAULT_SETTINGS, STALE_AFTER_SECONDS, Settings
from railboard.sources.database import Database
from railboard.sources.inputs import InputReader, stream_reports
from railboard.sources.landing import read_landed_responses
from railboard.sources.store import Store
from railboard.sources.topics import FileTopicBackend, KafkaTopicBackend, TopicBackend
from railboard.streaming.catalog import MESSAGE_VIEWS, REPORT_VIEWS, VIEW_TABLES
from railboard.streaming.delivery import DEFAULT_THRESHOLDS, QualityThresholds
from railboard.streaming.feeds import start_position_stream, start_snapshot_stream
from railboard.streaming.landing import start_publisher, start_refresh
from railboard.streaming.sink import AVAILABLE_NOW_TRIGGER, await_all

_STREAMS = {
    "snapshots": (start_snapshot_stream, feeds.REFERENCE_FEED_NAMES),
    "positions": (start_position_stream, (feeds.POSITION_FEED.name,)),
}


def import_network(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from existing lines, stations and routes."""
    batch.import_network(
        Store(spark, args.store), InputReader(spark, args.input).network()
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load responses through bronze and silver, and rebuild the board and feed health."""
    store = Store(spark, args.store)
    settings = _build_settings(args)
    if args.follow:
        responses = read_landed_responses(spark, args.follow, stream=True)
        streaming_query = start_refresh(
            responses, store, settings, args.refresh_reference, **_stream_options(args)
        )
        await_all([streaming_query])
    else:
        batch.refresh(
            store, _read_responses(spark, args), settings, args.refresh_reference
        )


def poll_once(spark: SparkSession, args: Namespace) -> None:
    """Ingest the latest usable poll into a store, rebuild the board, and exit."""
    batch.poll_once(
        Store(spark, args.store), _read_responses(spark, args), _build_settings(args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a store, including its history tables, from recorded reports and responses."""
    reader = InputReader(spark, args.input)
    batch.backfill(
        Store(spark, args.store),
        reader.reports(),
        reader.responses(),
        _build_settings(args),
    )


def rebuild_events(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all events from the raw positions."""
    batch.rebuild_events(Store(spark, args.store))


def publish_responses(spark: SparkSession, args: Namespace) -> None:
    """Publish the responses of all four feeds to their topics."""
    topics = _build_topics(spark, args)
    settings = _build_settings(args)
    if not args.follow:
        publish.publish_all(topics, _read_responses(spark, args), settings)
    elif args.checkpoint:
        responses = read_landed_responses(spark, args.follow, stream=True)
        await_all(
            [
                start_publisher(
                    responses, topics, settings=settings, **_stream_options(args)
                )
            ]
        )
    else:
        raise SystemExit("publish --follow needs --checkpoint")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Consume the position topic, the snapshot topics or all of them into a store."""
    store = Store(spark, args.store)
    topics = _build_topics(spark, args)
    settings = _build_settings(args)
    queries = []
    for name in [args.only] if args.only else _STREAMS:
        start_stream, feed_names = _STREAMS[name]
        messages = topics.subscribe([settings.topic(feed) for feed in feed_names])
        queries.append(
            start_stream(messages, store, settings, **_stream_options(args, name))
        )
    await_all(queries)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view from typed reports or from the position topic."""
    if (args.view in REPORT_VIEWS) != bool(args.reports):
        raise SystemExit(
            f"--reports is the source of exactly these views: {list(REPORT_VIEWS)}"
        )
    if args.reports:
        start_view = REPORT_VIEWS[args.view]
        source_df = stream_reports(spark, args.reports)
    else:
        start_view = MESSAGE_VIEWS[args.view]
        source_df = _build_topics(spark, args).subscribe([args.topic])
    thresholds = QualityThresholds(
        *(getattr(args, name) for name in QualityThresholds._fields)
    )
    view_kwargs = {
        "quality-alerts": {"limits": thresholds},
        "stale-episodes": {"stale_after_seconds": args.stale_after_seconds},
    }.get(args.view, {})
    await_all(
        [
            start_view(
                source_df,
                Store(spark, args.store),
                **view_kwargs,
                **_stream_options(args, args.view),
            )
        ]
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a store's gold tables to a relational database."""
    serving.export_store(
        Database(spark, args.jdbc_url), Store(spark, args.store), args.since
    )


def archive_events(spark: SparkSession, args: Namespace) -> None:
    """Move completed daily event partitions to the archive."""
    archive.archive_events(Store(spark, args.store))


def sort_poll_index(spark: SparkSession, args: Namespace) -> None:
    """Compact and sort the poll index to keep streaming loads fast."""
    archive.sort_poll_index(Store(spark, args.store))


def redrive_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Repair a store's dead-lettered position messages and append the recovered events."""
    redrive.redrive_dead_letters(Store(spark, args.store))


def update_scorecard(spark: SparkSession, args: Namespace) -> None:
    """Update a store's daily line scorecard from newly loaded reports."""
    scorecard.update_scorecard(
        Store(spark, args.store), InputReader(spark, args.input).reports()
    )


def counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows of a store's five main tables."""
    return monitor.get_row_counts(Store(spark, args.store).snapshot())


def sample(spark: SparkSession, args: Namespace) -> None:
    """Record a store's current row counts and lag metrics for a timed run's report."""
    monitor.record_sample(Store(spark, args.store), args.run_id, args.samples)


def show_board(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a store's passenger-facing train board for one line or all lines."""
    return board_for_line(Store(spark, args.store).read(tables.BOARD), args.line)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a report over a store's board, history tables or events."""
    return serving.REPORTS[args.name](Store(spark, args.store).snapshot())


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over a store's tables."""
    serving.register_views(Store(spark, args.store), tables.CORE_TABLES + VIEW_TABLES)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of input tables."""
    return QUERIES[args.name](spark, args.input, **args.parameters)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.landing:
        return read_landed_responses(spark, args.landing)
    return InputReader(spark, args.input).responses()


def _build_topics(spark: SparkSession, args: Namespace) -> TopicBackend:
    options = _parse_key_value_pairs(args.option)
    if args.kafka:
        return KafkaTopicBackend(spark, args.kafka, options)
    return FileTopicBackend(spark, args.topics, options)


def _stream_options(args: Namespace, stream_name: str = "landing") -> dict:
    return {
        "checkpoint": f"{args.checkpoint}/{stream_name}" if args.checkpoint else None,
        "trigger": (
            AVAILABLE_NOW_TRIGGER
            if args.until_caught_up
            else {"processingTime": args.every}
        ),
    }


def _build_settings(args: Namespace) -> Settings:
    values = {field.name: getattr(args, field.name) for field in fields(Settings)}
    values["topic_names"] = _parse_key_value_pairs(args.topic_names)
    values["topic_partitions"] = {
        feed: int(n)
        for feed, n in _parse_key_value_pairs(args.topic_partitions).items()
    }
    return Settings(**values)


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _add_store_args(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="folder of the store")


def _add_input_args(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder of input tables")


def _add_response_args(parser: ArgumentParser, may_follow: bool = False) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of input tables")
    source_group.add_argument(
        "--landing", help="folder of responses landed as JSON lines"
    )
    if may_follow:
        source_group.add_argument(
            "--follow", help="landing folder whose new files are taken as they come"
        )
        _add_stream_args(parser)


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", help="folder for saved progress; by default in the store"
    )
    parser.add_argument(
        "--every", default="10 seconds", help="time between micro-batches"
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="stop when nothing is left"
    )


def _add_topic_args(parser: ArgumentParser, or_reports: bool = False) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--topics", metavar="FOLDER", help="folder that stands in for a broker"
    )
    if or_reports:
        backend_group.add_argument(
            "--reports", metavar="FOLDER", help="folder in which reports arrive"
        )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="connector option",
    )


def _add_settings_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stale-after-seconds", type=int, help="age above which a train is stale"
    )
    parser.add_argument("--network-name", help="prefix of topic and feed names")
    parser.add_argument(
        "--topic-names", nargs="+", metavar="FEED=NAME", help="topics of feeds"
    )
    parser.add_argument(
        "--topic-partitions", nargs="+", metavar="FEED=N", help="their partitions"
    )
    parser.add_argument("--strict", action="store_true", help="fail on any bad message")
    parser.add_argument(
        "--wall-clock", action="store_true", help="measure age by the time of day"
    )
    parser.set_defaults(**vars(DEFAULT_SETTINGS))


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the whole result, instead of showing it"
    )
    parser.add_argument("--format", default="parquet", help="file format of --output")
    parser.add_argument("--rows", type=int, default=40, help="how many rows to show")


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand uses its handler's docstring as help text."""
    parser = ArgumentParser(prog="railboard", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        for add_group in arg_groups:
            add_group(command)
        return command

    add_feed_args = partial(_add_response_args, may_follow=True)
    add_command("import-network", import_network, _add_input_args, _add_store_args)
    command = add_command(
        "refresh", refresh, add_feed_args, _add_store_args, _add_settings_args
    )
    command.add_argument(
        "--refresh-reference",
        action="store_true",
        help="also load lines, stations and routes",
    )
    add_command(
        "poll-once", poll_once, _add_response_args, _add_store_args, _add_settings_args
    )
    add_command(
        "backfill", backfill, _add_input_args, _add_store_args, _add_settings_args
    )
    add_command("rebuild-events", rebuild_events, _add_store_args)
    add_command(
        "publish", publish_responses, add_feed_args, _add_topic_args, _add_settings_args
    )
    command = add_command(
        "stream",
        stream,
        _add_topic_args,
        _add_store_args,
        _add_stream_args,
        _add_settings_args,
    )
    command.add_argument(
        "--only", choices=_STREAMS, help="run just one of the two streams"
    )
    command = add_command(
        "watch",
        watch,
        partial(_add_topic_args, or_reports=True),
        _add_store_args,
        _add_stream_args,
    )
    command.add_argument("view", choices=REPORT_VIEWS | MESSAGE_VIEWS)
    command.add_argument(
        "--topic", default=DEFAULT_SETTINGS.topic(feeds.POSITION_FEED.name)
    )
    thresholds = DEFAULT_THRESHOLDS._asdict() | {
        "stale_after_seconds": STALE_AFTER_SECONDS
    }
    for name, default in thresholds.items():
        flag = f"--{name.replace('_', '-')}"
        command.add_argument(
            flag, type=type(default), default=default, help=f"{default} by default"
        )
    command = add_command("export", export, _add_store_args)
    command.add_argument("--jdbc-url", required=True)
    command.add_argument(
        "--since", metavar="DATE", help="export history from this UTC date on"
    )
    add_command("archive", archive_events, _add_store_args)
    add_command("sort-poll-index", sort_poll_index, _add_store_args)
    add_command("redrive", redrive_dead_letters, _add_store_args)
    add_command("scorecard", update_scorecard, _add_input_args, _add_store_args)
    add_command("counts", counts, _add_store_args, _add_output_args)
    command = add_command("sample", sample, _add_store_args)
    command.add_argument("--run-id", type=int, required=True)
    command.add_argument(
        "--samples", required=True, help="Parquet folder that collects the samples"
    )
    add_command("board", show_board, _add_store_args, _add_output_args).add_argument(
        "--line", default=ALL_LINES
    )
    add_command("report", report, _add_store_args, _add_output_args).add_argument(
        "name", choices=serving.REPORTS
    )
    add_command("sql", sql, _add_store_args, _add_output_args).add_argument("statement")
    command = add_command("query", query, _add_input_args, _add_output_args)
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="JSON object of the query's own arguments",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("railboard").setLevel(logging.INFO)
    result = args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is None:
        return
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
