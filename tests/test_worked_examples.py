"""Tests for catalog queries on small inputs with hand-computed results."""

import pyarrow.parquet as pq
import pytest

from railboard.queries.catalog import QUERIES
from railboard.sources.inputs import INPUT_COLUMNS
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    messages,
    poll,
    records,
    make_red_line_network,
    report,
    response,
    train,
    make_train_envelope,
    collect_sorted,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on the red line network and the given rows, assigning sequential report IDs."""
    table_names = ("rail_lines", "rail_stations", "route_circuits")
    network = dict(
        zip(table_names, map(records, make_red_line_network(spark)), strict=True)
    )

    def run_query(name: str, *reports: dict, **table_overrides: list[dict]):
        input_dir = tmp_path_factory.mktemp("tables")
        report_rows = [
            {"report_id": report_id, **row} for report_id, row in enumerate(reports, 1)
        ]
        rows_by_table = network | {"position_reports": report_rows} | table_overrides
        for table, columns in INPUT_COLUMNS.items():
            pq.write_table(
                make_arrow_table(columns, rows_by_table.get(table, [])),
                input_dir / f"{table}.parquet",
            )
        return QUERIES[name](spark, str(input_dir))

    return run_query


@pytest.mark.parametrize(
    ("codes", "name"),
    [([None], "Unassigned / Non-Revenue"), (["UNASSIGNED", ""], "Yard")],
    ids=["no_line", "reported"],
)
def test_queries_agree_when_line_code_collides_with_default(run, codes, name):
    yard_lines = [{"line_code": "UNASSIGNED", "display_name": "Yard"}]
    report_rows = [
        report(f"T{number}", 0, 101, line_code=code)
        for number, code in enumerate(codes)
    ]
    for query in (
        "line_activity",
        "line_summary",
        "route_reliability",
        "line_activity_history",
    ):
        lines_df = run(query, *report_rows, rail_lines=yard_lines)
        assert collect_sorted(lines_df, "line_code", "line_name") == [
            ("UNASSIGNED", name)
        ], query


def test_outage_counts_failures_between_successful_polls(run):
    failures = [poll(60, status=500), response("train_positions", 70, "<html>")]
    outages_df = run(
        "feed_outages", position_responses=[poll(0), poll(45), *failures, poll(91)]
    )
    (outage,) = collect_sorted(outages_df)
    assert outage[:2] == (timestamp_at(45), timestamp_at(91))
    assert collect_sorted(outages_df, "http_errors", "unreadable_responses") == [(1, 1)]


def test_duplicates_are_counted_by_load_hour(run):
    original = report("T", 0, 101)
    late_load = {"loaded_at": timestamp_at(3600)}
    rates_df = run(
        "duplicate_event_rate",
        original,
        original,
        original | late_load | {"car_count": 8},
    )
    assert collect_sorted(rates_df) == [
        (timestamp_at(0), 2, 1, 0, 0.5),
        (timestamp_at(3600), 1, 1, 1, 1.0),
    ]


def test_out_of_order_messages_are_detected_per_key(spark, run):
    key_times = [("A", 10), ("B", 0), ("A", 10), ("A", 4), ("A", 7)]
    rows = records(
        messages(
            spark, *[make_train_envelope(seconds, None) for _, seconds in key_times]
        )
    )
    keyed_rows = [
        row | {"message_key": key}
        for row, (key, _) in zip(rows, key_times, strict=True)
    ]
    out_of_order_df = run("out_of_order_messages", position_messages=keyed_rows)
    assert collect_sorted(out_of_order_df, "message_offset", "behind_seconds") == [
        (3, 6.0),
        (4, 3.0),
    ]


def test_audit_returns_one_row_per_constraint_violation(run):
    snapshot = response("lines", 0, {"Lines": [{"LineCode": "RD"}, {}]})
    empty_tables = {"rail_stations": [], "route_circuits": []}
    duplicates = [report("T", 0, 101)] * 2
    audit_df = run(
        "constraint_audit", *duplicates, reference_responses=[snapshot], **empty_tables
    )
    assert collect_sorted(audit_df) == [
        ("lines", "missing_source", "RD"),
        ("lines", "null_required", "lines0:1"),
        ("train_positions", "duplicate_key", "2"),
    ]


def test_positions_match_routes_as_of_report_time(run):
    def make_routes_response(seconds: int, seq_num: int) -> dict:
        circuits = [{"SeqNum": seq_num, "CircuitId": 101}]
        body = {
            "StandardRoutes": [
                {"LineCode": "RD", "TrackNum": 1, "TrackCircuits": circuits}
            ]
        }
        return response("standard_routes", seconds, body)

    positions = [report("T", seconds, 101) for seconds in (5, 10, 19, 20)]
    snapshots = [make_routes_response(10, 7), make_routes_response(20, 8)]
    matched_df = run(
        "point_in_time_circuit_match", *positions, reference_responses=snapshots
    )
    assert collect_sorted(matched_df, "report_id", "seq_num") == [
        (1, None),
        (2, 7),
        (3, 7),
        (4, 8),
    ]


def test_all_messages_published_to_configured_topics_are_delivered(run):
    polls = [poll(0, train("T", 101), train("U", 102)), poll(10, train("T", 102))]
    delivery_stats_df = run(
        "configured_topic_delivery",
        position_responses=[*polls, polls[0], poll(20, train("T", 103), status=500)],
        reference_responses=[response("lines", 5, {})],
    )
    assert collect_sorted(delivery_stats_df) == [
        ("lines", "net_lines", 1, 1, 1, 1, 1, timestamp_at(5)),
        ("standard_routes", "net_tracks", 1, 0, 0, 0, 0, None),
        ("stations", "net_stops", 1, 0, 0, 0, 0, None),
        ("train_positions", "ops-trains.v2", 3, 3, 2, 3, 2, timestamp_at(10)),
    ]
