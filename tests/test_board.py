"""Test train locations, the board and its history against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from railboard.plans import board, bronze, events
from railboard.plans.network import match_circuits, with_location
from railboard.queries.board import current_train_board
from tests.builders import (
    timestamp_at,
    records,
    make_red_line_network,
    report,
    reports,
    response,
    responses,
    collect_sorted,
)


def build_board_at(spark, seconds: float, *rows: dict):
    latest_df = events.get_latest_events_from_records(reports(spark, *rows))
    return board.build_train_board(
        latest_df, make_red_line_network(spark), F.lit(timestamp_at(seconds))
    )


def collect_locations(spark, stations_df, *rows: dict) -> list[tuple]:
    locations_df = with_location(
        reports(spark, *rows), make_red_line_network(spark).routes, stations_df
    )
    columns = (
        "report_id",
        "current_location",
        "current_station_code",
        "next_station_code",
    )
    return [row[1:] for row in collect_sorted(locations_df, *columns)]


def test_resolves_locations_along_track(spark):
    rows = [report("T", 0, circuit_id) for circuit_id in (100, 101, 102, 105, 999)]
    assert collect_locations(spark, make_red_line_network(spark).stations, *rows) == [
        ("Approaching Alpha", None, "A01"),
        ("At Alpha", "A01", "A02"),
        ("Between Alpha and Beta", "A01", "A02"),
        ("Location unavailable", "A03", None),
        ("Location unavailable", None, None),
    ]


def test_location_label_skips_unnamed_station(spark):
    stations_df = make_red_line_network(spark).stations.filter("station_code != 'A01'")
    assert collect_locations(spark, stations_df, report("T", 0, 101)) == [
        ("Approaching Beta", "A01", "A02")
    ]


def test_fallback_match_requires_non_null_direction(spark):
    rows = [
        report("T", 0, 101, direction_num=direction) for direction in (1, 2, 0, None)
    ]
    matched_df = match_circuits(
        reports(spark, *rows), make_red_line_network(spark).routes
    )
    match_kinds = [
        kind for _, kind in collect_sorted(matched_df, "report_id", "match_kind")
    ]
    assert match_kinds == ["exact", "fallback", "fallback", "none"]
    # This filter lets Catalyst rewrite the join as an inner join; the last row must stay unmatched.
    assert collect_sorted(matched_df.filter("seq_num IS NOT NULL"), "report_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_board_labels_known_unknown_and_null_lines(spark):
    board_df = build_board_at(
        spark,
        10,
        report("T1", 0, 101, destination_station_code="A03"),
        report("T2", 0, 999, line_code=None, direction_num=2),
        report("T3", 0, 101, line_code="ZZ"),
    )
    columns = (
        "line_code",
        "line_name",
        "origin_station_name",
        "destination_station_name",
    )
    assert collect_sorted(board_df, "train_id", *columns, "direction_label") == [
        ("T1", "RD", "Red", "Alpha", "Gamma", "Northbound / Eastbound"),
        (
            "T2",
            "UNASSIGNED",
            "Unassigned / Non-Revenue",
            None,
            None,
            "Southbound / Westbound",
        ),
        ("T3", "ZZ", "Unassigned / Non-Revenue", None, None, "Northbound / Eastbound"),
    ]


def test_board_keeps_latest_valid_event_even_when_stale(spark):
    board_df = build_board_at(spark, 86400, report("T", 0, 101), report("T", 10, None))
    assert collect_sorted(board_df, "current_location", "freshness_status") == [
        ("At Alpha", "stale")
    ]


def test_duplicate_with_later_timestamp_does_not_replace_latest_event(spark):
    old_report = report("T", 0, 101)
    latest_report = report("T", 10, 103)
    board_df = build_board_at(
        spark,
        500,
        old_report,
        latest_report,
        dict(old_report, fetched_at=timestamp_at(500)),
    )
    assert collect_sorted(board_df, "current_location", "last_seen_at") == [
        ("At Beta", timestamp_at(10))
    ]


def test_highest_record_index_breaks_ties_within_poll(spark):
    board_df = build_board_at(
        spark, 0, report("T", 0, 103, record_index=1), report("T", 0, 101)
    )
    assert collect_sorted(board_df, "current_location") == [("At Beta",)]


def test_listings_sort_train_numbers_as_strings_with_nulls_last(spark):
    train_numbers = {"a": "9", "b": None, "c": "10", "d": ""}
    rows = [
        report(train_id, 0, 101, train_number=number)
        for train_id, number in train_numbers.items()
    ]
    board_df = build_board_at(spark, 0, *rows, report("e", 0, 101, line_code="BL"))
    assert [
        row["train_id"] for row in records(board.build_board_listing(board_df))
    ] == list("edcab")
    assert [row["train_id"] for row in records(board.board_for_line(board_df))] == list(
        "edcab"
    )
    assert [
        row["train_id"] for row in records(board.board_for_line(board_df, "RD"))
    ] == list("dcab")


def test_lags_are_rounded_to_nearest_second(spark):
    board_df = build_board_at(spark, 0, report("T", 0, 101))
    summary_df = board.freshness_summary(
        board_df, F.lit(timestamp_at(8.5)), F.lit(timestamp_at(0.1))
    )
    assert collect_sorted(summary_df) == [(1, 1, 0, 9, 9, 9, 8)]


def test_clock_and_staleness_threshold_are_configurable(spark, data_sets):
    def collect_statuses(**parameters) -> list[tuple]:
        board_df = current_train_board(
            spark, data_sets["small"], clock=timestamp_at(86400), **parameters
        )
        return collect_sorted(
            board_df.select("refreshed_at", "freshness_status").distinct()
        )

    assert collect_statuses() == [(timestamp_at(86400), "stale")]
    assert collect_statuses(stale_after_seconds=10 * 86400) == [
        (timestamp_at(86400), "fresh")
    ]


def test_finds_latest_usable_snapshot_despite_long_outage(spark):
    failures = [
        response(feed, n, {}, status=503)
        for feed in ("down", "dead")
        for n in range(2, 200)
    ]
    responses_df = responses(
        spark, response("down", 1, {}), response("up", 1, {}), *failures
    )
    assert collect_sorted(
        bronze.get_latest_snapshots(responses_df),
        "ingestion_batch_id",
        "usable_batch_id",
    ) == [
        ("dead199", None),
        ("down199", "down1"),
        ("up1", "up1"),
    ]
