"""Tests for station visits, segment runs, trips and derived metrics, with hand-computed results."""

from pyspark.sql import functions as F

from railboard.plans import movement, topology
from tests.builders import (
    timestamp_at,
    make_df,
    make_red_line_network,
    report,
    reports,
    table,
    collect_sorted,
)

VISIT_SCHEMA = (
    "train_id string, arrived_at timestamp, departed_at timestamp,"
    " line_code string, track_num int, station_code string"
)


def visits(spark, *rows: tuple):
    """Build visits to one station from (train ID, arrival second, departure second, track) rows."""
    visit_rows = [
        (train_id, timestamp_at(start), timestamp_at(end), "RD", track, "A01")
        for train_id, start, end, track in rows
    ]
    return make_df(spark, VISIT_SCHEMA, visit_rows)


def test_visit_spans_midnight_but_splits_on_reporting_gap(spark):
    dwell_by_second = {-45: 5, 0: 50, 45.000001: 95}
    rows = [
        report("T", second, 101, seconds_at_location=dwell)
        for second, dwell in dwell_by_second.items()
    ]
    conflicting_report = report("T", 0, 102)
    visits_df = movement.find_station_visits(
        reports(spark, *rows, conflicting_report), make_red_line_network(spark).routes
    )
    assert collect_sorted(
        visits_df, "arrived_at", "departed_at", "sightings", "dwell_seconds"
    ) == [
        (timestamp_at(-45), timestamp_at(0), 2, 50),
        (timestamp_at(45.000001), timestamp_at(45.000001), 1, 95),
    ]


def test_segment_run_must_reach_adjacent_station_within_time_limit(spark):
    arrivals = {"good": (1800, 103), "slow": (1801, 103), "skips": (60, 104)}
    rows = [
        report(train_id, *position)
        for train_id, end in arrivals.items()
        for position in ((0, 101), end)
    ]
    runs_df = movement.find_segment_runs(
        reports(spark, *rows), make_red_line_network(spark).routes
    )
    assert collect_sorted(runs_df, "train_id", "circuits", "run_seconds") == [
        ("good", 2, 1800.0)
    ]


def test_destination_change_from_null_to_empty_starts_new_trip(spark):
    rows = [
        report("T", 300 * step, circuit)
        for step, circuit in enumerate((101, 102, 101, 103))
    ]
    rows.append(report("T", 910, 105, destination_station_code=""))
    trips_df = movement.trips(
        reports(spark, *rows), make_red_line_network(spark).routes
    )
    columns = (
        "started_at",
        "sightings",
        "circuits",
        "first_station_code",
        "last_station_code",
    )
    assert collect_sorted(trips_df, *columns) == [
        (timestamp_at(0), 4, 3, "A01", "A02"),
        (timestamp_at(910), 1, 1, None, None),
    ]


def test_id_handover_requires_same_train_number_and_small_forward_gap(spark):
    successors = {"1": (10, 102), "2": (46, 102), "3": (10, 100), "4": (10, 105)}
    rows = [report("other", 10, 102, train_number="9")]
    for number, position in successors.items():
        rows.append(report(f"old{number}", 0, 101, train_number=number))
        rows.append(report(f"new{number}", *position, train_number=number))
    handovers_df = movement.find_id_handovers(
        reports(spark, *rows), make_red_line_network(spark).routes
    )
    assert collect_sorted(handovers_df, "old_train_id", "new_train_id") == [
        ("old1", "new1")
    ]


def test_layover_spans_arrival_to_departure_on_opposite_track(spark):
    visits_df = visits(
        spark, ("T", 0, 30, 1), ("T", 90, 150, 2), ("U", 0, 30, 1), ("U", 90, 150, 1)
    )
    assert collect_sorted(
        movement.find_turnarounds(visits_df), "train_id", "layover_seconds"
    ) == [("T", 150.0)]


def test_transitively_linked_platforms_cost_one_transfer(spark):
    links = {"B1": "B2", "B2": "B3", "B3": "gone", "A": "A"}
    stations = [
        dict(station_code=code, station_together_1=link) for code, link in links.items()
    ]
    complexes_df = topology.find_station_complexes(
        table(spark, "rail_stations", stations)
    )
    legs_df = make_df(
        spark,
        "from_station_code string, to_station_code string, leg_seconds double",
        [("A", "B1", 60), ("B3", "C", 30), ("A", "C", 500)],
    )
    journeys_df = topology.find_fastest_journeys(legs_df, complexes_df).filter(
        "from_station_code = 'A'"
    )
    expected = [("B1", 60), ("B2", 180), ("B3", 180), ("C", 210)]
    assert collect_sorted(journeys_df, "to_station_code", "journey_seconds") == expected


def test_visits_for_skewed_train_id_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(20_000).selectExpr(
        "id AS report_id",
        "'000' AS train_id",
        "timestamp_seconds(id * 10) AS fetched_at",
        "'RD' AS line_code",
        "1 AS direction_num",
        "IF(id % 2 = 0, 101, 103) AS circuit_id",
        "0 AS seconds_at_location",
    )
    visits_df = movement.find_station_visits(
        skewed_df, make_red_line_network(session).routes
    )
    partition_sizes = [
        size for _, size in visits_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 6
