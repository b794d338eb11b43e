"""Test sketches against exact results, and models against simple baselines on held-out data."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railboard.models.missing_lines import LineClassifier, build_line_features
from railboard.models.movement_anomalies import MovementModel, build_movement_features
from railboard.models.segment_times import SegmentTimeModel
from railboard.models.train_counts import TrainCountModel, build_line_slot_features
from railboard.plans import sketches
from railboard.queries import estimates, service_sql
from railboard.queries.sql_text import DISPLAY_LINE, IS_VALID, floor_timestamp
from railboard.sources.inputs import InputReader
from tests.builders import (
    BASE_TIME,
    make_df,
    records,
    make_red_line_network,
    report,
    reports,
    collect_sorted,
)
from tests.comparison import assert_same_rows, connect_duckdb


def fetch_sql_rows(folder: str, sql: str) -> list[dict]:
    return connect_duckdb(folder).sql(sql).to_arrow_table().to_pylist()


@pytest.mark.parametrize("data_set", ["large", "odd"])
def test_approx_distinct_train_counts_are_within_tolerance(spark, data_sets, data_set):
    sql = f"""
        SELECT coalesce(line, 'all') AS line, coalesce(hour, 'all') AS hour, count(*) AS reports,
               count(DISTINCT train_id) AS trains
        FROM (SELECT train_id, {DISPLAY_LINE} AS line,
                     strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H') AS hour
              FROM position_reports WHERE {IS_VALID}) GROUP BY ROLLUP (line, hour)"""
    exact = {
        (row["line"], row["hour"]): row
        for row in fetch_sql_rows(data_sets[data_set], sql)
    }
    estimated = records(estimates.approx_distinct_trains(spark, data_sets[data_set]))
    assert len(estimated) == len(exact)
    for row in estimated:
        key = row["line_code"], row["period"]
        assert row["scope"] == ["line_hour", "line", "network"][key.count("all")]
        assert row["reports"] == exact[key]["reports"]
        assert row["trains"] == pytest.approx(exact[key]["trains"], rel=0.05, abs=2)


@pytest.mark.parametrize("data_set", ["large", "odd"])
def test_standing_percentile_rank_error_is_within_one_percent(
    spark, data_sets, data_set
):
    sql = f"""SELECT circuit_id, list(seconds_at_location) AS seconds FROM position_reports
              WHERE {IS_VALID} AND seconds_at_location >= 0 GROUP BY 1"""
    exact = {
        row["circuit_id"]: np.array(row["seconds"])
        for row in fetch_sql_rows(data_sets[data_set], sql)
    }
    estimated = records(
        estimates.approx_standing_percentiles(spark, data_sets[data_set])
    )
    assert len(estimated) == len(exact)
    for row in estimated:
        seconds = exact[row["circuit_id"]]
        assert (row["reports"], row["max_seconds"]) == (len(seconds), seconds.max())
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_seconds"]
            assert value in seconds
            assert 100 * (seconds < value).sum() <= (percentile + 1) * len(seconds)
            assert 100 * (seconds <= value).sum() >= (percentile - 1) * len(seconds)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN '000' WHEN id % 300 IN (1, 2, 4) THEN ''
                  WHEN id % 300 = 5 THEN 'light' ELSE string(id) END AS message_key"""
    keyed_df = spark.range(300_000, numPartitions=7).selectExpr(key_expr)
    null_key_df = spark.range(100_000).selectExpr("string(NULL)")
    heavy_hitters = collect_sorted(
        sketches.find_heavy_hitters(keyed_df.union(null_key_df))
    )
    assert heavy_hitters == [
        ("", pytest.approx(3000, abs=1500), 300_000),
        ("000", pytest.approx(100_000, abs=1500), 300_000),
    ]


def test_segment_time_model_outperforms_median_baseline(spark, data_sets):
    runs = fetch_sql_rows(data_sets["medium"], service_sql.SEGMENT_RUNS)
    median = np.median(
        [run["run_seconds"] for run in runs if run["arrived_at"] < BASE_TIME]
    )
    predictions_pdf = estimates.segment_time_model(
        spark, data_sets["medium"]
    ).toPandas()
    assert len(predictions_pdf) == sum(run["departed_at"] >= BASE_TIME for run in runs)
    assert (predictions_pdf.predicted_seconds > 0).all()
    mae = (predictions_pdf.predicted_seconds - predictions_pdf.run_seconds).abs().mean()
    assert mae <= 0.7 * (median - predictions_pdf.run_seconds).abs().mean()


def test_unseen_segments_fall_back_to_length_then_global_estimate(spark):
    schema = "from_station_code string, to_station_code string, planned_circuits int"
    runs = [("A", "B", 3, 30.0), ("B", "C", 9, 90.0), ("B", "C", 9, 90.0)]
    model = SegmentTimeModel.fit(make_df(spark, f"{schema}, run_seconds double", runs))
    departures_df = make_df(
        spark, schema, [("A", "B", 3), ("X", "Y", 3), ("Y", "Z", 50)]
    )
    assert [row[-1] for row in collect_sorted(model.predict(departures_df))] == [
        30,
        30,
        90,
    ]


@pytest.mark.parametrize("data_set", ["large", "odd"])
def test_forecast_rows_include_actual_counts(spark, data_sets, data_set):
    sql = f"""SELECT {floor_timestamp("fetched_at", 300)} AS slot, count(DISTINCT train_id) AS trains,
                     if({IS_VALID}, {DISPLAY_LINE}, NULL) AS line
                     FROM position_reports GROUP BY ALL"""
    counts = Counter(
        {
            (r["slot"], r["line"]): r["trains"]
            for r in fetch_sql_rows(data_sets[data_set], sql)
        }
    )
    slots = sorted({slot for slot, _ in counts})
    lines = sorted(
        {line for slot, line in counts if line is not None and slot < BASE_TIME}
    )
    forecast = collect_sorted(
        estimates.active_trains_forecast(spark, data_sets[data_set])
    )
    assert [row[:4] for row in forecast] == [
        (slot, line, counts[slot, line], counts[slots[index - 1], line])
        for index, slot in enumerate(slots)
        for line in lines
        if slot >= BASE_TIME
    ]
    actual, previous, predicted = np.array([row[2:] for row in forecast]).T
    assert (predicted >= 0).all()
    if data_set == "large":
        assert np.linalg.norm(predicted - actual) < np.linalg.norm(previous - actual)


def test_saved_forecast_model_has_no_leakage_from_current_or_future_slots(
    spark, data_sets, tmp_path
):
    reports_df = InputReader(spark, data_sets["medium"]).reports()
    features_df = build_line_slot_features(reports_df, F.lit(BASE_TIME))
    TrainCountModel.fit(features_df.where(features_df.window_start < BASE_TIME)).save(
        str(tmp_path / "model")
    )
    model = TrainCountModel.load(str(tmp_path / "model"))

    def predict_first_slot(df) -> list[tuple]:
        forecast_df = model.predict(build_line_slot_features(df, F.lit(BASE_TIME)))
        return collect_sorted(
            forecast_df.where(forecast_df.window_start == BASE_TIME), "predicted_trains"
        )

    filtered_df = reports_df.where(
        (reports_df.fetched_at < BASE_TIME) | (reports_df.train_id == "000")
    )
    assert predict_first_slot(reports_df) == predict_first_slot(filtered_df) != []


def test_line_classifier_outperforms_per_circuit_mode_baseline(spark, data_sets):
    sql = f"""SELECT report_id, circuit_id, fetched_at, nullif(line_code, '') AS line
              FROM position_reports WHERE {IS_VALID}
              AND (line IS NULL OR line IN (SELECT line_code FROM rail_lines))"""
    line_counts, holdout = defaultdict(Counter), {}
    for row in fetch_sql_rows(data_sets["medium"], sql):
        if row["fetched_at"] >= BASE_TIME:
            holdout[row["report_id"]] = row
        elif row["line"]:
            line_counts[row["circuit_id"]][row["line"]] += 1
    mode_by_circuit = {
        circuit_id: counts.most_common(1)[0][0]
        for circuit_id, counts in line_counts.items()
    }
    baseline_correct = sum(
        mode_by_circuit.get(row["circuit_id"], "") == row["line"]
        for row in holdout.values()
    )

    predictions = collect_sorted(
        estimates.missing_line_classifier(spark, data_sets["medium"])
    )
    assert [row[:2] for row in predictions] == [
        (key, holdout[key]["line"]) for key in sorted(holdout)
    ]
    assert all(predicted for _, _, predicted in predictions)
    assert (
        sum(actual == predicted for _, actual, predicted in predictions)
        > baseline_correct
    )


def test_saved_line_classifier_handles_nulls_and_unseen_values(spark, tmp_path):
    network = make_red_line_network(spark)
    reports_df = reports(
        spark,
        report("T", 0, 101),
        report("U", 0, 555, line_code=None, train_number="?"),
    )
    features_df = build_line_features(reports_df, network.lines, network.routes)
    LineClassifier.fit(features_df).save(str(tmp_path / "model"))
    predictions_df = LineClassifier.load(str(tmp_path / "model")).predict(features_df)
    lines = collect_sorted(predictions_df, "actual_line_code", "predicted_line_code")
    assert lines == [(None, "RD"), ("RD", "RD")]


def test_flags_only_trips_with_injected_anomalies(spark):
    rng = Random(2)
    normal_trip = [(circuit_id, rng.randrange(5, 15)) for circuit_id in range(20)]
    trips = {f"normal{index}": normal_trip for index in range(20)}
    trips["jump"] = [
        (circuit_id + 40 * (circuit_id > 9), dwell) for circuit_id, dwell in normal_trip
    ]
    trips["backwards"] = [
        (circuit_id + 6 * (circuit_id < 10), dwell) for circuit_id, dwell in normal_trip
    ]
    trips["ghost"] = [*normal_trip[:10], (70, 5), *normal_trip[11:]]
    trips["off route ghost"] = [*normal_trip[:10], (9999, 5), *normal_trip[11:]]
    trips["stop"] = [*normal_trip[:10], (10, 900), *normal_trip[11:]]
    rows = [
        report(train_id, 10 * step, circuit_id, seconds_at_location=dwell)
        for train_id, positions in trips.items()
        for step, (circuit_id, dwell) in enumerate(positions)
    ]
    schema = "line_code string, track_num int, seq_num int, circuit_id bigint, station_code string"
    routes_df = make_df(
        spark, schema, [("RD", 1, index, index, None) for index in range(100)]
    )
    features_df = build_movement_features(reports(spark, *rows), routes_df)
    scored_df = MovementModel.fit(features_df).score_trips(features_df)
    anomalies_df = scored_df.where("is_anomaly")
    assert collect_sorted(
        anomalies_df, "train_id", "jumps", "ghost_positions", "unusual_stops"
    ) == [
        ("backwards", 1, 0, 0),
        ("ghost", 0, 1, 0),
        ("jump", 1, 0, 0),
        ("off route ghost", 0, 1, 0),
        ("stop", 0, 0, 1),
    ]


def test_movement_model_scores_every_trip(spark, data_sets):
    columns = ("train_id", "started_at", "ended_at", "sightings")
    scored_df = estimates.movement_anomaly_model(spark, data_sets["odd"]).select(
        *columns
    )
    sql = f"SELECT {', '.join(columns)} FROM ({service_sql.TRAIN_TRIPS})"
    assert_same_rows(scored_df, connect_duckdb(data_sets["odd"]), sql)
