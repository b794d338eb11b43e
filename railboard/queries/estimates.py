"""Sketch and model queries. Models are saved, then applied to data from the training cutoff on, if any."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard import tables
from railboard.functions.times import timestamp_literal
from railboard.models.dwell_times import DwellModel
from railboard.models.missing_lines import LineClassifier, build_line_features
from railboard.models.movement_anomalies import MovementModel, build_movement_features
from railboard.models.segment_times import SegmentTimeModel
from railboard.models.train_counts import TrainCountModel, build_line_slot_features
from railboard.plans import movement, sketches
from railboard.queries.workspace import CUTOVER, upsert_and_read
from railboard.session import checkpoint_dataframe, materialize_as_parquet, new_work_dir
from railboard.sources.inputs import InputReader


def approx_distinct_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct-train sketches per line and hour, and merge them into line and network totals."""
    train_sketches = sketches.build_train_sketches(
        InputReader(spark, data_dir).reports()
    )
    return sketches.estimate_distinct_trains(
        upsert_and_read(tables.TRAIN_SKETCHES, train_sketches)
    )


def approx_standing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time percentiles per circuit across the full history."""
    return sketches.estimate_dwell_percentiles(InputReader(spark, data_dir).reports())


def approx_heavy_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keys in the position topic using bounded memory."""
    return sketches.find_heavy_hitters(
        InputReader(spark, data_dir).table("position_messages")
    )


def segment_time_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: str = CUTOVER,
) -> DataFrame:
    """Predict each departing train's running time to the next station."""
    inputs = InputReader(spark, data_dir)
    runs = materialize_as_parquet(
        movement.find_segment_runs(inputs.reports(), inputs.routes())
    )
    path = model_dir or new_work_dir(spark, "segment-time-model")
    SegmentTimeModel.fit(
        runs.filter(F.col("arrived_at") < timestamp_literal(train_until))
    ).save(path)
    departures = runs.filter(F.col("departed_at") >= timestamp_literal(train_until))
    predictions = SegmentTimeModel.load(spark, path).predict(departures)
    return predictions.drop("arrived_at", "track_num", "circuits", "planned_circuits")


def dwell_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: str = CUTOVER,
) -> DataFrame:
    """Fit a dwell time baseline per station and flag later visits with anomalously long dwell times."""
    inputs = InputReader(spark, data_dir)
    visits = materialize_as_parquet(
        movement.find_station_visits(inputs.reports(), inputs.routes())
    )
    is_training = F.col("arrived_at") < timestamp_literal(train_until)
    path = model_dir or new_work_dir(spark, "dwell-model")
    DwellModel.fit(visits.filter(is_training)).save(path)
    return DwellModel.load(spark, path).score(visits.filter(~is_training))


def active_trains_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: str = CUTOVER,
) -> DataFrame:
    """Forecast how many trains each line will report in the next five minutes."""
    features = checkpoint_dataframe(
        build_line_slot_features(
            InputReader(spark, data_dir).reports(), timestamp_literal(train_until)
        )
    )
    is_training = F.col("window_start") < timestamp_literal(train_until)
    model = TrainCountModel.fit(features.filter(is_training))
    model.save(model_dir or new_work_dir(spark, "train-count-model"))
    return model.predict(features.filter(~is_training))


def missing_line_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: str = CUTOVER,
) -> DataFrame:
    """Predict the line for reports with no line code, and for labelled reports for comparison."""
    inputs = InputReader(spark, data_dir)
    features = build_line_features(inputs.reports(), inputs.lines(), inputs.routes())
    is_training = F.col("fetched_at") < timestamp_literal(train_until)
    holdout = features.filter(~is_training)
    if model := LineClassifier.fit(features.filter(is_training)):
        model.save(model_dir or new_work_dir(spark, "line-classifier"))
        predictions = model.predict(holdout)
    else:
        predictions = holdout.withColumn(
            "predicted_line_code", F.lit(None).cast("string")
        )
    return predictions.select("report_id", "actual_line_code", "predicted_line_code")


def movement_anomaly_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit a movement model on all history and flag trips with position jumps, ghost trains or long stops."""
    inputs = InputReader(spark, data_dir)
    features = materialize_as_parquet(
        build_movement_features(inputs.reports(), inputs.routes())
    )
    path = model_dir or new_work_dir(spark, "movement-model")
    MovementModel.fit(features).save(path)
    return MovementModel.load(spark, path).score_trips(features)
