"""Forecasting how many trains each line will report in the next five minutes."""

from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.functions.labels import display_line_code
from railboard.functions.times import MINUTE, period_start, add_seconds
from railboard.functions.validity import is_valid_position
from railboard.operators.spans import join_spans
from railboard.session import checkpoint_dataframe

SLOT_SECONDS = 5 * MINUTE

_FEATURES = ("last_change", "above_recent_mean", "departures_above_usual")
_RECENT_SLOTS = 6
_RIDGE_PENALTY = 0.1


def build_line_slot_features(reports: DataFrame, cutoff_time: Column) -> DataFrame:
    """Count ``trains`` per line in every polled time slot and add lag features.

    Includes lines seen before ``cutoff_time``, each starting from its first slot.
    Each line has one row per slot regardless of traffic, so busy lines do not skew the window.
    """
    is_valid = is_valid_position()
    last_minute = add_seconds("window_start", SLOT_SECONDS - MINUTE)
    counts = checkpoint_dataframe(
        reports.groupBy(
            period_start("fetched_at", SLOT_SECONDS).alias("window_start"),
            F.when(is_valid, display_line_code()).alias("line_code"),
            "train_id",
        )
        .agg(F.max("fetched_at").alias("last_seen_at"))
        .groupBy("window_start", "line_code")
        .agg(
            F.count("*").alias("trains"),
            F.count_if(F.col("last_seen_at") < last_minute).alias("departures"),
        )
    )
    line_spans = (
        counts.filter(F.isnotnull("line_code") & (F.col("window_start") < cutoff_time))
        .groupBy("line_code")
        .agg(F.min("window_start").alias("valid_from"))
        .withColumn("valid_to", F.lit(None).cast("timestamp"))
    )
    line_window = Window.partitionBy("line_code").orderBy("window_start")

    def compute_lagged_deviation(count_col: str) -> Column:
        rolling_mean = F.avg(count_col).over(
            line_window.rowsBetween(-_RECENT_SLOTS, -1)
        )
        return F.zeroifnull(F.lag(count_col).over(line_window) - rolling_mean)

    previous_count = F.lag("trains", 1, 0).over(line_window)
    return (
        join_spans(counts.select("window_start").distinct(), "window_start", line_spans)
        .join(counts, ["window_start", "line_code"], "left")
        .fillna({"trains": 0, "departures": 0})
        .withColumns(
            {
                "previous_trains": previous_count,
                "has_history": F.row_number().over(line_window) > 1,
                "last_change": F.zeroifnull(
                    previous_count - F.lag("trains", 2).over(line_window)
                ),
                "above_recent_mean": compute_lagged_deviation("trains"),
                "departures_above_usual": compute_lagged_deviation("departures"),
            }
        )
        .drop("departures")
    )


class TrainCountModel:
    """Ridge regression on the change in train count between slots, shared by all lines.

    There is no intercept, so the forecast defaults to the previous count when the lag features
    carry little signal.
    """

    def __init__(self, regression: LinearRegressionModel) -> None:
        self.regression = regression

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit on the output of ``build_line_slot_features``. With no history, predict no change."""
        training_df = features.filter("has_history").selectExpr(
            "trains - previous_trains AS label", *_FEATURES
        )
        zero_row = features.sparkSession.range(1).select(
            *[F.lit(0)] * len(training_df.columns)
        )
        ridge = LinearRegression(
            regParam=_RIDGE_PENALTY, fitIntercept=False, solver="normal"
        )
        return cls(ridge.fit(_assemble_features(training_df.union(zero_row))))

    def predict(self, features: DataFrame) -> DataFrame:
        """Compute ``predicted_trains`` for the output of ``build_line_slot_features``.

        Each prediction uses only earlier slots.
        """
        return self.regression.transform(_assemble_features(features)).selectExpr(
            "window_start",
            "line_code",
            "trains",
            "previous_trains",
            "greatest(previous_trains + prediction, 0D) AS predicted_trains",
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(LinearRegressionModel.load(path))


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        df
    )
