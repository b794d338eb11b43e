"""Anomaly detection for station visits with unusually long dwell times."""

from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railboard.models.learned_table import TableBackedModel

MIN_VISITS = 5
ANOMALY_SCORE_THRESHOLD = 3.5

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_MIN_SPREAD_SECONDS = 1.0


class DwellModel(TableBackedModel):
    """Median and scaled MAD of dwell time, per station and globally (null ``station_code``)."""

    @classmethod
    def fit(cls, visits: DataFrame, min_visits: int = MIN_VISITS) -> Self:
        """Fit on the output of ``find_station_visits``. The median and MAD are both exact.

        Dwell times are whole seconds, so they are pre-aggregated to a count per value.
        """
        group_cols = ["station_code", "dwell_seconds"]
        counts = (
            visits.filter("dwell_seconds >= 0")
            .groupingSets([group_cols, ["dwell_seconds"]], *group_cols)
            .agg(F.count("*").alias("visits"))
        )
        station_window = Window.partitionBy("station_code")
        median = F.percentile("dwell_seconds", 0.5, F.col("visits")).over(
            station_window
        )
        mad = F.percentile(
            F.expr("abs(dwell_seconds - usual_seconds)"), 0.5, F.col("visits")
        )
        spread = F.greatest(mad * _MAD_TO_SIGMA, F.lit(_MIN_SPREAD_SECONDS))
        return cls(
            counts.withColumn("usual_seconds", median)
            .groupBy("station_code", "usual_seconds")
            .agg(spread.alias("spread_seconds"), F.sum("visits").alias("visits"))
            .filter(F.isnull("station_code") | (F.col("visits") >= min_visits))
        )

    def score(
        self, visits: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
    ) -> DataFrame:
        """Score visits with a dwell time. Stations with too few visits use the global baseline."""
        baseline = "struct(usual_seconds, spread_seconds) AS baseline"
        station_baselines = self._lookup(
            "station_code IS NOT NULL", "station_code", baseline
        )
        global_baseline = (
            self.parameters.filter("station_code IS NULL").selectExpr(baseline).scalar()
        )
        return (
            visits.filter("dwell_seconds >= 0")
            .join(station_baselines, "station_code", "left")
            .withColumn("baseline", F.coalesce("baseline", global_baseline))
            .select(
                "train_id", "arrived_at", "station_code", "dwell_seconds", "baseline.*"
            )
            .withColumn(
                "score", F.expr("(dwell_seconds - usual_seconds) / spread_seconds")
            )
            .withColumn(
                "is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False))
            )
        )
