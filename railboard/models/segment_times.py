"""Prediction of a departing train's running time to the next station."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.models.learned_table import TableBackedModel

# Weight of the prior (the median for legs of the same length), as a pseudo-count of runs.
_PRIOR_WEIGHT = 0.5

_LEG_KEY = ["from_station_code", "to_station_code"]


class SegmentTimeModel(TableBackedModel):
    """Median running times per leg, per leg length in circuits, and overall.

    Medians minimise absolute error and are robust to held trains. Estimates for legs with few runs
    shrink towards the median for their length. Unseen lengths fall back to the overall median.
    """

    @classmethod
    def fit(cls, runs: DataFrame) -> Self:
        """Fit on the output of ``find_segment_runs``."""
        grouped = runs.groupingSets(
            [_LEG_KEY, ["planned_circuits"], []], *_LEG_KEY, "planned_circuits"
        )
        # Round up to 0.1 seconds to reduce cardinality, so the exact median uses little memory.
        median = F.median(F.ceil(F.col("run_seconds") * 10)) / 10
        return cls(grouped.agg(median.alias("seconds"), F.count("*").alias("runs")))

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` from the leg and ``planned_circuits``; null if untrained."""
        leg_medians = self._lookup(
            "from_station_code IS NOT NULL", *_LEG_KEY, "seconds AS by_leg", "runs"
        )
        length_medians = self._lookup(
            "planned_circuits IS NOT NULL", "planned_circuits", "seconds AS by_length"
        )
        overall = self.parameters.filter(
            "from_station_code IS NULL AND planned_circuits IS NULL"
        )
        prior = F.coalesce("by_length", overall.select("seconds").scalar())
        smoothed = (F.expr("by_leg * runs") + prior * _PRIOR_WEIGHT) / (
            F.col("runs") + _PRIOR_WEIGHT
        )
        return (
            departures.join(leg_medians, _LEG_KEY, "left")
            .join(length_medians, "planned_circuits", "left")
            .select(
                *departures.columns,
                F.coalesce(smoothed, prior).alias("predicted_seconds")
            )
        )
