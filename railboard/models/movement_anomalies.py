"""Unsupervised detection of trips with anomalous train movement."""

import math
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions.times import seconds_between
from railboard.models.learned_table import TableBackedModel
from railboard.operators.sequences import (
    ADJACENT_OFFSETS,
    RUN_ID_COLUMNS,
    with_neighbours,
)
from railboard.plans.movement import (
    MAX_TRIP_GAP_SECONDS,
    TRIP_STATE_COLUMNS,
    is_at_station,
    sightings,
    find_partial_trips,
)
from railboard.plans.network import match_circuits

# The outlier threshold (upper fence) is the greater of median + _FENCE_WIDTH * (p95 - median)
# and _MIN_FENCE_FACTOR * p95.
_FENCE_WIDTH = 4
_MIN_FENCE_FACTOR = 2
# Minimum number of departures required for a station-specific threshold.
_MIN_STATION_DEPARTURES = 30


def build_movement_features(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the train's implied inbound and outbound speeds for each sighting.

    The ``pace_*`` speeds are in circuits per second, and infinite for a backward move or a track
    change. They are null unless both sightings are on the route and in the same trip. ``stood`` is
    the dwell time, set only on the last sighting before the train leaves a circuit.
    """
    trip_hash = F.xxhash64(F.to_json(F.struct(*TRIP_STATE_COLUMNS)))
    position_cols = ("fetched_at", "trip", "circuit_id", "track_num", "seq_num")
    neighbours_df = with_neighbours(
        match_circuits(sightings(reports), routes).withColumn("trip", trip_hash),
        ["train_id"],
        ["fetched_at"],
        carry=position_cols,
        offsets={**ADJACENT_OFFSETS, "second_last": -2},
    )

    def compute_speed(start: str, end: str) -> Column:
        seconds = seconds_between(f"{start}.fetched_at", f"{end}.fetched_at")
        distance = F.expr(f"bigint({end}.seq_num) - {start}.seq_num")
        is_forward = F.expr(f"{start}.track_num = {end}.track_num") & (distance >= 0)
        within_max_gap = seconds <= MAX_TRIP_GAP_SECONDS
        same_trip = (
            F.expr(f"{start}.trip = trip AND {end}.trip = trip") & within_max_gap
        )
        return F.when(same_trip & is_forward, distance / seconds).when(
            same_trip & ~is_forward, math.inf
        )

    location_type = F.when(is_at_station(), "station").when(
        F.isnotnull("seq_num"), "track"
    )
    return neighbours_df.withColumn("here", F.struct(*position_cols)).select(
        "train_id",
        "fetched_at",
        *TRIP_STATE_COLUMNS,
        "station_code",
        location_type.otherwise("off_route").alias("place"),
        F.expr(
            "IF(next.circuit_id <=> circuit_id, NULL, double(seconds_at_location)) AS stood"
        ),
        compute_speed("previous", "here").alias("pace_in"),
        compute_speed("here", "next").alias("pace_out"),
        compute_speed("previous", "next").alias("pace_skipping_this"),
        compute_speed("second_last", "here").alias("pace_skipping_previous"),
    )


class MovementModel(TableBackedModel):
    """Outlier thresholds for train speed and for dwell time at each location type.

    The thresholds are percentile-based, so anomalies in the training data do not inflate them.
    Three types of anomaly are flagged:

    * ghost position: a sighting inconsistent with its two mutually consistent neighbours;
    * jump: a backward or excessively fast move that is not explained by a ghost position;
    * unusual stop: a dwell time above the threshold for the station or location type.
    """

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit on the output of ``build_movement_features``."""
        observations = features.selectExpr("""stack(3,
                'pace', NULL, nullif(pace_out, 0),
                place, NULL, stood,
                place, station_code, IF(place = 'station', stood, NULL)
            ) AS (subject, station_code, value)""")
        # Round up to hundredths to reduce cardinality, so exact percentiles use little memory.
        quantiles = F.percentile(F.ceil(F.col("value") * 100), [0.5, 0.95])
        median = quantiles[0] / 100
        p95 = quantiles[1] / 100
        threshold = F.greatest(
            median + (p95 - median) * _FENCE_WIDTH, p95 * _MIN_FENCE_FACTOR
        )
        return cls(
            observations.filter((F.col("value") >= 0) & (F.col("value") < math.inf))
            .groupBy("subject", "station_code")
            .agg(threshold.alias("fence"), F.count("*").alias("observations"))
            .filter(
                F.isnull("station_code")
                | (F.col("observations") >= _MIN_STATION_DEPARTURES)
            )
        )

    def score_trips(self, features: DataFrame) -> DataFrame:
        """Count anomalies per trip. ``anomaly_score`` is the number of anomalies per sighting."""
        flags = self._flags()
        stations = self._lookup(
            "station_code IS NOT NULL", "station_code", "fence AS own_fence"
        )
        defaults = self._lookup(
            "station_code IS NULL", "subject AS place", "fence AS usual_fence"
        )
        joined = features.join(stations, "station_code", "left").join(
            defaults, "place", "left"
        )
        counts = [F.count_if(name).alias(name) for name in flags]
        anomaly_count = sum(F.col(name) for name in flags)
        return (
            find_partial_trips(
                joined.withColumns(flags), [F.count("*").alias("sightings"), *counts]
            )
            .groupBy("train_id", *RUN_ID_COLUMNS, *TRIP_STATE_COLUMNS)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *[F.sum(name).alias(name) for name in ("sightings", *flags)],
            )
            .drop(*RUN_ID_COLUMNS)
            .withColumn("anomaly_score", anomaly_count / F.col("sightings"))
            .withColumn("is_anomaly", anomaly_count > 0)
        )

    def _flags(self) -> dict[str, Column]:
        speed_threshold = (
            self.parameters.filter("subject = 'pace'").select("fence").scalar()
        )

        def is_normal(speed_col: str) -> Column:
            return F.coalesce(F.col(speed_col) <= speed_threshold, F.lit(False))

        neighbours_agree = is_normal("pace_skipping_this")
        explained_by_ghost = neighbours_agree | is_normal("pace_skipping_previous")
        return {
            "jumps": (F.col("pace_in") > speed_threshold) & ~explained_by_ghost,
            "ghost_positions": neighbours_agree
            & ~(is_normal("pace_in") & is_normal("pace_out")),
            "unusual_stops": F.col("stood") > F.coalesce("own_fence", "usual_fence"),
        }
