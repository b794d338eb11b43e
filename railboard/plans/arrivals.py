"""Arrival time estimates for running trains, based on historical trips from the same position."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railboard.feeds import PLACEHOLDER_TRAIN_ID
from railboard.functions.labels import null_if_empty
from railboard.functions.times import MINUTE, seconds_between
from railboard.operators.broadcasts import broadcast_by_file_size
from railboard.operators.percentiles import exact_percentiles
from railboard.operators.sequences import RUN_ID_COLUMNS
from railboard.operators.spreading import repartition_by_row_count
from railboard.plans import board, events
from railboard.plans.movement import TRIP_STATE_COLUMNS, sightings, find_partial_trips
from railboard.plans.network import Network, match_circuits, with_station_names
from railboard.plans.service import carries_passengers
from railboard.session import materialize_as_parquet


def estimate_arrivals(reports: DataFrame, network: Network) -> DataFrame:
    """Estimate p50 and p90 travel times to upcoming stations for each fresh passenger train.

    Trains are joined to history on ``spot``, a struct of circuit, line, direction and destination.
    Times are measured from the train's last sighting.
    """
    poll_stats = events.collect_poll_time_stats(reports)
    latest_events = events.get_latest_events_from_records(reports, poll_stats).filter(
        carries_passengers()
    )
    running_trains = materialize_as_parquet(
        board.build_train_states(
            latest_events.withColumn(
                "spot", F.struct(*TRIP_STATE_COLUMNS, "circuit_id")
            ),
            poll_stats.newest_fetch,
        )
        .filter(~board.is_stale())
        .select("train_id", "last_seen_at", "spot")
    )
    estimates = exact_percentiles(
        _compute_travel_times(
            _build_trip_sightings(reports, network.routes), running_trains
        ),
        ["spot", "station_code"],
        "seconds",
        {"eta_p50_seconds": 0.5, "eta_p90_seconds": 0.9},
        MINUTE,
        also=[F.sum("occurrences").alias("samples")],
    )
    return with_station_names(
        running_trains.join(estimates, "spot"), network.stations, ""
    ).select(
        "train_id",
        "station_code",
        "station_name",
        "spot.line_code",
        "last_seen_at",
        "samples",
        "eta_p50_seconds",
        "eta_p90_seconds",
    )


def _build_trip_sightings(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Return sightings of non-placeholder trains with their ``trip``, ``spot`` and ``own_station``."""
    train_sightings = sightings(
        reports.filter(F.col("train_id") != PLACEHOLDER_TRAIN_ID)
    )
    sighting = F.struct(
        "fetched_at", "circuit_id", null_if_empty("station_code").alias("own_station")
    )
    partial_trips = find_partial_trips(
        match_circuits(train_sightings, routes),
        [F.collect_list(sighting).alias("seen")],
    )
    return materialize_as_parquet(
        partial_trips.select("*", F.inline("seen")).select(
            F.struct("train_id", *RUN_ID_COLUMNS).alias("trip"),
            F.struct(*TRIP_STATE_COLUMNS, "circuit_id").alias("spot"),
            "fetched_at",
            "own_station",
        )
    )


def _compute_travel_times(
    trip_sightings: DataFrame, running_trains: DataFrame
) -> DataFrame:
    """Compute the time from each sighting to its trip's next stop at every other station.

    Only sightings at a ``spot`` in ``running_trains`` are used as origins. Origins and stops are
    unioned into one timeline per trip and station, to avoid joining each origin to every later stop.
    The row count grows with both history and target spots, so it is computed first to size shuffles.
    """
    stops = trip_sightings.filter("own_station IS NOT NULL").selectExpr(
        "trip", "own_station AS station_code", "fetched_at", "fetched_at AS called_at"
    )
    stop_count = stops.count()
    last_stops = materialize_as_parquet(
        repartition_by_row_count(stops, ["trip", "station_code"], stop_count)
        .groupBy("trip", "station_code")
        .agg(F.max("called_at").alias("last_call"))
    )
    target_spots = broadcast_by_file_size(
        running_trains.select("spot").distinct(), running_trains
    )
    matched_sightings = materialize_as_parquet(
        trip_sightings.join(target_spots, "spot", "left_semi")
    )
    origins = (
        repartition_by_row_count(
            matched_sightings, ["trip"], matched_sightings.count() + last_stops.count()
        )
        .join(last_stops.hint("merge"), "trip")
        .filter("fetched_at < last_call AND NOT station_code <=> own_station")
        .select("trip", "station_code", "fetched_at", "spot")
    )
    origin_count = origins.count()
    timelines = origins.unionByName(stops, allowMissingColumns=True)
    lookahead_window = Window.partitionBy("trip", "station_code").orderBy(
        F.desc("fetched_at")
    )
    samples = (
        repartition_by_row_count(
            timelines, ["trip", "station_code"], origin_count + stop_count
        )
        .withColumn(
            "seconds",
            seconds_between("fetched_at", F.min("called_at").over(lookahead_window)),
        )
        .filter("spot IS NOT NULL")
        .select("spot", "station_code", "seconds")
    )
    return repartition_by_row_count(samples, samples.columns, origin_count)
