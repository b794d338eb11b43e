"""Skew-resistant window operations for keys that may hold a large share of all rows.

A window partitioned by train alone would send the whole history of a placeholder id to one task.
These operators split each key into ordered buckets, process each bucket separately, and then
reconcile the boundaries using one or two rows per bucket. Results match an unbucketed window.

``order`` must be unique within a key and start with the timestamp used for bucketing.
Bucket width does not affect results. When many pollers run concurrently, reduce it with the
session setting ``spark.railboard.bucketSeconds``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railboard.functions.times import MINUTE, gap_exceeds, period_number
from railboard.session import materialize_as_parquet

BUCKET_SECONDS_SETTING = "spark.railboard.bucketSeconds"
DEFAULT_BUCKET_SECONDS = 10 * MINUTE

ADJACENT_OFFSETS = {"previous": -1, "next": 1}

# Together with the keys, these columns identify a run in the output of ``find_partial_runs``.
RUN_ID_COLUMNS = ("run_lane", "run_number")


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    keep: Column | None = None,
    offsets: Mapping[str, int] = ADJACENT_OFFSETS,
) -> DataFrame:
    """Add lag/lead structs of the ``carry`` columns, null where the key has no row at that offset.

    ``offsets`` maps output column names to row offsets. Only rows that satisfy ``keep``, which may
    reference those columns, are returned; most others are filtered out before the second shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    max_offset = max(map(abs, offsets.values()))
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    neighbours = {
        name: F.lead(F.struct(*carry), n).over(bucket_window)
        for name, n in offsets.items()
    }
    has_lag, has_lead = (
        F.lead(F.lit(True), n, False).over(bucket_window)
        for n in (-max_offset, max_offset)
    )
    bucketed = (
        _repartition_and_sort_by_bucket(rows, keys, _time_bucket(rows, order[0]), order)
        .withColumns({**neighbours, "_interior": has_lag & has_lead})
        .filter(~F.col("_interior") | keep)
    )
    # Move boundary rows to the null bucket to resolve their neighbours across buckets.
    return (
        _repartition_and_sort_by_bucket(
            bucketed, keys, F.when(F.col("_interior"), F.col("_bucket")), order
        )
        .withColumns(
            {
                name: F.coalesce(name, neighbour)
                for name, neighbour in neighbours.items()
            }
        )
        .filter(keep)
        .drop("_bucket", "_interior")
    )


def find_partial_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: Sequence[str],
    measures: Sequence[Column],
    max_gap_seconds: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Sessionize consecutive rows into runs with equal ``state`` and no gap over ``max_gap_seconds``.

    Returns one partial run per run and time bucket, with the keys, ``RUN_ID_COLUMNS``, the state,
    ``started_at``, ``ended_at`` and the aggregates in ``measures``. Grouping the result by the keys
    and ``RUN_ID_COLUMNS`` needs no further shuffle. A run that touches no bucket boundary is dropped
    early unless it satisfies ``keep``; the caller must filter the others after grouping.
    """

    def continues_run(start_column: str, end_column: str, window: WindowSpec) -> Column:
        same_state = F.struct(*state).eqNullSafe(F.lag(F.struct(*state)).over(window))
        if max_gap_seconds is None:
            return same_state
        return same_state & ~gap_exceeds(
            F.lag(end_column).over(window), start_column, max_gap_seconds
        )

    time = order[0]
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    starts_run = ~continues_run(time, time, bucket_window)
    closes_bucket = F.isnull(F.lead(time).over(bucket_window))
    time_bounds = [F.min(time).alias("started_at"), F.max(time).alias("ended_at")]
    partial_runs = (
        _repartition_and_sort_by_bucket(rows, keys, _time_bucket(rows, time), order)
        .withColumns({"_starts": starts_run, "_closes_bucket": closes_bucket})
        .withColumn(
            "_piece", F.count_if("_starts").over(_cumulative_frame(bucket_window))
        )
        .groupBy(*keys, "_bucket", "_piece", *state)
        .agg(*time_bounds, *measures, F.max("_closes_bucket").alias("_closes_bucket"))
    )
    # Only a bucket's first and last partial runs can belong to a longer run. They share a null
    # ``run_lane``, while the others stay partitioned by their own bucket.
    opens_bucket = F.col("_piece") == 1
    is_interior = ~opens_bucket & ~F.col("_closes_bucket")
    merge_window = Window.partitionBy(*keys, "run_lane").orderBy("_bucket", "_piece")
    return (
        (partial_runs if keep is None else partial_runs.filter(~is_interior | keep))
        .withColumn("run_lane", F.when(is_interior, F.col("_bucket")))
        .withColumn(
            "_starts",
            ~(opens_bucket & continues_run("started_at", "ended_at", merge_window)),
        )
        .withColumn(
            "run_number", F.count_if("_starts").over(_cumulative_frame(merge_window))
        )
        .drop("_bucket", "_piece", "_closes_bucket", "_starts")
    )


def with_total_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add running sums over each key's preceding rows, with 0 for the first row.

    ``columns`` maps output column names to input column names.
    """

    def add(prior_buckets_sum: Column, in_bucket_sum: Column) -> Column:
        return F.zeroifnull(prior_buckets_sum) + F.zeroifnull(in_bucket_sum)

    return _cumulate_across_buckets(
        rows, keys, order, _time_bucket(rows, order[0]), columns, F.sum, add
    )


def with_greatest_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add running maxima over each key's preceding rows, ignoring nulls.

    ``columns`` maps output column names to input column names. If ``order`` is not time-based,
    pass a ``bucket`` expression that is non-decreasing in that order.
    """
    bucket = _time_bucket(rows, order[0]) if bucket is None else bucket
    return _cumulate_across_buckets(
        rows, keys, order, bucket, columns, F.max, F.greatest
    )


def _cumulate_across_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    columns: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine aggregates over prior buckets and preceding in-bucket rows. Keys must be non-null."""
    rows = materialize_as_parquet(rows)
    prior_buckets_window = _preceding_frame(
        Window.partitionBy(*keys).orderBy("_bucket")
    )
    prior_rows_window = _preceding_frame(
        Window.partitionBy(*keys, "_bucket").orderBy(*order)
    )
    prior_columns = {name: f"_carried_{name}" for name in columns}
    prior_bucket_aggs = (
        rows.groupBy(*keys, bucket.alias("_bucket"))
        .agg(
            *[
                aggregate(source).alias(prior_columns[name])
                for name, source in columns.items()
            ]
        )
        .withColumns(
            {
                name: aggregate(name).over(prior_buckets_window)
                for name in prior_columns.values()
            }
        )
    )
    in_bucket_aggs = {
        name: aggregate(source).over(prior_rows_window)
        for name, source in columns.items()
    }
    return (
        _repartition_and_sort_by_bucket(rows, keys, bucket, order)
        .withColumns(in_bucket_aggs)
        .join(prior_bucket_aggs.hint("merge"), [*keys, "_bucket"])
        .withColumns(
            {name: combine(F.col(prior_columns[name]), F.col(name)) for name in columns}
        )
        .drop("_bucket", *prior_columns.values())
    )


def _time_bucket(rows: DataFrame, time: str) -> Column:
    seconds = (
        rows.sparkSession.conf.get(BUCKET_SECONDS_SETTING, None)
        or DEFAULT_BUCKET_SECONDS
    )
    return period_number(time, int(seconds))


def _repartition_and_sort_by_bucket(
    rows: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str]
) -> DataFrame:
    """Repartition and sort before a window, to avoid shuffling or sorting the structs it builds.

    Spark skips the shuffle if the rows are already partitioned by the same buckets.
    """
    bucketed = rows.repartition(*keys, bucket).withColumn("_bucket", bucket)
    return bucketed.sortWithinPartitions(*keys, "_bucket", *order)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
