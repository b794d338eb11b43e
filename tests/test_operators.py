"""Tests that compare the generic operators with plain Python implementations on skewed data."""

from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railboard.operators import graphs, keyed, listings, sequences
from tests.builders import timestamp_at, make_df, records, collect_sorted

SERIES_SCHEMA = "key string, time timestamp, value int"


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return sorted rows spanning many time buckets, including empty buckets and boundary times."""
    rng = Random(3)
    rows = []
    for key, size in (("hot", 900), ("lone", 1), ("rare", 12)):
        gaps = rng.choices([10, 50, 60, 900, 4000], weights=[30, 30, 2, 1, 1], k=size)
        values = [None, 1] if key == "rare" else [None, 2, *[1] * 30]
        rows += [
            (key, timestamp_at(second - 9000), rng.choice(values))
            for second in accumulate(gaps)
        ]
    return rows


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, itemgetter(0))]


@pytest.mark.parametrize("only_changes", [False, True])
def test_finds_neighbours_across_buckets(spark, series, only_changes):
    predicate = F.expr("NOT previous.value <=> value") if only_changes else F.lit(True)
    df = make_df(spark, SERIES_SCHEMA, series)
    neighbours_df = sequences.with_neighbours(
        df, ["key"], ["time"], ["time", "value"], predicate
    )
    null_row = (None, None, None)
    assert collect_sorted(
        neighbours_df.selectExpr("key", "time", "previous.time AS a", "next.time AS b")
    ) == [
        (row[0], row[1], prev_row[1], next_row[1])
        for group in group_by_key(series)
        for prev_row, row, next_row in zip(
            [null_row, *group], group, [*group[1:], null_row], strict=False
        )
        if not only_changes or prev_row[2] != row[2]
    ]


def test_finds_neighbours_at_larger_offsets_across_sparse_buckets(spark, series):
    df = make_df(spark, SERIES_SCHEMA, series)
    neighbours_df = sequences.with_neighbours(
        df, ["key"], ["time"], ["time"], offsets={"third": -3}
    )
    assert collect_sorted(
        neighbours_df.selectExpr("key", "time", "third.time AS earlier")
    ) == [
        (key, time, group[index - 3][1] if index >= 3 else None)
        for group in group_by_key(series)
        for index, (key, time, _) in enumerate(group)
    ]


@pytest.mark.parametrize("max_gap", [None, 50])
def test_partial_runs_merge_across_buckets(spark, series, max_gap):
    expected = []
    for key, time, value in series:
        last_run = expected[-1] if expected else None
        within_gap = last_run and (
            max_gap is None or (time - last_run[2]).total_seconds() <= max_gap
        )
        if within_gap and (last_run[0], last_run[3]) == (key, value):
            expected[-1] = (key, last_run[1], time, value, last_run[4] + 1)
        else:
            expected.append((key, time, time, value, 1))
    df = make_df(spark, SERIES_SCHEMA, series)
    count_expr = F.count("*").alias("size")
    partial_runs_df = sequences.find_partial_runs(
        df, ["key"], ["time"], ["value"], [count_expr], max_gap
    )
    runs_df = partial_runs_df.groupBy("key", *sequences.RUN_ID_COLUMNS).agg(
        F.min("started_at"), F.max("ended_at"), F.max("value"), F.sum("size")
    )
    assert partial_runs_df.count() > len(expected)
    assert collect_sorted(runs_df.drop(*sequences.RUN_ID_COLUMNS)) == expected


@pytest.mark.parametrize(
    ("operator", "fold"),
    [
        (sequences.with_total_before, sum),
        (sequences.with_greatest_before, lambda values: max(values, default=None)),
    ],
)
def test_running_aggregates_span_buckets(spark, series, operator, fold):
    df = make_df(spark, SERIES_SCHEMA, series)
    result_df = operator(df, ["key"], ["time"], {"before": "value"})
    assert collect_sorted(result_df, "key", "time", "before") == [
        (key, time, fold([row[2] for row in group[:index] if row[2] is not None]))
        for group in group_by_key(series)
        for index, (key, time, _) in enumerate(group)
    ]


def test_upsert_replaces_matched_rows_and_preserves_unmatched_rows(spark):
    existing_df = make_df(
        spark, "code string, name string", [("A", "old"), ("B", "kept")]
    )
    incoming_df = make_df(
        spark, "code string, name string", [("A", None), ("C", "new")]
    )
    expected = [("A", None), ("B", "kept"), ("C", "new")]
    assert (
        collect_sorted(keyed.upsert_by_key(existing_df, incoming_df, ["code"]))
        == expected
    )


def test_first_and_last_per_key_sort_nulls_lowest(spark):
    df = make_df(spark, "key string, rank int", [(None, 1), (None, None), (None, 2)])
    assert collect_sorted(keyed.first_per_key(df, ["key"], ["rank"])) == [(None, None)]
    assert collect_sorted(keyed.last_per_key(df, ["key"], ["rank"])) == [(None, 2)]


@pytest.mark.usefixtures("many_partitions")
def test_listings_sort_and_number_rows_across_partitions(spark):
    words = [str(number) for number in Random(1).sample(range(5000), 700)]
    df = make_df(spark, "word string", [(word,) for word in words])
    expected = [
        {"list_position": n, "word": word} for n, word in enumerate(sorted(words), 1)
    ]
    numbered_df = listings.sort_and_number_rows(df, ["word"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert records(numbered_df) == expected
    assert records(listings.number_top_n_rows(df, ["word"], 5)) == expected[:5]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("edges_per_task", [150, graphs.EDGES_PER_TASK])
def test_connected_components_span_partitions(spark, edges_per_task):
    chain = list(range(600))
    star = list(range(1000, 1300))
    ring = [2000, 2001, 2002]
    edges = [
        *pairwise(chain),
        *[(node, 1000) for node in star],
        *pairwise([*ring, 2000]),
        (-1, -1),
    ]
    edges_df = make_df(spark, "source int, target int", edges).repartition(8)
    components_df = graphs.connected_components(edges_df, edges_per_task)
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == [chain, star, ring]
    assert all(component in nodes for component, nodes in members)


def test_shortest_paths_match_floyd_warshall(spark):
    rng, num_nodes = Random(8), 14
    edges = [
        (rng.randrange(num_nodes), rng.randrange(num_nodes), rng.randrange(9))
        for _ in range(28)
    ]
    distances = np.where(np.eye(num_nodes), 0, np.inf)
    for source, target, cost in edges:
        distances[source, target] = min(distances[source, target], cost)
    for via in range(num_nodes):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    paths_df = graphs.find_shortest_paths(
        make_df(spark, "source int, target int, cost int", edges),
        make_df(spark, "origin int", [(node,) for node in range(num_nodes)]),
    )
    expected = [
        (*pair, cost) for pair, cost in np.ndenumerate(distances) if cost < np.inf
    ]
    assert collect_sorted(paths_df, "origin", "node", "cost") == expected


def test_nearest_origin_breaks_ties_by_lowest_id(spark):
    edges = [
        (2, 5, 1),
        (1, 5, 1),
        (5, 6, 1),
        (6, 5, 1),
        (6, 7, 1),
        (2, 7, 1),
        (8, 5, 1),
    ]
    nearest_df = graphs.find_nearest_origins(
        make_df(spark, "source int, target int, cost int", edges),
        make_df(spark, "origin int", [(1,), (2,)]),
    )
    expected = [(1, 0, 1), (2, 0, 2), (5, 1, 1), (6, 2, 1), (7, 1, 2)]
    assert collect_sorted(nearest_df, "node", "cost", "origin") == expected
