"""Near-duplicate document detection using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Half keys unique to one node are dropped, and the rest are paired into hash table keys. Nodes
   with the same table key share a *bucket*.
3. Each node is compared with the bucket leader it collides with in the most tables. This connects
   a duplicate group of any size with one comparison per member.
4. Buckets that still span multiple components are searched in tiles for each node's top candidates,
   using filters with no false negatives. Heavily overlapping buckets are searched together.
5. Nodes with more candidates are compared with all the remaining ones inside the tiles, which emit
   only edges that merge components. The result is equivalent to an all-pairs comparison within
   every bucket, without materializing those pairs.

Every edge is verified against the full shingle sets. Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.llm import shingles, tasks, tiles
from railboard.llm.shingles import TensoredBanding
from railboard.llm.words import text_or_empty
from railboard.operators.broadcasts import (
    broadcast_by_known_size,
    prepare_for_skew_join,
)
from railboard.operators.graphs import connected_components
from railboard.operators.keyed import first_per_key
from railboard.session import materialize_as_parquet

_ROW_KEY = ("id_key", "text_key")
_NODE_ROW_BYTES = 48
_FIRST_WAVE = 8
_GROWTH = 32
_SHINGLES_PER_TILE_ROW = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    The default banding has a false negative rate of 1 in 2,700 at exactly 80% similarity and 1 in
    46,000 at 85%. ``tile_rows`` limits the work per task step, and ``proposals`` limits the number
    of candidates compared with a node at once. Neither affects the result.
    """

    percent: int = 80
    shingle_words: int = 5
    banding: TensoredBanding = TensoredBanding()
    tile_rows: int = 1024
    proposals: int = 1024

    @property
    def first_wave(self) -> int:
        """The number of nearest candidates checked per node in the first pass."""
        return min(_FIRST_WAVE, self.proposals)


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every ``doc_id, text`` row.

    ``component_id`` is the minimum id in the connected component; ``kept`` marks rows with that id.
    Texts that are null or have no words never match. Duplicate rows each get an output row. A row
    with a null id is still matched, but is kept only if every id in its component is null.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    kept = _assign_groups(docs, similarity).filter("kept")
    kept_keys = first_per_key(kept, ["group", "doc_id"], ["text_key"]).select(*_ROW_KEY)
    rows = docs.select(*_row_key(), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = first_per_key(rows, _ROW_KEY, [tiebreaker])
    return deduplicated.join(kept_keys, list(_ROW_KEY), "left_semi").select("row.*")


def _row_key() -> list[Column]:
    """Build a composite key that distinguishes rows with duplicate or null ids."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id_key"),
        F.xxhash64(F.isnull("doc_id"), text_or_empty()).alias("text_key"),
    ]


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows = docs.select(
        F.col("doc_id").cast("bigint"), *_row_key(), text_or_empty().alias("text")
    )
    sketches = materialize_as_parquet(_compute_sketches(rows, similarity))
    non_empty = sketches.filter("n_shingles > 0")
    deduplicated = first_per_key(
        non_empty, ["fingerprint"], [F.isnull("doc_id"), *_ROW_KEY]
    )
    nodes = materialize_as_parquet(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize_as_parquet(_get_bucket_members(nodes, similarity.banding))
    texts = materialize_as_parquet(
        _get_candidate_texts(rows, nodes.join(members, "node", "left_semi"))
    )
    components = connected_components(
        _verify_pairs(_get_top_candidate_pairs(members), texts, similarity)
    )
    components = _search_mixed_buckets(members, components, texts, similarity)

    connected_nodes = nodes.join(components, "node")
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("doc_id").alias("smallest_id")
    )
    assignments = nodes.join(
        components.join(prepare_for_skew_join(min_ids), "component"), "node", "left"
    )
    assignments = assignments.select(
        "fingerprint",
        F.coalesce("component", "node").alias("group"),
        F.coalesce("smallest_id", "doc_id").alias("smallest_id"),
    )
    return (
        sketches.join(assignments, "fingerprint", "left")
        .withColumn("component_id", F.coalesce("smallest_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _compute_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> tasks.Columns:
        shingle_sets = shingles.build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        return {
            **{name: batch[name] for name in ("doc_id", *_ROW_KEY)},
            "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
            ],
            "halves": list(similarity.banding.half_keys(shingle_sets)),
        }

    schema = (
        "doc_id bigint, id_key bigint, text_key bigint, "
        "n_shingles bigint, fingerprint binary, halves array<bigint>"
    )
    return tasks.map_slices(rows, sketch_batch, schema)


def _get_bucket_members(nodes: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Return ``bucket, node, leader, tables`` for buckets with at least two nodes.

    Buckets with identical members are deduplicated, keeping the smallest (left, right) half keys;
    ``tables`` is the count before deduplication. A bucket's key is the XOR of its half keys.
    """
    half_keys = nodes.select("node", F.posexplode("halves").alias("place", "half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    is_left = F.col("place") < banding.halves_per_side
    keys_by_side = materialize_as_parquet(
        half_keys.join(prepare_for_skew_join(shared_keys), "half")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
    )
    entries = keys_by_side.withColumn("left", F.explode("lefts")).select(
        "node", "left", F.explode("rights").alias("right")
    )
    buckets = (
        entries.groupBy("left", "right")
        .agg(
            F.min("node").alias("leader"),
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .filter("size > 1")
        .groupBy("leader", "size", "roster")
        .agg(
            F.min(F.struct("left", "right")).alias("least"),
            F.count("*").alias("tables"),
        )
        .selectExpr("least.left ^ least.right AS bucket", "leader", "tables")
    )
    return entries.selectExpr("node", "`left` ^ `right` AS bucket").join(
        buckets, "bucket"
    )


def _get_candidate_texts(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``node, text, halves`` for nodes that share a bucket. No other texts are needed."""
    candidate_nodes = materialize_as_parquet(
        candidates.select("node", "halves", *_ROW_KEY)
    )
    keys = broadcast_by_known_size(
        candidate_nodes.drop("halves"), candidate_nodes.count() * _NODE_ROW_BYTES
    )
    texts = (
        rows.join(keys, list(_ROW_KEY)).select("node", "text").dropDuplicates(["node"])
    )
    return texts.join(candidate_nodes.select("node", "halves"), "node")


def _get_top_candidate_pairs(members: DataFrame) -> DataFrame:
    return (
        members.filter("node != leader")
        .groupBy("node", "leader")
        .agg(F.sum("tables").alias("tables"))
        .groupBy(F.col("node").alias("source"))
        .agg(F.max_by("leader", F.struct("tables", -F.col("leader"))).alias("target"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the ``source, target`` pairs whose full shingle sets meet the similarity threshold."""

    def verify_batch(batch: pa.RecordBatch) -> tasks.Columns:
        source_sets = shingles.build_shingle_sets(
            batch["source_text"], similarity.shingle_words
        )
        target_sets = shingles.build_shingle_sets(
            batch["target_text"], similarity.shingle_words
        )
        is_similar = [
            shingles.are_similar(*pair, similarity.percent)
            for pair in zip(source_sets, target_sets)
        ]
        return {
            side: batch[side].filter(pa.array(is_similar))
            for side in ("source", "target")
        }

    for side in ("target", "source"):
        pairs = pairs.join(
            texts.select("node", "text").toDF(side, f"{side}_text"), side
        )
    return tasks.map_slices(pairs, verify_batch, "source bigint, target bigint")


def _search_mixed_buckets(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge components until no bucket contains a matching pair from different components.

    The first pass checks each node's nearest candidates in other components. If a node has more, a
    second pass checks them all; by then most are already in its component. A node can appear in one
    bucket per table, so search groups are built only once.
    """
    mixed_buckets = materialize_as_parquet(_find_mixed_buckets(members, components))
    if mixed_buckets.isEmpty():
        return components
    bitmaps = materialize_as_parquet(
        _build_candidate_bitmaps(
            texts.join(mixed_buckets, "node", "left_semi"), similarity
        )
    )
    searches = _build_search_groups(
        materialize_as_parquet(mixed_buckets.join(bitmaps, "node", "left_semi"))
    )
    candidates = materialize_as_parquet(
        _find_cross_component_candidates(searches.join(bitmaps, "node"), similarity)
    )
    edges = _verify_pairs(candidates.select("source", "target"), texts, similarity)
    components = _merge_components(components, edges)

    capped_nodes = candidates.filter(
        F.col("place") == similarity.first_wave
    ).selectExpr("source AS node")
    if capped_nodes.isEmpty():
        return components
    remaining = materialize_as_parquet(
        _filter_unfinished_searches(searches, capped_nodes, components, bitmaps)
    )
    if remaining.isEmpty():
        return components
    shingle_sets = _build_shingle_sets(
        texts.join(remaining, "node", "left_semi"), similarity
    )
    schema = "source bigint, target bigint"
    return _merge_components(
        components,
        _map_tiles(
            remaining.join(shingle_sets, "node"), _link_tile, similarity, schema
        ),
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(edges.union(components.select("node", "component")))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node id for isolated nodes."""
    joined = rows.join(components, "node", "left")
    return materialize_as_parquet(
        joined.withColumn("component", F.coalesce("component", "node"))
    )


def _find_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``bucket, node, component`` for buckets that span multiple components."""
    labelled = _with_component(members.select("bucket", "node"), components)
    is_mixed = (F.min("component") < F.max("component")).alias("several")
    buckets = (
        labelled.groupBy("bucket").agg(is_mixed).filter("several").select("bucket")
    )
    return labelled.join(prepare_for_skew_join(buckets), "bucket")


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each node's text with ``shingles``, ``n_shingles`` and a parity ``bitmap``."""

    def shingle_batch(batch: pa.RecordBatch) -> tasks.Columns:
        shingle_sets = shingles.build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        return {
            "node": batch["node"],
            "halves": batch["halves"],
            "shingles": [shingle_set.view(np.int64) for shingle_set in shingle_sets],
            "bitmap": [
                shingles.parity_bitmap(shingle_set) for shingle_set in shingle_sets
            ],
        }

    schema = "node bigint, halves array<bigint>, shingles array<bigint>, bitmap binary"
    shingled = tasks.map_slices(texts, shingle_batch, schema)
    return shingled.withColumn("n_shingles", F.size("shingles").cast("bigint"))


def _build_candidate_bitmaps(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build bitmaps for nodes with enough non-unique shingles to meet the similarity threshold.

    This prunes, in linear time, large groups that collide only because of a shared passage.
    """
    shingle_sets = _build_shingle_sets(texts, similarity)
    unique_counts = (
        shingle_sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    shared_count = F.col("n_shingles") - F.coalesce("unshared", F.lit(0))
    return (
        shingle_sets.drop("shingles")
        .join(unique_counts, "node", "left")
        .filter(100 * shared_count >= similarity.percent * F.col("n_shingles"))
        .drop("unshared")
    )


def _find_cross_component_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's top same-bucket, cross-component candidates that pass the bitmap filter."""
    schema = "source bigint, target bigint, distance double"
    pairs = _map_tiles(members, _search_tile, similarity, schema)
    rank_window = Window.partitionBy("source").orderBy("distance", "target")
    ranked = pairs.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= similarity.first_wave)


def _map_tiles(
    members: DataFrame,
    tile_func: Callable[[pa.RecordBatch, SimilarityConfig], tasks.Columns],
    similarity: SimilarityConfig,
    schema: str,
) -> DataFrame:
    """Apply a function to each tile of each search group.

    Nodes in a group's largest component do not probe, since the other nodes' probes find them.
    """
    members = members.withColumns(
        {
            "probe_blocks": tiles.block_count(F.col("probes"), similarity.tile_rows),
            "member_blocks": tiles.block_count(F.col("members"), similarity.tile_rows),
        }
    )
    probe_flags = F.expr("IF(component = largest, array(false), array(false, true))")
    tiled = tiles.deal_to_tiles(
        members.withColumn("is_probe", F.explode(probe_flags)), "node"
    )
    return tasks.map_groups(
        tiled.drop("largest", "members", "probes"),
        ["search", *tiles.TILE_KEYS],
        lambda tile: tile_func(tile, similarity),
        schema,
    )


def _with_group_sizes(members: DataFrame, group_col: str, weight: Column) -> DataFrame:
    """Add each group's ``largest`` component and the total weights of its ``members`` and ``probes``.

    Groups with a single component are dropped.
    """
    sizes = materialize_as_parquet(
        members.groupBy(group_col, "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy(group_col)
        .agg(
            F.max_by("component", F.struct("weight", "component")).alias("largest"),
            F.sum("weight").alias("members"),
            (F.sum("weight") - F.max("weight")).alias("probes"),
        )
        .filter("probes > 0")
    )
    return members.join(sizes, group_col)


def _build_search_groups(members: DataFrame) -> DataFrame:
    """Return the nodes of each ``search`` group, with each node's ``buckets`` in that group.

    A cluster of near-duplicates collides in almost every table, so buckets with the same largest
    component are merged and their nodes deduplicated, unless that would need more comparisons.
    """
    memberships = materialize_as_parquet(_with_group_sizes(members, "bucket", F.lit(1)))
    merged_members = materialize_as_parquet(
        memberships.groupBy("largest", "node", "component").agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("probes").alias("comparisons"),
        )
    )
    merged_groups = materialize_as_parquet(
        merged_members.groupBy("largest")
        .agg(
            F.min(F.array_min("buckets")).alias("search"),
            F.count("*").alias("members"),
            F.count_if(F.col("component") != F.col("largest")).alias("probes"),
            F.sum("comparisons").alias("comparisons"),
        )
        .filter("members * probes <= comparisons")
    )
    unmerged = memberships.join(merged_groups, "largest", "left_anti").withColumn(
        "buckets", F.array("bucket")
    )
    merged = merged_members.join(merged_groups, "largest").drop("comparisons")
    return materialize_as_parquet(
        merged.unionByName(unmerged.withColumnRenamed("bucket", "search"))
    )


def _filter_unfinished_searches(
    searches: DataFrame,
    capped_nodes: DataFrame,
    components: DataFrame,
    bitmaps: DataFrame,
) -> DataFrame:
    """Filter search groups to nodes that may have an unchecked candidate in another component.

    Each node in such a pair either hit the first-pass candidate limit or did not probe. Large
    shingle sets are weighted as multiple rows, so tiles of full sets also stay bounded in size.
    """
    memberships = (
        searches.join(capped_nodes.withColumn("had_more", F.lit(True)), "node", "left")
        .filter("had_more OR component = largest")
        .join(bitmaps, "node")
        .select("search", "node", "buckets", "n_shingles")
    )
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_TILE_ROW)
    return _with_group_sizes(
        _with_component(memberships, components), "search", weight
    ).drop("n_shingles")


def _search_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> tasks.Columns:
    nodes, components = (tile[name].to_numpy() for name in ("node", "component"))
    pairs = {"source": [], "target": [], "distance": []}
    for probe, candidates, distances in _iter_candidate_matches(
        tile, components, similarity.percent
    ):
        nearest = candidates[: similarity.first_wave]
        pairs["source"] += [nodes[probe]] * len(nearest)
        pairs["target"] += nodes[nearest].tolist()
        pairs["distance"] += distances[: len(nearest)].tolist()
    return pairs


def _link_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> tasks.Columns:
    """Compare full shingle sets and return one edge per component merge."""
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingle_sets = [
        shingle_set.values.to_numpy().view(np.uint64)
        for shingle_set in tile["shingles"]
    ]
    edges = {"source": [], "target": []}
    for probe, candidates, _ in _iter_candidate_matches(
        tile, components, similarity.percent
    ):
        batch_size = similarity.first_wave
        while len(candidates):
            # Merges from each batch of nearest candidates eliminate most later comparisons.
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            batch_sets = [shingle_sets[row] for row in batch]
            for match in batch[
                shingles.similarity_mask(
                    shingle_sets[probe], batch_sets, similarity.percent
                )
            ]:
                if components[match] != components[probe]:
                    components[components == components[match]] = components[probe]
                    edges["source"].append(nodes[probe])
                    edges["target"].append(nodes[match])
            candidates = candidates[components[candidates] != components[probe]]
            batch_size = min(_GROWTH * batch_size, similarity.proposals)
    return edges


def _iter_candidate_matches(
    tile: pa.RecordBatch, components: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each probe's row index, cross-component candidates (nearest first) and their distances.

    ``components`` is re-read for each probe, so the caller can merge components during iteration.
    """
    sizes = tile["n_shingles"].to_numpy()
    half_keys = tile["halves"].flatten().to_numpy().reshape(len(tile), 2, -1)
    buckets = tile["buckets"]
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    bitmaps = shingles.align_bitmaps(tile["bitmap"].to_pylist())
    members = np.flatnonzero(~is_probe)
    member_bitmaps = bitmaps.take(members, axis=1)
    member_sizes = sizes[members]
    for probe in np.flatnonzero(is_probe):
        hamming_distances = np.bitwise_count(member_bitmaps ^ bitmaps[:, [probe]]).sum(
            axis=0, dtype=np.int64
        )
        min_differences = np.maximum(
            hamming_distances, np.abs(member_sizes - sizes[probe])
        )
        total_sizes = member_sizes + sizes[probe]
        may_match = (100 + percent) * min_differences <= (100 - percent) * total_sizes
        candidates = np.flatnonzero(
            may_match & (components[members] != components[probe])
        )
        if len(candidates):
            canonical_buckets = _min_shared_bucket(
                half_keys[probe], half_keys[members[candidates]]
            )
            candidates = candidates[
                np.isin(canonical_buckets, buckets[probe].values.to_numpy())
            ]
            distances = min_differences[candidates] / total_sizes[candidates]
            sort_order = np.argsort(distances)
            yield probe, members[candidates[sort_order]], distances[sort_order]


def _min_shared_bucket(
    probe_keys: np.ndarray, candidate_keys: np.ndarray
) -> np.ndarray:
    """Return a canonical shared bucket for each pair, so that only one bucket emits the pair."""
    min_keys = np.where(
        candidate_keys == probe_keys, probe_keys, np.iinfo(np.int64).max
    ).min(axis=2)
    return min_keys[:, 0] ^ min_keys[:, 1]
