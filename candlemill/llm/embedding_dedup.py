"""Near-duplicate vector detection using sorted random projections (Charikar, 2002; Ravichandran, Pantel and Hovy, 2005).

Each pass assigns every vector a key with one sign bit per random hyperplane. Sorting by that key places similar vectors
close together, and each is compared with a sliding window of its successors. If a bucket of keys with the same prefix
exceeds the window, as when vectors share a direction, the entire bucket is compared in tiles. The verified pairs from
all passes are merged into connected components. This does not visit every pair in a dense component, so the links
within each component are then counted exactly, without materializing the pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.graphs import merge_components
from candlemill.llm.rows import assign_tiles, is_finite_vector
from candlemill.operators.components import connected_components
from candlemill.operators.joins import join_lookup
from candlemill.operators.ranking import with_position
from candlemill.storage.scratch import materialize

_KEY_BITS = 48
_ROWS_PER_BATCH = 256


def _bucket_prefix_bits(num_vectors: int, window: int) -> int:
    """Return the key prefix length that splits `num_vectors` evenly distributed keys into buckets of at most `window`."""
    return max(1, math.ceil(math.log2(max(num_vectors, 1) / window)))


def estimate_num_passes(
    num_vectors: int, window: int, threshold: float, recall: float
) -> int:
    """Return the number of passes needed to find a pair exactly at `threshold` with probability `recall`.

    Vectors in the same bucket are compared regardless of its size, so recall does not depend on the data distribution.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _bucket_prefix_bits(
        num_vectors, window
    )
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    group_col: str = "label",
    window: int = 256,
    recall: float = 0.999,
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and a `kept` flag for every row of `vectors`.

    Two rows are linked if they match on `group_col` and their `embedding`s have a cosine similarity of at least
    `threshold`, in double precision. Each component is identified by its minimum id, and that row is kept. There are no
    false positives. The number of passes scales with the largest group, so an isolated pair is found with probability
    `recall` for any data size and distribution. `block_size` limits the vectors per task and does not affect the result.

    A row has no links if its group is null, or its vector is null, empty, zero or contains a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows link to each other and are all kept if they
    tie for the minimum id. A null id is kept only if its component has no other ids. Empty input returns no rows.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1 or window > block_size:
        raise ValueError(
            "the threshold must lie in (0, 1], and the window must not exceed block_size"
        )
    is_valid = (
        F.col("group").isNotNull()
        & is_finite_vector("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    dedup_key = F.struct(
        "group", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")
    )
    inputs = vectors.select("vec_id", "embedding", group_col).toDF(
        "vec_id", "embedding", "group"
    )
    inputs = inputs.withColumn(
        "node", F.when(is_valid, F.unhex(F.md5(F.to_json(dedup_key))))
    )
    grouped = inputs.filter("node IS NOT NULL").groupBy(
        "node", F.xxhash64("group", F.size("embedding")).alias("pool")
    )
    agg_exprs = map(
        F.expr,
        [
            "first(embedding) AS embedding",
            "count(*) AS copies",
            "min(vec_id) AS first_id",
        ],
    )
    nodes = materialize(grouped.agg(*agg_exprs), "vectors")

    [(max_pool_size,)] = nodes.groupBy("pool").count().agg(F.max("count")).collect()
    keys = _projection_keys(
        estimate_num_passes(max_pool_size or 0, window, threshold, recall), seed
    )
    node_keys = materialize(
        nodes.select("node", "pool", F.posexplode(keys).alias("pass", "key")), "keys"
    )
    edges = materialize(
        _link_neighbours(nodes, node_keys, threshold, window, block_size).distinct(),
        "links",
    )
    components = connected_components(edges)

    buckets = _find_oversized_buckets(
        node_keys,
        components,
        _bucket_prefix_bits(max_pool_size or 0, window),
        window,
        block_size,
    )
    bucket_edges = materialize(
        _link_within_buckets(nodes, buckets, threshold).distinct(), "bridges"
    )
    if not bucket_edges.isEmpty():
        components = connected_components(
            components.select("node", "component").union(bucket_edges)
        )
    members = nodes.join(components, "node").withColumn(
        "unit", _normalize_vector("embedding")
    )
    members = materialize(members.drop("pool", "embedding"), "members")

    node_results = nodes.join(
        _count_links(members, threshold, block_size), "node", "left"
    ).selectExpr(
        "node",
        "coalesce(reach, copies) - 1 AS n_links",
        "coalesce(component_id, first_id) AS component_id",
    )
    rows = join_lookup(
        inputs.select("vec_id", "node"),
        materialize(node_results, "outcomes"),
        ["node"],
        "left",
    )
    rows = rows.withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return rows.selectExpr(
        "vec_id",
        "ifnull(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-zero vectors to a matrix with L2-normalized rows."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, product: acc + product,
    )


def _normalize_vector(vector: Column | str) -> Column:
    """L2-normalize a vector without overflow. A zero vector yields null elements."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        F.hypot,
        lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm)),
    )


def _projection_keys(num_passes: int, seed: int) -> Column:
    """Compute one integer key per pass from the hyperplane sign bits of `embedding`, most significant bit first."""

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        keys = np.zeros((len(vectors), num_passes), np.int64)
        for dim in np.unique(dims):
            matrix = _normalize_rows(vectors.filter(dims == dim))
            rng = np.random.default_rng(seed)
            for pass_idx in range(num_passes):
                sign_bits = matrix @ rng.standard_normal((dim, _KEY_BITS)) > 0
                keys[dims == dim, pass_idx] = sign_bits @ (
                    1 << np.arange(_KEY_BITS)[::-1]
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_passes, keys.ravel()
        )

    return compute_keys("embedding")


def _link_neighbours(
    nodes: DataFrame,
    node_keys: DataFrame,
    threshold: float,
    window: int,
    block_size: int,
) -> DataFrame:
    """Return edges connecting all pairs that meet the threshold and are at most `window` positions apart in any pass.

    Only the keys are sorted. Each pass is then split into blocks, each overlapping the next by one window.
    """

    def link_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        matrix = _normalize_rows(block["embedding"])
        ranks = pc.rank(block["node"]).to_numpy().astype(np.int64) - 1
        pairs = []
        for start in range(0, len(matrix), _ROWS_PER_BATCH):
            neighbours = matrix[start : start + _ROWS_PER_BATCH + window]
            is_similar = neighbours[:_ROWS_PER_BATCH] @ neighbours.T >= threshold
            pairs.append(
                ranks[np.argwhere(np.triu(np.tril(is_similar, window), 1)) + start]
            )
        roots = merge_components(np.arange(len(matrix)), *np.concatenate(pairs).T)
        sorted_nodes = block["node"].sort()
        non_roots = np.flatnonzero(roots != np.arange(len(matrix)))
        return pa.table(
            {
                "a": sorted_nodes.take(roots[non_roots]),
                "b": sorted_nodes.take(non_roots),
            }
        )

    ranked = with_position(node_keys, ["pass", "pool"], ["key", "node"]).filter(
        "group_rows > 1"
    )
    blocks = F.expr(
        f"sequence(greatest(position - 1 - {window}, 0) div {block_size}, (position - 1) div {block_size})"
    )
    block_members = ranked.select(
        "node", "pass", "position", F.explode(blocks).alias("block")
    )
    block_members = block_members.join(
        nodes.select("node", "pool", "embedding"), "node"
    )
    return block_members.groupBy("pass", "pool", "block").applyInArrow(
        link_block, "a binary, b binary"
    )


def _assign_tiles_around_core(nodes: DataFrame) -> DataFrame:
    """Hash nodes into `core_blocks` and `outer_blocks` so that every pair is compared in a tile unless both are `in_core`."""
    block = F.expr(
        "if(in_core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks))"
    )
    return assign_tiles(
        nodes, block, F.expr("outer_blocks + if(in_core, 0, core_blocks)")
    )


def _find_oversized_buckets(
    node_keys: DataFrame,
    components: DataFrame,
    prefix_bits: int,
    window: int,
    block_size: int,
) -> DataFrame:
    """Return the members of each key-prefix bucket (`run`) that exceeds `window` and spans multiple components.

    If a bucket's largest component exceeds one block, it becomes the core, whose members need no further comparison
    with each other.
    """
    buckets = node_keys.select(
        "node",
        F.xxhash64("pool", "pass", F.shiftright("key", _KEY_BITS - prefix_bits)).alias(
            "run"
        ),
    )
    buckets = buckets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    buckets = materialize(buckets, "runs")
    component_sizes = buckets.groupBy("run", "component").agg(
        F.count("*").alias("size")
    )
    agg_exprs = map(
        F.expr, ["sum(size) AS size", "max(struct(size, component)) AS largest"]
    )
    oversized = (
        component_sizes.groupBy("run")
        .agg(*agg_exprs)
        .filter(f"size > {window} AND size > largest.size")
    )
    layouts = oversized.withColumn(
        "core", F.expr(f"if(largest.size > {block_size}, largest, NULL)")
    ).selectExpr(
        "run",
        "core.component AS core_component",
        f"ceil(ifnull(core.size, 0) / {block_size}) AS core_blocks",
        f"ceil((size - ifnull(core.size, 0)) / {block_size}) AS outer_blocks",
    )
    with_layout = join_lookup(buckets, materialize(layouts, "layouts"), ["run"])
    return with_layout.withColumn("in_core", F.expr("component <=> core_component"))


def _link_within_buckets(
    nodes: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges connecting all components that have a pair meeting the threshold within the same bucket."""

    def link_tile(tile: pa.Table) -> pa.Table:
        matrix = _normalize_rows(tile["embedding"])
        blocks = tile["block"].to_numpy()
        component_ids = pc.unique(tile["component"])
        low, high = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        component_idx = pc.index_in(tile["component"], component_ids).to_numpy()
        roots = np.arange(len(component_ids))
        for batch in np.split(low, range(_ROWS_PER_BATCH, len(low), _ROWS_PER_BATCH)):
            a, b = np.nonzero(matrix[batch] @ matrix[high].T >= threshold)
            roots = merge_components(
                roots, component_idx[batch[a]], component_idx[high[b]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(component_ids)))
        return pa.table(
            {
                "a": component_ids.take(roots[non_roots]),
                "b": component_ids.take(non_roots),
            }
        )

    tiles = _assign_tiles_around_core(
        buckets.join(nodes.select("node", "embedding"), "node")
    )
    tiles = tiles.select("run", "low", "high", "block", "component", "embedding")
    return tiles.groupBy("run", "low", "high").applyInArrow(
        link_tile, "a binary, b binary"
    )


def _count_links(members: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Return each member's `component_id` and `reach`: the number of linked rows in its component, including its own.

    Members within half the threshold angle of the component's centroid form its core. They are guaranteed to link to
    each other, so a core of any size needs no pairwise comparisons. Only non-core members are compared against the
    whole component, block by block.
    """
    centroid = _normalize_vector(
        vector_to_array(Summarizer.sum(array_to_vector("unit")))
    )
    centroids = members.groupBy("component").agg(
        centroid.alias("centre"), F.min("first_id").alias("component_id")
    )
    in_core = F.coalesce(
        _dot("unit", "centre") >= math.sqrt((1 + threshold) / 2) + 1e-9, F.lit(False)
    )
    flagged = join_lookup(
        members, materialize(centroids, "centres"), ["component"]
    ).withColumn("in_core", in_core)
    flagged = materialize(flagged.drop("centre"), "cores")
    layouts = flagged.groupBy("component").agg(
        F.expr("sum(if(in_core, copies, 0)) AS core_rows"),
        F.expr(f"ceil(count_if(in_core) / {block_size}) AS core_blocks"),
        F.expr(f"ceil(count_if(NOT in_core) / {block_size}) AS outer_blocks"),
    )
    with_layout = join_lookup(flagged, materialize(layouts, "layouts"), ["component"])

    def count_tile_links(tile: pa.Table) -> pa.Table:
        matrix = _normalize_rows(tile["unit"])
        blocks = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        in_low = blocks == tile["low"][0].as_py()
        in_high = blocks == tile["high"][0].as_py()
        is_linked = matrix[in_low] @ matrix[in_high].T >= threshold
        counts = np.zeros(len(matrix), np.int64)
        is_linked |= np.flatnonzero(in_low)[:, None] == np.flatnonzero(in_high)
        counts[in_high], counts[in_low] = (
            copies[in_low] @ is_linked,
            is_linked @ copies[in_high],
        )
        return pa.table({"node": tile["node"], "reach": counts})

    tiles = _assign_tiles_around_core(with_layout).select(
        "component", "low", "high", "block", "node", "copies", "unit"
    )
    tile_counts = tiles.groupBy("component", "low", "high").applyInArrow(
        count_tile_links, "node binary, reach long"
    )
    node_counts = tile_counts.groupBy("node").agg(F.sum("reach").alias("reach"))
    return (
        with_layout.drop("unit")
        .join(node_counts, "node", "left")
        .selectExpr(
            "node",
            "component_id",
            "coalesce(reach, 0) + if(in_core, core_rows, 0) AS reach",
        )
    )
