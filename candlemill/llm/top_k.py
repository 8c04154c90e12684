"""Exact top-k search by inner product, with block-max pruning.

A vector is a list of integer term weights. The index orders documents so that similar ones are adjacent, then splits
them into segments and each segment into blocks. A block stores a forward index of its weights and the maximum and
minimum weight of each term, which bound the score of any query in that block. A search has three steps:

1. Pick each query's primary segment, the one with the highest estimated score, using only the bounds.
2. Scan that segment's blocks in descending order of upper bound, until the bound drops below the query's k-th score.
3. Using that score as the pruning threshold, scan the other segments whose upper bound reaches it in the same way.

The more clustered the vectors are, the fewer segments and blocks a query scans. The result is always exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from candlemill.llm.block_max import (
    HITS_SCHEMA,
    LEAST_SCORE,
    Extremes,
    Segment,
    compute_block_order,
    to_padded_matrix,
)
from candlemill.llm.rows import is_finite_vector
from candlemill.operators.joins import join_lookup
from candlemill.operators.ranking import with_position
from candlemill.storage.scratch import materialize

_INDEX_SCHEMA = "segment long, block long, vec_ids array<long>, forward array<long>, maxima array<long>, minima array<long>"
_SEGMENT_ESTIMATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "segment": pa.int64(),
        "bound": pa.int64(),
        "promise": pa.float64(),
    }
)
_SIMHASH_BITS = 48
_QUERIES_PER_CHUNK = 64

# One task holds the min/max weights of this many segments, which take about as much memory as one segment's weights.
_SEGMENTS_PER_SHARD = 64


def quantize(embedding: Column | str, scale: int = 64) -> Column:
    """Quantize to integer weights floor(`scale` * x). Null if the vector is null or has a null or non-finite value."""
    return F.when(
        is_finite_vector(embedding),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)),
    )


def build_index(
    vectors: DataFrame, block_size: int = 128, segment_blocks: int = 128
) -> DataFrame:
    """Index `vec_id` and `weights`, with one row per block of `block_size` documents. Persist the result to reuse it.

    One task searches a segment of `segment_blocks` blocks. Shorter vectors are zero-padded. Rows with a null id, vector
    or weight are dropped. Duplicate ids are deduplicated, keeping the smallest vector.
    """

    def index_segment(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        rows = rows.take(
            compute_block_order(to_padded_matrix(rows["weights"]), block_size)
        )
        weights = to_padded_matrix(rows["weights"])
        block_starts = np.arange(0, len(rows), block_size)
        list_columns = {
            "vec_ids": np.split(rows["vec_id"].to_numpy(), block_starts[1:]),
            "forward": [block.ravel() for block in np.split(weights, block_starts[1:])],
            "maxima": list(np.maximum.reduceat(weights, block_starts)),
            "minima": list(np.minimum.reduceat(weights, block_starts)),
        }
        keys = {
            "segment": rows["segment"][: len(block_starts)],
            "block": np.arange(len(block_starts)),
        }
        return pa.table(
            keys
            | {
                name: pa.array(values, pa.list_(pa.int64()))
                for name, values in list_columns.items()
            }
        )

    hashed = materialize(
        _deduplicate_vectors(vectors).withColumn("direction", _simhash("weights")),
        "directions",
    )
    ordered = with_position(hashed, [], ["direction", "vec_id"])
    segment = F.expr(f"(position - 1) div {block_size * segment_blocks} AS segment")
    blocks = (
        ordered.select("vec_id", "weights", segment)
        .groupBy("segment")
        .applyInArrow(index_segment, _INDEX_SCHEMA)
    )
    return materialize(blocks, "index")


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    batch_size: int = 2048,
) -> DataFrame:
    """Return each query's top `k` documents by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` has `vec_id` and `weights`; nulls and duplicates are handled as in `build_index`. `skip_own` excludes the
    document with the same id as the query. Ties are broken by ascending id, and if there are fewer than `k` documents
    all are returned. Scores are clamped to the 64-bit range. The result is empty if the index or `queries` is empty.
    Other columns are ignored.

    Each task searches one segment for about `batch_size` queries and returns at most `k` rows per query.
    """
    queries = materialize(
        _deduplicate_vectors(queries).withColumnRenamed("vec_id", "query_id"), "queries"
    )

    def run_probes(probes: DataFrame) -> DataFrame:
        return _search_segments(
            index, queries, materialize(probes, "visits"), k, skip_own, batch_size
        )

    estimates = materialize(
        estimate_segment_scores(index, queries, batch_size), "prospects"
    )
    primary_segments = estimates.groupBy("query_id").agg(
        F.max(F.struct("promise", "segment"))["segment"].alias("home")
    )
    primary_segments = materialize(
        primary_segments.withColumn("floor", F.lit(LEAST_SCORE)), "homes"
    )
    primary_hits = materialize(
        run_probes(primary_segments.withColumnRenamed("home", "segment")), "hits"
    )

    kth_scores = primary_hits.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    thresholds = primary_segments.join(kth_scores, "query_id", "left").selectExpr(
        "query_id", "home", "coalesce(kth, floor) AS floor"
    )
    candidates = estimates.join(thresholds, "query_id").where(
        "segment != home AND bound >= floor"
    )
    hits = primary_hits.union(
        run_probes(candidates.select("query_id", "segment", "floor"))
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def estimate_segment_scores(
    index: DataFrame, queries: DataFrame, batch_size: int
) -> DataFrame:
    """Compute the score upper `bound` and the estimated best score (`promise`) for each `query_id` and `segment`."""

    def estimate_shard(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        estimates = [_SEGMENT_ESTIMATE_SCHEMA.empty_table()]
        for segment in pc.unique(blocks["segment"]) if len(batch) else ():
            extremes = Extremes.read(
                blocks.filter(pc.equal(blocks["segment"], segment))
            )
            columns = [
                batch["query_id"],
                pa.repeat(segment, len(batch)),
                *extremes.prospects(to_padded_matrix(batch["weights"])),
            ]
            estimates.append(pa.table(columns, schema=_SEGMENT_ESTIMATE_SCHEMA))
        return pa.concat_tables(estimates)

    sharded_index = index.selectExpr(
        "segment", "maxima", "minima", f"segment div {_SEGMENTS_PER_SHARD} AS shelf"
    )
    [(last_shard,)] = sharded_index.agg(F.coalesce(F.max("shelf"), F.lit(0))).collect()
    shard_queries = queries.withColumn(
        "shelf", F.expr(f"explode(sequence(0L, {last_shard}L))")
    )
    cogrouped = _cogroup_query_batches(
        sharded_index,
        shard_queries,
        _count_query_batches(shard_queries, "shelf", batch_size),
        "shelf",
    )
    return cogrouped.applyInArrow(
        estimate_shard, "query_id long, segment long, bound long, promise double"
    )


def _search_segments(
    index: DataFrame,
    queries: DataFrame,
    probes: DataFrame,
    k: int,
    skip_own: bool,
    batch_size: int,
) -> DataFrame:
    """Return the top `k` documents scoring at least `floor` for each (`query_id`, `segment`) pair in `probes`."""

    def search_segment(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        if not len(batch):
            return HITS_SCHEMA.empty_table()
        segment = Segment.read(blocks)
        return pa.concat_tables(
            segment.hits(
                chunk["query_id"].to_numpy(),
                to_padded_matrix(chunk["weights"]),
                chunk["floor"].to_numpy(),
                k,
                skip_own,
            )
            for chunk in _iter_query_chunks(batch)
        )

    cogrouped = _cogroup_query_batches(
        index,
        probes.join(queries, "query_id"),
        _count_query_batches(probes, "segment", batch_size),
        "segment",
    )
    return cogrouped.applyInArrow(
        search_segment, "query_id long, vec_id long, score long"
    )


def _count_query_batches(
    queries: DataFrame, partition_col: str, batch_size: int
) -> DataFrame:
    """Count the query `batches` needed for each index partition that has queries."""
    return materialize(
        queries.groupBy(partition_col).agg(
            F.ceil(F.count("*") / batch_size).alias("batches")
        ),
        "demand",
    )


def _cogroup_query_batches(
    blocks: DataFrame, queries: DataFrame, batch_counts: DataFrame, partition_col: str
) -> PandasCogroupedOps:
    """Cogroup each index partition with each of its query batches. Partitions without queries aren't shuffled."""
    blocks = join_lookup(blocks, batch_counts, [partition_col]).withColumn(
        "batch", F.expr("explode(sequence(0, batches - 1))")
    )
    queries = join_lookup(queries, batch_counts, [partition_col]).withColumn(
        "batch", F.expr("pmod(xxhash64(query_id), batches)")
    )
    return (
        blocks.drop("batches")
        .groupBy(partition_col, "batch")
        .cogroup(queries.drop("batches").groupBy(partition_col, "batch"))
    )


def _iter_query_chunks(batch: pa.Table) -> Iterator[pa.Table]:
    return (
        batch[start : start + _QUERIES_PER_CHUNK]
        for start in range(0, len(batch), _QUERIES_PER_CHUNK)
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("weights").cast("array<long>")
    )
    valid = typed.where(
        "vec_id IS NOT NULL AND forall(weights, weight -> weight IS NOT NULL)"
    )
    return valid.groupBy("vec_id").agg(F.min("weights").alias("weights"))


def _simhash(weights: str) -> Column:
    """Compute a SimHash with one sign bit per fixed random hyperplane. Similar vectors tend to share leading bits."""

    @F.arrow_udf("long")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors)
        sign_bits = (
            matrix
            @ np.random.default_rng(0).standard_normal((matrix.shape[1], _SIMHASH_BITS))
            > 0
        )
        return pa.array(sign_bits @ (1 << np.arange(_SIMHASH_BITS)[::-1]))

    return hash_vectors(weights)
