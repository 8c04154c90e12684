"""Correlation and similarity search over stock returns.

Only matching pairs are emitted as rows. Each group of stocks is split into blocks of bounded size, each pair of blocks
forms a *tile*, and one task processes a tile using matrix multiplication. Larger groups simply have more tiles.
Input returns must already be filtered by `filter_return_outliers`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from candlemill.functions import matrices
from candlemill.functions.exact import to_ticks
from candlemill.operators.components import connected_components
from candlemill.operators.joins import join_lookup
from candlemill.operators.sectors import attach_sector
from candlemill.storage.scratch import materialize, materialize_if_large

MIN_DAYS = 60
CORRELATION_THRESHOLD = 0.8
SIMILARITY_THRESHOLD = 0.7
NUM_PEERS = 5

# Stocks per block, sized so that either kind of tile needs a few hundred megabytes at most. Large blocks reduce how
# often each stock is replicated, and tasks process them in smaller chunks.
CORRELATION_BLOCK_SIZE = 16_384
SIMILARITY_BLOCK_SIZE = 4096


def build_return_vectors(returns: DataFrame, least_days: int = MIN_DAYS) -> DataFrame:
    """Collect `days` and `ticks` arrays (at most one entry per day) for stocks with at least `least_days` returns."""
    # Both collect_list calls are in the same aggregation, so they see the rows in the same order.
    days = F.unix_date("date")
    ticks = to_ticks("daily_return_pct").cast("int")
    vectors = returns.groupBy("symbol").agg(
        F.collect_list(days).alias("days"), F.collect_list(ticks).alias("ticks")
    )
    return vectors.filter(f"size(days) >= {least_days}")


def _group_by_tile(
    vectors: DataFrame, group_cols: Sequence[str], block_size: int
) -> GroupedData:
    """Replicate each stock to every tile of its block, so each pair in a group is compared in exactly one tile."""
    block_counts = vectors.groupBy(*group_cols).agg(
        F.expr(f"CAST(ceil(count(*) / {block_size}) AS int) AS blocks")
    )
    return (
        join_lookup(vectors, materialize_if_large(block_counts), group_cols)
        .selectExpr(
            "*",
            "pmod(hash(symbol), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .withColumns(
            {
                "left_block": F.least("block", "other"),
                "right_block": F.greatest("block", "other"),
            }
        )
        .drop("blocks", "other")
        .groupBy(*group_cols, "left_block", "right_block")
    )


def _group_by_sector_tile(
    returns: DataFrame, sector_map: DataFrame, least_days: int, block_size: int
) -> GroupedData:
    sector_vectors = attach_sector(
        build_return_vectors(returns, least_days), sector_map
    ).filter("sector IS NOT NULL")
    return _group_by_tile(
        materialize(sector_vectors, "return-vectors"), ["sector"], block_size
    )


def correlated_pairs(
    returns: DataFrame,
    sector_map: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    least_days: int = MIN_DAYS,
    block_size: int = CORRELATION_BLOCK_SIZE,
) -> DataFrame:
    """Return all same-sector stock pairs whose return correlation over their common days is at least `threshold`.

    Stocks without a sector are excluded. The search is exact, so its cost is quadratic in the sector size.
    """
    return _group_by_sector_tile(
        returns, sector_map, least_days, block_size
    ).applyInArrow(
        lambda tile: matrices.correlated_pairs(tile, least_days, threshold),
        "symbol_a string, symbol_b string, sector string, common_days bigint, correlation double",
    )


def find_comovement_groups(
    returns: DataFrame,
    sector_map: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    least_days: int = MIN_DAYS,
    block_size: int = CORRELATION_BLOCK_SIZE,
) -> DataFrame:
    """Return the connected components of the `correlated_pairs` graph, each labeled with its smallest symbol.

    Each tile computes its local components first, so even a large, fully connected group produces few rows.
    """
    edges = _group_by_sector_tile(
        returns, sector_map, least_days, block_size
    ).applyInArrow(
        lambda tile: matrices.linked_stocks(tile, least_days, threshold),
        "symbol string, root string, sector string, links bigint",
    )
    edges = materialize(edges, "linked-stocks")
    degrees = edges.groupBy("symbol", "sector").agg(F.expr("sum(links) AS link_count"))
    members = connected_components(edges.select("symbol", "root")).withColumnRenamed(
        "node", "symbol"
    )
    groups = members.groupBy("component").agg(
        F.expr("min(symbol) AS group_symbol"), F.expr("count(*) AS group_size")
    )
    joined = join_lookup(members, materialize_if_large(groups), ["component"]).join(
        degrees, "symbol"
    )
    return joined.select("symbol", "group_symbol", "group_size", "sector", "link_count")


def find_similar_stocks(
    returns: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    num_peers: int = NUM_PEERS,
    least_days: int = MIN_DAYS,
    tables: int = 48,
    bits: int = 8,
    block_size: int = SIMILARITY_BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return each stock's top `num_peers` peers market-wide by cosine similarity of returns, with missing days as 0.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002). Each of `tables` hash tables buckets stocks
    by `bits` signature bits, so a pair at angle a collides with probability 1 - (1 - (1 - a/pi)^bits)^tables:
    99 percent at a cosine of 0.7 with the defaults. Each extra bit halves bucket size and needs a third more tables.
    Only signatures are replicated to all tables. A stock's return vector is sent to the tiles where it first collides
    with a candidate whose signature doesn't rule out the threshold, and all peers there are ranked by exact cosine.
    LSH can therefore miss a few peers, but recall is no lower in dense clusters and reported similarities are exact.
    """
    nonzero_vectors = build_return_vectors(returns, least_days).filter(
        "array_min(ticks) != 0 OR array_max(ticks) != 0"
    )
    vectors = materialize(nonzero_vectors, "return-vectors")
    signatures = vectors.mapInArrow(
        lambda batches: matrices.signatures(batches, tables, bits, seed),
        "symbol string, signature binary, buckets array<bigint>",
    )
    bucketed = materialize(signatures, "signatures").selectExpr(
        "* EXCEPT (buckets)", "posexplode(buckets) AS (no, bucket)"
    )
    candidates = _group_by_tile(bucketed, ["no", "bucket"], block_size).applyInArrow(
        lambda tile: matrices.filter_peer_candidates(tile, bits, threshold),
        "symbol string, no int, bucket bigint, block int, left_block int, right_block int",
    )
    tiles = candidates.join(vectors, "symbol").groupBy(
        "no", "bucket", "left_block", "right_block"
    )
    peers = tiles.applyInArrow(
        lambda tile: matrices.find_top_k_peers(tile, num_peers, threshold),
        "symbol string, peer string, similarity double",
    )
    # A pair that collides in several buckets can produce duplicate rows with the same similarity.
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    top_peers = peers.withColumn("position", F.dense_rank().over(rank_window)).filter(
        f"position <= {num_peers}"
    )
    return top_peers.select("symbol", "peer", "position", "similarity").distinct()
