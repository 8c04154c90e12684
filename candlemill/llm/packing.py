"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024) with conflict constraints.

A document is split into chunks only if it exceeds the sequence length. Chunks are hash-partitioned into shards of
bounded size, so each shard is a small sample of the corpus regardless of skew in sources or duplicate clusters. Each
shard is packed by a single task.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.rows import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    replicate_rows,
    word_count,
)
from candlemill.operators.joins import join_lookup
from candlemill.storage.scratch import materialize


@dataclass(frozen=True)
class PackingConstraints:
    """Per-sequence constraints, in addition to the limit of one chunk per duplicate cluster.

    `capacity` is the maximum sequence length and `max_sources` the maximum number of distinct sources. `apart` lists
    pairs of sources that cannot share a sequence; a source paired with itself is limited to one chunk per sequence.
    """

    capacity: int = 2048
    max_sources: int = 4
    apart: tuple[tuple[str | None, str | None], ...] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("capacity and max_sources must be positive")


class _Bin(NamedTuple):
    """An open sequence with bitmasks of its sources and clusters. Sorts by remaining capacity, then creation order."""

    room: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    chunks: Iterable[tuple[int, Hashable, Hashable]], constraints: PackingConstraints
) -> Iterator[tuple[int, int]]:
    """Assign each (length, source, cluster) to the fullest eligible bin and yield its (bin ID, offset)."""
    source_bits = defaultdict(lambda: 1 << len(source_bits))
    cluster_bits = defaultdict(lambda: 1 << len(cluster_bits))
    conflict_masks = defaultdict(int)
    for source_a, source_b in constraints.apart:
        conflict_masks[source_a] |= source_bits[source_b]
        conflict_masks[source_b] |= source_bits[source_a]

    bins: list[_Bin] = []
    for length, source, cluster in chunks:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        for index in range(bisect_left(bins, (length,)), len(bins)):
            _, _, source_mask, cluster_mask = bins[index]
            exceeds_max_sources = (
                source_mask | source_bit
            ).bit_count() > constraints.max_sources
            if not (
                cluster_mask & cluster_bit
                or source_mask & conflict_masks[source]
                or exceeds_max_sources
            ):
                remaining, bin_id, source_mask, cluster_mask = bins.pop(index)
                break
        else:
            remaining, bin_id, source_mask, cluster_mask = _Bin(
                constraints.capacity, len(bins)
            )
        insort(
            bins,
            _Bin(
                remaining - length,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
        yield bin_id, constraints.capacity - remaining


def plan_packing(
    docs: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    size: Column | None = None,
    cluster: Column | None = None,
    shard_size: int = 4096,
) -> DataFrame:
    """Split each row of `docs` into chunks and assign every chunk to a sequence.

    Each output row maps `length` units from `start` of a document (`key`, `doc_id`, `source`, `cluster`, `copy`) to an
    `offset` in `sequence_id`. `size` is the document length and defaults to the word count. Documents with the same
    `cluster`, such as a near-duplicate cluster, never share a sequence; if it is null or omitted, the text is used
    instead. Each shard holds about `shard_size` chunks. Ties are broken by `key` and bin creation order, so the result
    is deterministic.

    Duplicate rows are all packed, in separate sequences, and numbered by `copy`. Null sources and IDs are treated as
    regular values. Documents with a null or non-positive size, such as null or empty texts, produce no chunks. There is
    no limit on chunks per document. Empty input returns no rows. Other columns are ignored.
    """
    size = word_count() if size is None else size.cast("long")
    text_hash = F.xxhash64("text")
    cluster = (
        text_hash
        if cluster is None
        else F.when(cluster.isNull(), text_hash).otherwise(F.xxhash64(cluster))
    )
    group_cols = [
        document_key("doc_id").alias("key"),
        "doc_id",
        "source",
        cluster.alias("cluster"),
    ]
    doc_sizes = docs.groupBy(*group_cols).agg(
        F.max(size).alias("size"), F.count("*").alias("n")
    )
    doc_sizes = materialize(doc_sizes.filter("size > 0"), "items")
    [(num_chunks,)] = doc_sizes.agg(
        F.sum(F.col("n") * F.ceil(F.col("size") / constraints.capacity))
    ).collect()
    num_shards = math.ceil((num_chunks or 1) / shard_size)

    chunks = (
        replicate_rows(doc_sizes, "key", "n")
        .withColumn(
            "start", F.expr(f"explode(sequence(0, size - 1, {constraints.capacity}))")
        )
        .withColumn(
            "length",
            F.expr(f"CAST(least(size - start, {constraints.capacity}) AS int)"),
        )
        .drop("size")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in ("key", "source", "cluster", "copy", "start")
        ]
        base_id = shard["shard"][0].as_py() << 32
        shard = shard.drop_columns("shard").sort_by(
            [("length", "descending"), *tiebreakers]
        )
        shard_chunks = zip(
            *(shard[name].to_pylist() for name in ("length", "source", "cluster"))
        )
        bin_ids, offsets = zip(*pack_best_fit(shard_chunks, constraints))
        shard = shard.append_column(
            "sequence_id",
            pa.array([base_id + bin_id for bin_id in bin_ids], pa.int64()),
        )
        return shard.append_column("offset", pa.array(offsets, pa.int32()))

    output_schema = (
        StructType(list(chunks.schema))
        .add("sequence_id", "long")
        .add("offset", "integer")
    )
    sharded_chunks = chunks.withColumn(
        "shard", F.pmod(F.xxhash64(*chunks.columns), F.lit(num_shards))
    )
    return sharded_chunks.groupBy("shard").applyInArrow(pack_shard, output_schema)


def pack_sequences(
    docs: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: Column | None = None,
) -> DataFrame:
    """Pack documents by word count, returning `sequence_id`, `n_words`, and `doc_ids` and `texts` in chunk order.

    Concatenating a document's chunks restores its text without leading whitespace. See `plan_packing` for edge cases.
    """
    texts = docs.select(document_key("doc_id").alias("key"), "text").dropDuplicates(
        ["key"]
    )
    words = texts.select(
        "key",
        F.regexp_extract_all(
            "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        ).alias("words"),
    )
    chunks = F.transform(
        F.expr(f"sequence(0L, array_size(words), {constraints.capacity})"),
        lambda start: F.struct(
            start, F.array_join(F.slice("words", start + 1, constraints.capacity), "")
        ),
    )
    chunk_texts = words.select("key", F.inline(chunks).alias("start", "text"))

    plan = plan_packing(docs, constraints, cluster=cluster).drop(
        "source", "cluster", "copy"
    )
    plan_with_text = join_lookup(
        materialize(plan, "placements"), chunk_texts, ["key", "start"]
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
    sequences = plan_with_text.groupBy("sequence_id").agg(
        F.sum("length").alias("n_words"), sorted_chunks.alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id", "n_words", "pieces.doc_id AS doc_ids", "pieces.text AS texts"
    )
