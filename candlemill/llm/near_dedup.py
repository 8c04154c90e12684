"""Near-duplicate clustering using Order MinHash candidates, banded alignment verification and connected components.

Texts that share a sketch form a bucket. Any two near-duplicates in a bucket end up in the same cluster, regardless of
bucket size, without materializing all of the bucket's pairs:

1. Deduplicate identical texts, then align each text with the leader of each of its buckets. This resolves a group of
   near-duplicates with a few alignments per member.
2. In buckets that still span multiple clusters, prune texts that share too few shingles with other clusters to meet
   the threshold. This eliminates texts that only have a passage in common.
3. Split the rest of each bucket into blocks of bounded size, and link clusters across one pair of blocks at a time.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.order_minhash import OrderMinHash, hash_words
from candlemill.llm.rows import document_key, assign_tiles, pack_rows, unpack_rows
from candlemill.operators.components import connected_components
from candlemill.operators.joins import join_lookup
from candlemill.storage.scratch import materialize

_SKETCH_TYPE = pa.struct([("digest", pa.binary()), ("sketches", pa.list_(pa.int64()))])
_EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash(), block_size: int = 256
) -> DataFrame:
    """Return `key`, `doc_id`, the cluster's `class_id` and `class_size`, and a `kept` flag for every row of `docs`.

    A cluster contains documents that are near-duplicates, directly or transitively. Case, punctuation and whitespace
    are ignored. The document with the lowest id is kept and identifies the cluster; null ids sort last, and ties are
    broken by `key`. `block_size` limits the texts compared per task and does not affect the result.

    A text with no words matches only identical texts, with null treated as empty. Long texts are sketched and aligned
    in full. Duplicate rows are all returned with the same result. Empty input returns no rows. Other columns are ignored.
    """
    doc_sketches = docs.select(
        document_key("doc_id").alias("key"),
        "doc_id",
        _sketch("text", minhash).alias("sketched"),
    )
    doc_sketches = materialize(
        doc_sketches.select("key", "doc_id", "sketched.*"), "sketches"
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "key")
    ).alias("first")
    texts = doc_sketches.groupBy("digest").agg(
        first_doc, F.count("*").alias("copies"), F.first("sketches").alias("sketches")
    )
    texts = materialize(
        texts.withColumn("node", F.monotonically_increasing_id()), "texts"
    )

    clustered = materialize(
        _with_cluster(
            texts.drop("sketches"),
            _find_text_components(docs, texts, minhash, block_size),
        ),
        "classed",
    )
    clusters = clustered.groupBy("class").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    assignments = join_lookup(clustered.select("digest", "class"), clusters, ["class"])
    return join_lookup(
        doc_sketches.drop("sketches"), assignments, ["digest"]
    ).selectExpr(
        "key",
        "doc_id",
        "keeper.doc_id AS class_id",
        "class_size",
        "key = keeper.key AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the one kept row of `docs`, with all its columns, for each cluster from `cluster_near_duplicates`."""
    canonical_keys = (
        cluster_near_duplicates(docs, minhash).filter("kept").select("key").distinct()
    )
    return unpack_rows(
        pack_rows(docs, key=document_key("doc_id"))
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
    )


def _find_text_components(
    docs: DataFrame, texts: DataFrame, minhash: OrderMinHash, block_size: int
) -> DataFrame:
    """Return the connected `component` of each `node` that has a near-duplicate."""
    members = texts.select("node", F.explode("sketches").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    buckets = materialize(buckets.filter("size > 1").drop("size"), "buckets")
    members = materialize(join_lookup(members, buckets, ["bucket"]), "members")
    words = _read_words(docs, texts.join(members.select("node").distinct(), "node"))

    leader_pairs = materialize(
        members.filter("node != leader").select("leader", "node").distinct(),
        "leader-pairs",
    )
    components = connected_components(
        materialize(_verify_leader_pairs(leader_pairs, words, minhash), "leader-links")
    )

    unresolved = _filter_multi_cluster_buckets(
        _with_cluster(members.drop("leader"), components)
    )
    candidates = _find_candidate_nodes(
        unresolved.select("node", "class").distinct().join(words, "node"), minhash
    )
    remaining = _filter_multi_cluster_buckets(
        unresolved.drop("size").join(candidates, "node")
    )
    edges = materialize(
        _link_in_tiles(remaining.join(words, "node"), minhash, block_size), "tile-links"
    )
    return (
        components
        if edges.isEmpty()
        else connected_components(components.select("node", "component").union(edges))
    )


def _sketch(text_col: str, minhash: OrderMinHash) -> Column:
    """Compute the `digest` and `sketches` of a text's words. A text with no words gets a raw-text digest and no sketches."""

    @F.arrow_udf("struct<digest binary, sketches array<long>>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        results = [
            (
                (
                    hashlib.blake2b(words, digest_size=16).digest(),
                    minhash.sketch(minhash.shingles(words)).view(np.int64),
                )
                if len(words)
                else (
                    hashlib.blake2s(
                        (text.as_py() or "").encode(), digest_size=16
                    ).digest(),
                    [],
                )
            )
            for text, words in zip(texts, hash_words(texts), strict=True)
        ]
        return pa.array(results, _SKETCH_TYPE)

    return compute_sketches(text_col)


def _read_words(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `node`, `sketches` and hashed `words` for the given subset of distinct texts."""

    @F.arrow_udf("binary")
    def compute_word_hashes(contents: pa.Array) -> pa.Array:
        return pa.array(
            [words.tobytes() for words in hash_words(contents)], pa.binary()
        )

    candidates = materialize(
        texts.select("first.key", "node", "sketches"), "candidates"
    )
    contents = docs.select(document_key("doc_id").alias("key"), "text").dropDuplicates(
        ["key"]
    )
    return materialize(
        contents.join(candidates, "key").select(
            "node", "sketches", compute_word_hashes("text").alias("words")
        ),
        "words",
    )


def _shingles(
    words: pa.Array | pa.ChunkedArray, minhash: OrderMinHash
) -> Iterator[np.ndarray]:
    return (
        minhash.shingles(np.frombuffer(hashes.as_py(), np.uint32)) for hashes in words
    )


def _with_cluster(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("class", F.coalesce("component", "node"))
        .drop("component")
    )


def _verify_leader_pairs(
    pairs: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the (`leader`, `node`) pairs that are near-duplicates. Each node has at most one leader per sketch."""

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(minhash.are_near, _shingles(left, minhash), _shingles(right, minhash)),
            pa.bool_(),
        )

    with_leader_words = join_lookup(
        pairs, words.selectExpr("node AS leader", "words AS leader_words"), ["leader"]
    )
    return (
        with_leader_words.join(words, "node")
        .filter(is_near_duplicate("leader_words", "words"))
        .select("leader", "node")
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters (`class`), along with the bucket `size`."""
    members = materialize(members, "members")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.expr("min(class) != max(class) AS is_mixed")
    )
    return join_lookup(
        members,
        materialize(buckets.filter("is_mixed").drop("is_mixed"), "buckets"),
        ["bucket"],
    )


def _find_candidate_nodes(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return the nodes that share enough shingles with other clusters. Each unshared shingle costs one edit."""

    @F.arrow_udf("array<long>")
    def compute_shingles(words: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in _shingles(words, minhash)],
            pa.list_(pa.int64()),
        )

    shingles = texts.select(
        "node", "class", compute_shingles("words").alias("shingles")
    )
    shingles = shingles.select(
        "node",
        "class",
        F.size("shingles").alias("length"),
        F.explode("shingles").alias("shingle"),
    )
    shingles = materialize(shingles, "shingles")
    shared = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(class) != max(class) AS is_shared"))
        .filter("is_shared")
    )
    matched = join_lookup(
        shingles.drop("class"),
        materialize(shared.select("shingle"), "shared-shingles"),
        ["shingle"],
    )
    shared_counts = matched.groupBy("node", "length").count()
    return shared_counts.filter(
        F.col("count") >= F.floor(F.col("length") * minhash.threshold)
    ).select("node")


def _link_in_tiles(
    members: DataFrame, minhash: OrderMinHash, block_size: int
) -> DataFrame:
    """Link clusters that have near-duplicates in the same bucket, comparing each pair only in its first shared bucket."""

    def link_tile(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        sketches = np.stack(tile["sketches"].to_numpy())
        pair_mask = np.outer(
            blocks == tile["low"][0].as_py(), blocks == tile["high"][0].as_py()
        )
        pair_mask = np.triu(pair_mask | pair_mask.T, 1)
        for prev_sketch in sketches.T[
            : sketches[0].tolist().index(tile["bucket"][0].as_py())
        ]:
            pair_mask &= prev_sketch[:, None] != prev_sketch
        if not pair_mask.any():
            return _EDGE_SCHEMA.empty_table()
        edges = minhash.link_classes(
            list(_shingles(tile["words"], minhash)), tile["class"].to_numpy(), pair_mask
        )
        return pa.table(
            [[a for a, _ in edges], [b for _, b in edges]], schema=_EDGE_SCHEMA
        )

    num_blocks = F.ceil(F.col("size") / block_size)
    tiles = assign_tiles(members, F.pmod(F.xxhash64("node"), num_blocks), num_blocks)
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        link_tile, "a long, b long"
    )
