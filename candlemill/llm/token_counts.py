"""Cached token counting, so that each distinct text is tokenized only once within and across runs.

The cache is a Parquet directory of (digest, n_tokens), partitioned by tokenizer version. Each row is independently
valid, so interrupted or concurrent runs can at worst leave missing or duplicate entries.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from candlemill.llm.encoders import TokenCounter
from candlemill.operators.joins import join_lookup
from candlemill.session import create_empty_df
from candlemill.storage import files
from candlemill.storage.scratch import materialize

_CACHE_SCHEMA = StructType().add("digest", BinaryType()).add("n_tokens", LongType())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `was_cached` for each row of `docs`.

    Counts are computed on `text` after the optional `normalize`, which should match the training preprocessing. Texts
    with the same content share one entry in `cache_dir`. Cache misses are tokenized once and appended to the cache.
    `tokenizer_path` is a .json or .model file on the calling machine; its few megabytes are serialized with the tasks.

    Null text is treated as empty, with 0 bytes and tokens. Texts are never truncated. Null IDs and duplicate rows are
    preserved. Empty input returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    counter = TokenCounter(tokenizer_path)
    cache_path = f"{cache_dir}/tokenizer={counter.version}"
    content = F.coalesce(
        normalize(F.col("text")) if normalize else F.col("text"), F.lit("")
    )
    contents = docs.select("doc_id", content.alias("content")).withColumn(
        "digest", F.unhex(F.sha2("content", 256))
    )
    doc_digests = contents.select(
        "doc_id", "digest", F.octet_length("content").cast("long").alias("n_bytes")
    )
    doc_digests = materialize(doc_digests, "digests")

    # An inner join lets Spark broadcast the digests of a small batch and scan a large cache without shuffling it.
    digests = materialize(doc_digests.select("digest").distinct(), "distinct-digests")
    hits = (
        _read_cache(spark, cache_path)
        .join(digests, "digest")
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts = materialize(hits, "hits").withColumn("was_cached", F.lit(True))

    misses = materialize(digests.join(counts, "digest", "left_anti"), "misses")
    if not misses.isEmpty():
        # Spark pushes this join below the shuffle if the cache misses are small enough to broadcast.
        new_contents = (
            contents.select("digest", "content")
            .dropDuplicates(["digest"])
            .join(misses, "digest", "left_semi")
        )
        new_counts = materialize(_encode(new_contents, counter), "encoded")
        new_counts.write.mode("append").parquet(cache_path)
        counts = counts.unionByName(new_counts.withColumn("was_cached", F.lit(False)))
    return join_lookup(doc_digests, counts, ["digest"]).drop("digest")


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    exists = bool(files.list_matching_names(spark, cache_path))
    return (
        spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
        if exists
        else create_empty_df(spark, _CACHE_SCHEMA)
    )


def _encode(contents: DataFrame, counter: TokenCounter) -> DataFrame:
    @F.arrow_udf("long")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return counter.count(texts)

    return contents.select("digest", count_batch_tokens("content").alias("n_tokens"))
