"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a data directory."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.embedding_dedup import find_near_duplicate_vectors
from candlemill.llm.line_dedup import remove_boilerplate
from candlemill.llm.mixing import assign_cyclic_weights, plan_mix
from candlemill.llm.near_dedup import cluster_near_duplicates
from candlemill.llm.packing import plan_packing
from candlemill.llm.pii import detect_pii, train_pii_tagger
from candlemill.llm.pii_examples import build_synthetic_examples
from candlemill.llm.pii_patterns import PATTERN_KINDS
from candlemill.llm.rows import document_key, word_count
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.top_k import build_index, quantize, search
from candlemill.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from candlemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    fit_template_tree,
    build_rule_table,
)
from candlemill.operators.joins import join_lookup
from candlemill.storage.scratch import materialize, create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `taken` per document for a corpus-sized mix, with at most three repetitions each."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit.

    Without `cache_dir`, the cache starts empty and every distinct text is tokenized.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, tokenizer_path, cache_dir or create_scratch_dir(spark, "token-cache")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels are used for evaluation and never training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and toxic `spans`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_docs = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return detect_pii(docs, train_pii_tagger(build_synthetic_examples(spark))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to sequences of up to 2,048 words from at most four sources.

    Documents in the same `near_duplicates` cluster never share a sequence.
    """
    docs = read_table(spark, data_dir, "documents")
    duplicates = cluster_near_duplicates(docs).filter("class_size > 1")
    # A struct gives a non-null cluster key even when `class_id` is null.
    clusters = materialize(
        duplicates.select(
            "key", F.struct("class_id", "class_size").alias("class")
        ).distinct(),
        "classes",
    )
    # Planning only compares texts for equality, so carry hashes through the join instead of the full text.
    derived_cols = (
        document_key("doc_id").alias("key"),
        F.xxhash64("text").alias("text"),
        word_count().alias("words"),
    )
    doc_sizes = materialize(docs.select("doc_id", "source", *derived_cols), "sizes")
    plan = plan_packing(
        join_lookup(doc_sizes, clusters, ["key"], "left"),
        size=F.col("words"),
        cluster=F.col("class"),
    )
    return plan.select(
        "sequence_id",
        "offset",
        "doc_id",
        "copy",
        "start",
        "length",
        "source",
        "cluster",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag (five-word shingles, similarity threshold 0.8)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector ID, with weights quantized to floor(64 x)."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("weights")
    )
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources, returning each document's text and removed line count."""
    return remove_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    URL templates are learned from pages whose path ends in the ID of a labelled document. A page is labelled bad if
    that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_id = F.regexp_extract(
        "url", r"^[^?#]*/([0-9]+)(/|\.html)?([?#]|$)", 1
    ).try_cast("long")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    tree = fit_template_tree(
        join_lookup(pages.select("url", url_doc_id.alias("doc_id")), labels, ["doc_id"])
    )
    return classify_urls(pages, build_rule_table(spark, URL_RULES), tree).drop("url")


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "source_mix": source_mix,
    "token_counts": token_counts,
    "embedding_duplicates": embedding_duplicates,
    "toxicity_scores": toxicity_scores,
    "personal_data": personal_data,
    "sequence_packing": sequence_packing,
    "near_duplicates": near_duplicates,
    "top_neighbours": top_neighbours,
    "line_dedup": line_dedup,
    "url_verdicts": url_verdicts,
}
