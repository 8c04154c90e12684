"""Mixing sources to target weights by systematic sampling (Madow, 1949).

Every document in a source has the same, usually fractional, expected number of copies. The running total of these
values is shifted by one random offset per source, and a document is sampled once for each integer its interval crosses.
Its copy count is therefore the expected value rounded up or down, and each source deviates from its target by less than
the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.rows import (
    document_key,
    pack_rows,
    unpack_rows,
    with_running_total,
    word_count,
)
from candlemill.operators.joins import join_lookup
from candlemill.operators.ranking import with_position
from candlemill.storage.scratch import materialize

# Decimal sums are order-independent, so the sample does not depend on partitioning.
_DECIMAL_SCALE = 12
_DECIMAL_TYPE = f"decimal(17, {_DECIMAL_SCALE})"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, ordering sources by code point, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("is_null")).distinct()
    ranked = with_position(materialize(sources, "sources"), [], ["is_null", "source"])
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[(F.col("position") - 1) % len(weight_cycle)].alias("weight")
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Return each `source` with its `source_size` and `target`, allocating `share` times the total size by weight.

    Targets are capped at `max_repeats` times the source size, and the excess is iteratively redistributed to the other
    sources by weight. If every weighted source reaches its cap, the mix is smaller than requested.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    weights = materialize(
        valid_weights.groupBy("source").agg(F.max("weight").alias("weight")), "weights"
    )
    sources = join_lookup(source_sizes, weights, ["source"], "left", match_nulls=True)
    sources = materialize(
        sources.withColumn("weight", F.expr("CAST(coalesce(weight, 0) AS double)")),
        "sources",
    )

    # `scale` is the target size per unit of weight. Each iteration increases it until no more sources reach their cap.
    cap = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        [(next_scale,)] = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).collect()
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * scale).alias("target"),
            )
        scale = next_scale


def systematic_sample(
    df: DataFrame, group_col: str, order_by: Sequence[str], expected: Column, seed: int
) -> DataFrame:
    """Add `copies` by rounding `expected` up or down, keeping each group's running total within 1 of its expected value."""
    with_totals = with_running_total(
        df.withColumn("expected", expected.cast(_DECIMAL_TYPE)),
        [group_col],
        order_by,
        "expected",
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), group_col), F.lit(10**_DECIMAL_SCALE))
        / 10**_DECIMAL_SCALE
    ).cast(_DECIMAL_TYPE)
    interval_end = (
        F.col("running_total").cast(f"decimal(30, {_DECIMAL_SCALE})") + offset
    )
    copies = F.floor(interval_end) - F.floor(interval_end - F.col("expected"))
    return with_totals.withColumn("copies", copies.cast("int")).drop(
        "expected", "running_total"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a per-document sampling plan: `key`, `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    `weights` has the columns `source` and `weight`. Sources without a positive, finite weight are not sampled; if a
    source has several, the largest is used. `size` measures a document and defaults to its word count. Documents are
    sorted by size so that the sample covers short and long ones evenly, with ties broken by `key`. The plan is
    deterministic for a given `seed`.

    Null sources and null ids are treated as regular values. Rows are deduplicated by id, source and text. Null or
    negative sizes are treated as 0, as is the size of a null or empty text, and such documents are never sampled.
    Texts are never truncated. Empty input returns no rows. Other columns are ignored.
    """
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    doc_sizes = docs.select(
        document_key("doc_id", "source").alias("key"),
        "doc_id",
        "source",
        size.alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("key", "doc_id", "source").agg(F.max("size").alias("size")),
        "sizes",
    )

    with_targets = join_lookup(
        doc_sizes,
        compute_source_targets(doc_sizes, weights, share, max_repeats),
        ["source"],
        match_nulls=True,
    )
    expected = F.expr("if(size > 0, target / source_size, 0)")
    return systematic_sample(with_targets, "source", ["size", "key"], expected, seed)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document, with all its columns, according to its `copies` in a plan from `plan_mix`."""
    deduplicated = pack_rows(docs, key=document_key("doc_id", "source")).dropDuplicates(
        ["key"]
    )
    sampled = deduplicated.join(
        plan.filter("copies > 0").select("key", "copies"), "key"
    )
    return unpack_rows(
        sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
