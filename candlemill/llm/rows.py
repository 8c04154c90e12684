"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.rolling import preceding_frame, cumulative_frame
from candlemill.operators.joins import join_lookup
from candlemill.storage.scratch import materialize, materialize_if_large

ROW_COLUMN = "row"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_PER_ROUND = 1024


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < math.inf), F.lit(False)
    )


def document_key(*columns: str) -> Column:
    """Return a non-null 16-byte hash of `text` and `columns`.

    This is the join key between results and documents, because IDs may be null or duplicated.
    """
    return F.unhex(
        F.md5(F.to_json(F.struct(F.xxhash64("text").alias("text"), *columns)))
    )


def pack_rows(df: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Nest each row in a struct and add `extra_cols` alongside it, avoiding column name collisions."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse `pack_rows`. Each of `result_cols` replaces the original column of the same name, or is appended."""
    columns = {
        name.lower(): F.col(ROW_COLUMN)[name].alias(name)
        for name in packed_df.schema[ROW_COLUMN].dataType.names
    }
    return packed_df.select(
        *(columns | {name: F.col(name) for name in result_cols}).values()
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `value_col` per group, ordered by `order_cols`.

    The ordering must be unique within each group. Rows are range-partitioned to support groups of any size: each
    partition is summed independently, then offset by the totals of the preceding partitions. The partitions are
    materialized first because their boundaries are sampled and could change on recomputation.
    """
    ranges = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    ranges = materialize(ranges, "ranges")
    totals = ranges.groupBy(*group_cols, "range").agg(F.sum(value_col).alias("total"))
    preceding_total = F.sum("total").over(
        preceding_frame(Window.partitionBy(*group_cols).orderBy("range"))
    )
    offsets = materialize_if_large(
        totals.select(
            *group_cols, "range", F.coalesce(preceding_total, F.lit(0)).alias("shift")
        )
    )

    local_total = F.sum(value_col).over(
        cumulative_frame(Window.partitionBy(*group_cols, "range").orderBy(*order_cols))
    )
    joined_df = join_lookup(ranges, offsets, [*group_cols, "range"], match_nulls=True)
    return joined_df.withColumn("running_total", F.col("shift") + local_total).drop(
        "range", "shift"
    )


def replicate_rows(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times (at least once), with a zero-based index in `copy`.

    Large counts are split into batches and distributed across tasks.
    """
    batches = df.withColumn(
        "copy", F.expr(f"explode(sequence(0, {count_col} - 1, {_COPIES_PER_ROUND}))")
    )
    copy_index = F.expr(
        f"explode(sequence(copy, least(copy + {_COPIES_PER_ROUND}, {count_col}) - 1))"
    )
    return (
        batches.repartition(key_col, "copy")
        .withColumn("copy", copy_index)
        .drop(count_col)
    )


def assign_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Add `block` and replicate each row to the tiles (`low`, `high`) pairing it with blocks in [0, `num_partners`)."""
    blocked_df = df.withColumns({"block": block, "partner": num_partners}).filter(
        "partner > 0"
    )
    paired_df = blocked_df.withColumn(
        "partner", F.expr("explode(sequence(0, partner - 1))")
    )
    return paired_df.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
