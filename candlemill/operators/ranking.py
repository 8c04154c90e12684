"""Exact ranks, medians and row numbers for groups too large for one task, such as all stocks on one date.

Each group is bucketed into *slices* of contiguous values. A partial aggregate with a small result counts the rows
in each slice, which gives every slice its row offset. A window partition then holds at most one slice.
Grouping columns must not be null.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.rolling import cumulative_frame, unbounded_frame
from candlemill.operators.joins import join_lookup
from candlemill.session import get_shuffle_partitions
from candlemill.storage.scratch import materialize, materialize_if_large


def with_quantile_slice(df: DataFrame, value_col: str) -> DataFrame:
    """Add `slice`, a bucket index that increases with the numeric `value_col` and is -1 for nulls.

    Boundaries are quantiles, and each boundary value gets its own slice. Regardless of skew, a slice therefore holds
    either one distinct value or at most about one task's share of the rows. Boundaries are computed eagerly, so task
    retries are deterministic.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        value_col,
        [i / num_partitions for i in range(num_partitions)],
        0.25 / num_partitions,
    ) or [0.0]
    boundaries = {
        -math.inf,
        *quantiles,
        *(math.nextafter(quantile, math.inf) for quantile in quantiles),
        math.inf,
    }
    sliced = Bucketizer(
        splits=sorted(boundaries), inputCol=value_col, outputCol="slice"
    ).transform(df)
    return sliced.withColumn("slice", F.expr("coalesce(CAST(slice AS int), -1)"))


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    spread_by: str,
) -> DataFrame:
    """Add `output_col`, the descending rank of `value_col` within each group. Ties leave gaps and nulls tie for last.

    All rows in a single-value slice have the same rank, so `spread_by` salts them across tasks.
    """
    sliced = with_quantile_slice(df, value_col)
    return rank_slices(
        sliced,
        sliced.groupBy(*group_cols, "slice").agg(*slice_stats_exprs(value_col)),
        group_cols,
        value_col,
        output_col,
        spread_by,
    )


def slice_stats_exprs(value_col: str) -> list[Column]:
    """Return aggregate expressions for a slice's row count (`size`) and whether its values are equal (`all_tied`)."""
    return [
        F.expr("count(*) AS size"),
        F.expr(f"min({value_col}) <=> max({value_col}) AS all_tied"),
    ]


def rank_slices(
    sliced: DataFrame,
    slice_stats: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    spread_by: str,
) -> DataFrame:
    """Rank like `with_rank`, given the output of `with_quantile_slice` and precomputed `slice_stats_exprs` results."""
    cumulative_size = F.sum("size").over(
        cumulative_frame(Window.partitionBy(*group_cols).orderBy(F.desc("slice")))
    )
    offsets = slice_stats.withColumn("rows_ahead", cumulative_size - F.col("size"))
    offsets = offsets.select(*group_cols, "slice", "all_tied", "rows_ahead")

    slice_window = Window.partitionBy(
        *group_cols, "slice", F.expr(f"if(all_tied, {spread_by}, NULL)")
    ).orderBy(F.desc(value_col))
    rank = F.col("rows_ahead") + F.rank().over(slice_window)
    with_offsets = join_lookup(
        sliced, materialize_if_large(offsets), [*group_cols, "slice"]
    )
    return with_offsets.withColumn(output_col, rank).drop(
        "slice", "all_tied", "rows_ahead"
    )


def _find_partition_at_position(
    sizes: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Find which of each group's ordered partitions holds row number `place`, and make `place` relative to it."""
    offset = F.sum("size").over(
        cumulative_frame(Window.partitionBy(*group_cols).orderBy(order_col))
    ) - F.col("size")
    return (
        sizes.withColumn("place", F.col("place") - offset)
        .filter("place BETWEEN 1 AND size")
        .drop("size")
    )


def compute_lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact median, using the lower middle value for even counts. Scans `df` three times."""
    sliced = with_quantile_slice(df.filter(f"{value_col} IS NOT NULL"), value_col)
    size_expr = F.expr("count(*) AS size")
    median_position = F.expr(
        f"(sum(size) OVER (PARTITION BY {', '.join(group_cols)}) + 1) div 2"
    )
    slice_stats = (
        sliced.groupBy(*group_cols, "slice")
        .agg(size_expr)
        .withColumn("place", median_position)
    )
    candidates = join_lookup(
        sliced,
        materialize_if_large(
            _find_partition_at_position(slice_stats, group_cols, "slice")
        ),
        [*group_cols, "slice"],
    )
    return _find_partition_at_position(
        candidates.groupBy(*group_cols, "place", value_col).agg(size_expr),
        group_cols,
        value_col,
    ).drop("place")


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_rows`, the group's row count.

    Rows are sorted ascending by `order_cols`, which must be unique within a group. The sort key may have several
    columns of any type, so Spark's range partitions serve as slices. Partition and row IDs are materialized first,
    because range boundaries are sampled and could change on recomputation.
    """
    numbered = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        ),
        "positions",
    )
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    slice_stats = numbered.groupBy(*group_cols, "slice").agg(
        F.expr("count(*) AS size"), F.expr("max(serial) AS last_serial")
    )
    offsets = slice_stats.select(
        *group_cols,
        "slice",
        (
            F.sum("size").over(cumulative_frame(group_window)) - F.col("last_serial")
        ).alias("shift"),
        F.sum("size").over(unbounded_frame(group_window)).alias("group_rows"),
    )
    with_offsets = join_lookup(
        numbered, materialize_if_large(offsets), [*group_cols, "slice"]
    )
    return with_offsets.withColumn("position", F.expr("serial + shift")).drop(
        "slice", "serial", "shift"
    )
