"""Deduplicate a batch to one bar per (date, symbol) and match it against the stored bars.

Deduplication uses aggregates rather than windows to benefit from map-side partial aggregation: even a bar with a
billion duplicates is shuffled only once per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.schemas import BAR_KEY, NUMERIC_COLUMNS


def _deduplicate_by_key(
    batch: DataFrame, agg_func: str, order_by: list[str], extra_aggs: tuple[Column, ...]
) -> DataFrame:
    columns = [
        *order_by,
        *(
            name
            for name in NUMERIC_COLUMNS
            if name in batch.columns and name not in order_by
        ),
    ]
    by_key = batch.groupBy("symbol", "date")
    if len(order_by) == 1:
        # Fixed-width buffers keep this a hash aggregate; a struct would force a sort aggregate.
        return by_key.agg(
            *(
                F.expr(f"{agg_func}({name}, {order_by[0]}) AS {name}")
                for name in columns
            ),
            *extra_aggs,
        )
    selected_row = F.expr(
        f"{agg_func}(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS picked"
    )
    return by_key.agg(selected_row, *extra_aggs).select("*", "picked.*").drop("picked")


def first_bar_per_key(
    batch: DataFrame, order_by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the numeric columns of each key's first row by `order_by`, plus any `extra_aggs` over the key's rows.

    The ordering columns must not be null, and rows that tie on them must be exact duplicates.
    """
    return _deduplicate_by_key(batch, "min_by", order_by, extra_aggs)


def last_bar_per_key(
    batch: DataFrame, order_by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Like `first_bar_per_key`, but keep the last row, e.g. so that corrections supersede earlier values."""
    return _deduplicate_by_key(batch, "max_by", order_by, extra_aggs)


def merge_latest_quote_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two tables with unique keys, keeping the row with the higher `quote_id`. Numeric columns follow `left`."""
    quote = f"struct(quote_id, {', '.join(name for name in NUMERIC_COLUMNS if name in left.columns)})"
    keys = ["symbol", "date"]
    joined = left.selectExpr(*keys, f"{quote} AS one").join(
        right.selectExpr(*keys, f"{quote} AS other"), keys, "full"
    )
    return joined.withColumn("later", F.greatest("one", "other")).select(
        *keys, "later.*"
    )


def filter_new_bars(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of `batch` whose key isn't stored yet."""
    return batch.join(stored, BAR_KEY, "left_anti")
