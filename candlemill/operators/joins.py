"""Join strategies for large tables: skew-aware joins to lookups that grow with the data, and large-to-large joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.schemas import BAR_KEY
from candlemill.session import fits_broadcast, get_shuffle_partitions
from candlemill.storage.scratch import materialize

_MAX_HOT_KEYS = 10_000

# Sketch counters per requested key. This bounds the count error to a small fraction of the average partition size.
_COUNTERS_PER_KEY = 32


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more rows than the average partition, or None if there are none.

    Takes one pass over the key columns and no shuffle. There can't be more hot keys than partitions.
    """
    key_hash = f"xxhash64({', '.join(key_cols)})"
    num_partitions = min(get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
    sketch = f"approx_top_k({key_hash}, {num_partitions}, {num_partitions * _COUNTERS_PER_KEY})"
    [(total_rows, top_keys)] = df.selectExpr("count(*)", sketch).collect()
    hot_hashes = [
        f"{value}L" for value, count in top_keys if count * num_partitions > total_rows
    ]
    return F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `facts` to `lookup` without concentrating a skewed join key in a single task.

    The lookup is broadcast if it is small enough. Otherwise only its hot-key rows are broadcast, and the remaining
    facts use a shuffle join. `how` is `inner`, `left` or `left_semi`. Lookup keys must be unique, except in a semi
    join, which allows duplicates.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        aliases = {name: f"lookup_{name}" for name in on}
        condition = " AND ".join(
            f"{name} {'<=>' if match_nulls else '='} {alias}"
            for name, alias in aliases.items()
        )
        return left.join(
            right.withColumnsRenamed(aliases), F.expr(condition), how
        ).drop(*aliases.values())

    if fits_broadcast(lookup):
        return join(facts, F.broadcast(lookup))
    lookup = lookup.distinct() if how == "left_semi" else lookup
    is_hot = find_hot_keys(facts, on)
    if is_hot is None:
        return join(facts, lookup)
    return join(facts.filter(is_hot), F.broadcast(lookup.filter(is_hot))).unionByName(
        join(facts.filter(~is_hot), lookup)
    )


def join_calendar(
    facts: DataFrame, calendar: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a table with at most one row per calendar day. With up to 366 rows a year, it is always broadcast."""
    return facts.join(F.broadcast(calendar), on, how)


def join_by_stock(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two bar tables on their key, partitioning the result by symbol. `how` is `left` or `full`.

    Downstream per-stock windows reuse this partitioning, whereas a regular join would require another shuffle.
    """
    packed_right = right.select(
        *BAR_KEY, F.struct(*right.drop(*BAR_KEY).columns).alias("partner")
    )
    combined = left.unionByName(packed_right, allowMissingColumns=True).repartition(
        "symbol"
    )
    key_window = Window.partitionBy("symbol", "date")
    is_left = F.isnull("partner")
    has_key = F.isnotnull("symbol") & F.isnotnull("date")
    joined = combined.withColumns(
        {
            "partners": F.collect_list(F.when(has_key, F.col("partner"))).over(
                key_window
            ),
            "is_taken": F.bool_or(has_key & is_left).over(key_window),
        }
    ).filter({"left": is_left, "full": is_left | ~F.col("is_taken")}[how])
    right_structs = F.when(is_left, F.col("partners")).otherwise(F.array("partner"))
    return joined.select(
        *BAR_KEY, *left.drop(*BAR_KEY).columns, F.inline_outer(right_structs)
    )


def materialize_if_shuffled(joined: DataFrame, lookup: DataFrame) -> DataFrame:
    """Materialize the result of a shuffle join for reuse. A broadcast join is left to be recomputed on each read."""
    return joined if fits_broadcast(lookup) else materialize(joined, "joined")
