"""Data quality checks, table constraints and post-load row count checks.

Batch-level checks take a `batches` DataFrame of distinct batch IDs, so that empty batches are also reported.
If `batches` is omitted, all bars are treated as a single batch.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions import feed
from candlemill.operators.joins import join_lookup
from candlemill.schemas import BAR_KEY
from candlemill.storage.scratch import materialize_if_large

QUALITY_RULES = ("not_empty", "positive_prices", "high_low", "critical_nulls")
BATCH_CONSTRAINTS = (
    "null_dates",
    "null_symbols",
    "long_symbols",
    "overflows",
    "repeated_keys",
)
CONSTRAINTS = (*BATCH_CONSTRAINTS, "stored_keys")
VALIDATION_RULES = (*QUALITY_RULES, *BATCH_CONSTRAINTS)


def _quality_violations() -> dict[str, Column]:
    return {
        "positive_prices": feed.has_nonpositive_price(),
        "high_low": feed.has_high_below_low(),
        "critical_nulls": feed.has_critical_null(),
    }


def _type_violations() -> dict[str, Column]:
    return {
        "null_dates": F.isnull("date"),
        "null_symbols": F.isnull("symbol"),
        "long_symbols": feed.has_long_symbol(),
        "overflows": feed.has_overflow(),
    }


def _violation_count_exprs(violations: Mapping[str, Column]) -> list[Column]:
    return [
        F.expr("count(*) AS row_count"),
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items()),
    ]


def _batch_id_columns(batches: DataFrame | None) -> list[str]:
    return [] if batches is None else batches.columns


def _with_empty_batches(totals: DataFrame, batches: DataFrame | None) -> DataFrame:
    if batches is not None:
        totals = batches.join(totals, batches.columns, "left")
    return totals.fillna(0).withColumn(
        "not_empty", F.expr("CAST(row_count = 0 AS bigint)")
    )


def passes_rules(*rules: str) -> Column:
    """Return a condition that is true when a batch has no violations of the given rules."""
    return F.expr(f"{' + '.join(rules)} = 0")


def validate_batches(bars: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Run the quality checks on raw bars and return one row per batch and rule. Any violation fails the whole batch."""
    id_cols = _batch_id_columns(batches)
    totals = bars.groupBy(*id_cols).agg(
        *_violation_count_exprs(_quality_violations()),
        F.expr("count(DISTINCT symbol) AS symbol_count"),
    )
    batch_results = _with_empty_batches(totals, batches).withColumn(
        "batch_passed", passes_rules(*QUALITY_RULES)
    )
    summary_cols = ["batch_passed", "row_count", "symbol_count"]
    rule_results = batch_results.unpivot(
        [*id_cols, *summary_cols], list(QUALITY_RULES), "rule", "violations"
    )
    return rule_results.selectExpr(
        *id_cols, "rule", "violations", "violations = 0 AS passed", *summary_cols
    )


def check_constraints(
    bars: DataFrame, stored_bars: DataFrame, batches: DataFrame | None = None
) -> DataFrame:
    """Return one row per batch with its raw bar count and violation counts for the quality rules and `CONSTRAINTS`.

    Parquet does not enforce key or length constraints, so they are checked here.
    """
    id_cols = _batch_id_columns(batches)
    violations = _quality_violations() | _type_violations()
    key_counts = bars.groupBy(*id_cols, *BAR_KEY).agg(
        *_violation_count_exprs(violations)
    )
    # AQE can split a skewed key shared by many batches, because only a partial aggregate follows the join.
    joined = key_counts.join(
        stored_bars.selectExpr(*BAR_KEY, "true AS is_stored"), BAR_KEY, "left"
    )
    totals = joined.groupBy(*id_cols).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in ("row_count", *violations)),
        F.expr(
            "sum(row_count) FILTER (WHERE row_count > 1 AND date IS NOT NULL) AS repeated_keys"
        ),
        F.expr("sum(row_count) FILTER (WHERE is_stored) AS stored_keys"),
    )
    return _with_empty_batches(totals, batches)


def contested_keys(bars: DataFrame, batch_id_col: str) -> DataFrame:
    """Count each batch's keys that also appear in a batch with a lower ID, as `contested_keys`.

    Keys must be unique within a batch. Only keys of symbols that appear in multiple batches are shuffled, and
    batches with no such symbols are omitted from the result.
    """
    symbols = bars.groupBy("symbol").agg(
        (F.min(batch_id_col) != F.max(batch_id_col)).alias("is_shared")
    )
    shared_symbols = materialize_if_large(symbols.filter("is_shared").select("symbol"))
    candidates = join_lookup(
        bars.select(batch_id_col, *BAR_KEY), shared_symbols, ["symbol"], "left_semi"
    )
    # Count each batch's candidate keys, then subtract 1 per key from the lowest-ID batch that contains it.
    key_counts = candidates.groupingSets(
        [[batch_id_col], BAR_KEY], batch_id_col, *BAR_KEY
    ).agg(
        F.min(batch_id_col).alias("owner"),
        F.expr("if(grouping(symbol) = 1, count(*), -1) AS keys"),
    )
    return key_counts.groupBy(F.col("owner").alias(batch_id_col)).agg(
        F.expr("sum(keys) AS contested_keys")
    )


def summarize_batches(bars: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Count the rows, distinct symbols and unstorable rows in each batch of raw bars."""
    totals = bars.groupBy(*_batch_id_columns(batches)).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT symbol) AS symbol_count"),
        F.count(feed.storage_rejection_reason()).alias("unstorable_rows"),
    )
    return _with_empty_batches(totals, batches).drop("not_empty")


def count_rows_per_symbol(bars: DataFrame) -> DataFrame:
    """Return the row count for each symbol."""
    return bars.groupBy("symbol").agg(F.expr("count(*) AS row_count"))


def check_freshness(bronze: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the table's size, its row count on `as_of`, and its latest date on or before `as_of`."""
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    daily_counts = bronze.groupBy("date").agg(F.expr("count(*) AS day_rows"))
    symbols = bronze.select("symbol").distinct()
    return daily_counts.unionByName(symbols, allowMissingColumns=True).selectExpr(
        f"{as_of_sql} AS as_of",
        "coalesce(sum(day_rows), 0) AS total_rows",
        "count(symbol) AS symbol_count",
        f"coalesce(sum(day_rows) FILTER (WHERE date = {as_of_sql}), 0) AS today_rows",
        f"count_if(date = {as_of_sql}) = 0 AS is_stale",
        f"max(date) FILTER (WHERE date <= {as_of_sql}) AS latest_date",
        f"coalesce(max_by(day_rows, date) FILTER (WHERE date <= {as_of_sql}), 0) AS latest_rows",
    )
