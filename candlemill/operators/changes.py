"""Incremental change detection for new and late-arriving bars, without recomputing full histories."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import is_in_dates, month_start
from candlemill.functions.rolling import cumulative_frame, rolling_sum
from candlemill.operators.joins import join_by_stock, join_lookup
from candlemill.schemas import BAR_KEY
from candlemill.storage.scratch import materialize, materialize_if_large
from candlemill.storage.table import Table

INSERTED = "inserted"
UPDATED = "updated"

# A month that is needed for more than this fraction of its stocks is read in full, which avoids a join.
_FULL_MONTH_FRACTION = 0.5


@dataclass(frozen=True)
class StockMonths:
    """A selection of (symbol, month) pairs.

    For a daily load these are the last few months of nearly all stocks, plus some older months of the few stocks
    with a late-arriving bar. Only the latter are looked up per stock, which keeps the lookup table small.
    """

    whole_months: list[date]
    other_months: list[date]
    listed: DataFrame

    def read(self, table: Table) -> DataFrame:
        """Read a superset of the selected rows from a table of bars. Months that no stock needs aren't scanned."""
        keys = self.listed.filter(is_in_dates("month", self.other_months)).select(
            "symbol", "month"
        )
        other_month_bars = table.read(self.other_months).withColumn(
            "month", month_start()
        )
        matched_bars = join_lookup(
            other_month_bars,
            materialize_if_large(keys),
            ["symbol", "month"],
            "left_semi",
        ).drop("month")
        return table.read(self.whole_months).unionByName(matched_bars)


@dataclass(frozen=True)
class RecomputeScope:
    """The months that can be `affected` by new bars, and the input months `needed` to recompute them."""

    affected: StockMonths
    needed: StockMonths


def find_recompute_scope(months: DataFrame, reach: int) -> RecomputeScope:
    """Find the months containing every bar within `reach` bars of a new one, without reading the bars themselves.

    `months` has one or more rows per `symbol` and `month`, with a count of `bars` and a `has_new` flag.
    Only the rows of stocks with new bars are shuffled.
    """
    changed_symbols = materialize_if_large(
        months.filter("has_new").select("symbol").distinct()
    )
    counts = join_lookup(months, changed_symbols, ["symbol"], "left_semi").groupBy(
        "symbol", "month"
    )
    counts = counts.agg(
        F.expr("sum(bars) AS bars"), F.expr("bool_or(has_new) AS has_new")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("month")
    forward_frame = symbol_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    numbered = counts.withColumn(
        "last_no", F.sum("bars").over(cumulative_frame(symbol_window))
    )
    first_no = "last_no - bars + 1"
    bars_since_new = F.expr(first_no) - F.expr("max(if(has_new, last_no, NULL))").over(
        cumulative_frame(symbol_window)
    )
    bars_until_new = F.expr(f"min(if(has_new, {first_no}, NULL))").over(
        forward_frame
    ) - F.col("last_no")
    flags = {
        "affected": bars_since_new <= reach,
        "needed": F.least(bars_since_new, bars_until_new) <= reach,
    }
    flagged = materialize(
        numbered.withColumns(flags).select("symbol", "month", *flags), "surroundings"
    )
    stocks_by_month = flagged.unionByName(
        months.select("symbol", "month"), allowMissingColumns=True
    ).groupBy("month")
    fractions = stocks_by_month.agg(
        *(
            F.expr(f"count_if({flag}) / approx_count_distinct(symbol) AS {flag}")
            for flag in flags
        )
    )
    fractions = fractions.collect()

    def build_stock_months(flag: str) -> StockMonths:
        return StockMonths(
            whole_months=[
                row.month for row in fractions if row[flag] > _FULL_MONTH_FRACTION
            ],
            other_months=[
                row.month for row in fractions if 0 < row[flag] <= _FULL_MONTH_FRACTION
            ],
            listed=flagged.filter(flag),
        )

    return RecomputeScope(build_stock_months("affected"), build_stock_months("needed"))


def mark_affected_bars(bars: DataFrame, reach: int) -> DataFrame:
    """Replace `is_new` with `is_reached`, which is true for each new bar and the `reach` bars after it."""
    return bars.withColumn(
        "is_reached", rolling_sum("is_new", reach + 1, "CAST({0} AS int)") > 0
    ).drop("is_new")


def detect_changed_rows(
    new: DataFrame,
    old: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the rows of `new` that are inserts or updates relative to `old`, with the type in `change`.

    Columns present on only one side are passed through without being compared. If `new` still needs per-stock window
    functions applied, pass that step as `transform` so it shares a shuffle with the join. It must keep other columns.
    """
    columns = (transform(new) if transform else new).columns
    compare_columns = [
        name for name in columns if name in old.columns and name not in BAR_KEY
    ]
    values_sql = f"struct({', '.join(compare_columns)})"
    stored = old.withColumn("old", F.expr(values_sql)).drop(*compare_columns)
    joined = (
        transform(join_by_stock(new, stored))
        if transform
        else new.join(stored, BAR_KEY, "left")
    )
    change_type = F.expr(f"if(old IS NULL, '{INSERTED}', '{UPDATED}')")
    return (
        joined.filter(f"NOT old <=> {values_sql}")
        .withColumn("change", change_type)
        .drop("old")
    )
