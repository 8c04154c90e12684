"""Window specifications and functions over each stock's bars.

(date, symbol) is a unique key, so a stock has at most one row per calendar day. Partitions by symbol are therefore
small and can't be skewed, regardless of the number of stocks. These windows all share one shuffle and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_STOCK_WINDOW_SQL = "PARTITION BY symbol ORDER BY date"


def stock_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return Window.partitionBy("symbol").orderBy("date")


def stock_window_desc() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by descending date."""
    return Window.partitionBy("symbol").orderBy(F.desc("date"))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to the whole partition. Keeping the order lets Spark evaluate it in one pass with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_return_index(return_col: str, series: str) -> Column:
    """Compound daily percent returns into a base-100 index for each `series`. Null returns count as 0."""
    growth = F.expr(f"CAST(100 + coalesce({return_col}, 0) AS double) / 100")
    return (
        F.product(growth).over(
            cumulative_frame(Window.partitionBy(series).orderBy("date"))
        )
        * 100
    )


def lag_bars(value: str, offset: int = 1) -> Column:
    """Return the value `offset` bars before the current bar."""
    return F.expr(f"lag({value}, {offset}) OVER ({_STOCK_WINDOW_SQL})")


def lead_bars(value: str, offset: int = 1) -> Column:
    """Return the value `offset` bars after the current bar."""
    return F.expr(f"lead({value}, {offset}) OVER ({_STOCK_WINDOW_SQL})")


def bar_number() -> Column:
    """Return the bar's 1-based row number in its stock's history."""
    return F.expr(f"row_number() OVER ({_STOCK_WINDOW_SQL})")


def cumulative_agg(agg_expr: str) -> Column:
    """Evaluate an aggregate over the stock's bars up to and including the current bar."""
    return F.expr(f"{agg_expr} OVER ({_STOCK_WINDOW_SQL} ROWS UNBOUNDED PRECEDING)")


def rolling_agg(agg_expr: str, window_size: int) -> Column:
    """Aggregate the stock's last `window_size` bars. For sums over 20 or more bars, `rolling_sum` is faster."""
    return F.expr(
        f"{agg_expr} OVER ({_STOCK_WINDOW_SQL} ROWS {window_size - 1} PRECEDING)"
    )


def rolling_sum(column: str, window_size: int, term: str = "{0}") -> Column:
    """Sum an integer column, or `term` with the column substituted for {0}, over the last `window_size` bars.

    Spark recomputes a sliding frame for every row. Adding the incoming value and subtracting the outgoing one costs
    the same for any window size, and is exact for integers. Nulls count as 0.
    """
    outgoing = f"lag({column}, {window_size}) OVER ({_STOCK_WINDOW_SQL})"
    return cumulative_agg(
        f"sum(coalesce({term.format(column)}, 0) - coalesce({term.format(outgoing)}, 0))"
    )
