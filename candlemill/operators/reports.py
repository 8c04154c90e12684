"""The five dashboard reports. `as_of` defaults to the latest date in the data, never to the system date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import latest_date
from candlemill.operators.metrics import get_latest_bars
from candlemill.operators.sectors import aggregate_daily_sector_returns

TOP_MOVERS = 10
HISTORY_DAYS = 365

AsOf = date | Column | None


def _resolve_report_date(df: DataFrame, as_of: AsOf) -> Column:
    return latest_date(df) if as_of is None else F.lit(as_of)


def get_latest_signals(indicators: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return each stock's latest RSI, signals and moving averages up to `as_of`, even if it no longer trades."""
    report_date = _resolve_report_date(indicators, as_of)
    return get_latest_bars(indicators.filter(F.col("date") <= report_date), 1).select(
        "symbol",
        "date",
        (F.col("date") == report_date).alias("is_current"),
        "close",
        "rsi_14",
        "rsi_signal",
        "trend_signal",
        "ma_20",
        "ma_50",
    )


def sector_summary(sector_rows: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return each sector's stock count and average return on the report date."""
    sector_returns = aggregate_daily_sector_returns(
        sector_rows.filter(F.col("date") == _resolve_report_date(sector_rows, as_of))
    )
    return sector_returns.selectExpr(
        "sector", "date", "stock_count", "sector_avg_return AS avg_return"
    )


def _get_top_movers(
    sector_rows: DataFrame, as_of: AsOf, count: int, sort_order: Column
) -> DataFrame:
    returns = sector_rows.filter(
        F.col("date") == _resolve_report_date(sector_rows, as_of)
    ).dropna(subset=["daily_return_pct"])
    top_movers = returns.orderBy(sort_order, "symbol").limit(count)
    position = F.row_number().over(
        Window.partitionBy("date").orderBy(sort_order, "symbol")
    )
    return top_movers.select(
        position.alias("position"),
        "date",
        "symbol",
        "sector",
        "close",
        "daily_return_pct",
    )


def top_gainers(
    sector_rows: DataFrame, as_of: AsOf = None, count: int = TOP_MOVERS
) -> DataFrame:
    """Return the stocks with the day's highest returns, regardless of sign. Ties are broken by ascending symbol."""
    return _get_top_movers(sector_rows, as_of, count, F.desc("daily_return_pct"))


def top_losers(
    sector_rows: DataFrame, as_of: AsOf = None, count: int = TOP_MOVERS
) -> DataFrame:
    """Return the stocks with the day's lowest returns, regardless of sign. Ties are broken by ascending symbol."""
    return _get_top_movers(sector_rows, as_of, count, F.asc("daily_return_pct"))


def get_price_history(
    indicators: DataFrame,
    symbol: str | None = None,
    as_of: AsOf = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the close and both moving averages for the `days` days ending on `as_of`, for one stock or all."""
    report_date = _resolve_report_date(indicators, as_of)
    history = indicators.filter(
        (F.col("date") > F.date_sub(report_date, days)) & (F.col("date") <= report_date)
    )
    if symbol is not None:
        history = history.filter(F.col("symbol") == symbol)
    return history.select("symbol", "date", "close", "ma_20", "ma_50")
