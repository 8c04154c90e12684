"""The five dashboard reports, built directly from stored bars. Each computes only the mart data it needs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from candlemill.functions.dates import latest_date
from candlemill.operators import reports
from candlemill.operators.indicators import (
    MART_LOOKBACK_BARS,
    compute_indicators_from_bars,
)
from candlemill.operators.metrics import (
    get_latest_bars,
    moving_averages,
    compute_returns_for_date,
)
from candlemill.operators.sectors import attach_sector
from candlemill.queries.common import read_bars
from candlemill.sources.tables import Inputs


def _run_latest_day_report(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    bars = read_bars(spark, data_dir)
    report_date = latest_date(bars)
    return report(
        attach_sector(
            compute_returns_for_date(bars, report_date),
            Inputs(spark, data_dir).sector_map(),
        ),
        report_date,
    )


def signals_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest RSI, signals and moving averages for each stock."""
    bars = read_bars(spark, data_dir)
    return reports.get_latest_signals(
        compute_indicators_from_bars(get_latest_bars(bars, MART_LOOKBACK_BARS + 1)),
        latest_date(bars),
    )


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's average return on the latest date."""
    return _run_latest_day_report(spark, data_dir, reports.sector_summary)


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stocks with the highest returns on the latest date."""
    return _run_latest_day_report(spark, data_dir, reports.top_gainers)


def top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stocks with the lowest returns on the latest date."""
    return _run_latest_day_report(spark, data_dir, reports.top_losers)


def price_history(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return closing prices and both moving averages over the last year, optionally filtered to one `symbol`."""
    bars = read_bars(spark, data_dir)
    return reports.get_price_history(moving_averages(bars), symbol, latest_date(bars))
