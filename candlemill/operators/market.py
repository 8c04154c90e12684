"""Market-wide analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import month_start
from candlemill.functions.exact import mean_return, price_percent_change
from candlemill.functions.rolling import lead_bars
from candlemill.operators.indicators import BEARISH, BULLISH, OVERBOUGHT, OVERSOLD
from candlemill.operators.joins import join_calendar
from candlemill.operators.ranking import with_position
from candlemill.storage.scratch import materialize

_BREADTH_COUNTS = {
    "advancers": "daily_return_pct > 0",
    "decliners": "daily_return_pct < 0",
    "unchanged": "daily_return_pct = 0",
    "above_ma50": "close > ma_50",
    "overbought": f"rsi_signal = '{OVERBOUGHT}'",
    "oversold": f"rsi_signal = '{OVERSOLD}'",
    "bullish": f"trend_signal = '{BULLISH}'",
    "bearish": f"trend_signal = '{BEARISH}'",
}


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the equal-weighted mean of all returns on the same date."""
    return join_calendar(
        returns,
        returns.groupBy("date").agg(mean_return().alias("market_return")),
        "date",
    )


def market_breadth(indicators: DataFrame) -> DataFrame:
    """Compute daily advance, decline and signal counts, and the cumulative advance-decline line."""
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _BREADTH_COUNTS.items()
    )
    daily_counts = indicators.groupBy("date").agg(
        F.expr("count(*) AS stock_count"), *counts
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_counts.withColumn(
        "ad_line", F.expr("sum(advancers - decliners) OVER (ORDER BY date)")
    )


def momentum_deciles(indicators: DataFrame) -> DataFrame:
    """Rank stocks into deciles by month-end `pct_from_ma50` and compute each decile's mean next-month return."""
    month_ends = (
        indicators.withColumns(
            {"month_start": month_start(), "next_date": lead_bars("date")}
        )
        .filter("next_date IS NULL OR next_date > last_day(date)")
        .withColumn("next_close", lead_bars("close"))
        .filter("pct_from_ma50 IS NOT NULL")
    )
    trades_next_month = F.expr("next_date < add_months(month_start, 2)")
    next_return = F.when(
        trades_next_month, price_percent_change("close", "next_close")
    ).alias("next_return")
    momentum = materialize(
        month_ends.select("month_start", "symbol", "pct_from_ma50", next_return),
        "month-ends",
    )
    return (
        with_position(momentum, ["month_start"], ["pct_from_ma50", "symbol"])
        .groupBy(
            "month_start",
            F.expr("CAST(10 * (position - 1) div group_rows + 1 AS int) AS decile"),
        )
        .agg(
            F.expr("count(*) AS stock_count"),
            mean_return("next_return").alias("mean_next_return"),
        )
    )
