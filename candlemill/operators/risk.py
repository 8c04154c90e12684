"""Per-stock risk metrics: volatility, drawdown, beta and the 52-week range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.exact import from_unscaled, percent_change, to_ticks
from candlemill.functions.rolling import (
    bar_number,
    preceding_frame,
    cumulative_agg,
    cumulative_frame,
    rolling_sum,
)
from candlemill.operators.market import with_market_return
from candlemill.schemas import BAR_KEY
from candlemill.session import estimate_task_count

TRADING_DAYS_PER_YEAR = 252
DAYS_PER_YEAR = 365
BETA_PERIOD = 50


def risk_summary(returns: DataFrame) -> DataFrame:
    """Compute each stock's annualized volatility, one-day 95% historical value at risk (VaR) and maximum drawdown."""
    with_peaks = returns.withColumn("ticks", to_ticks("close")).withColumn(
        "peak", cumulative_agg("max(struct(ticks, date))")
    )
    symbol_stats = with_peaks.groupBy("symbol").agg(
        F.expr("count(daily_return_pct) AS n_returns"),
        F.expr(
            f"stddev_samp(daily_return_pct) * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility"
        ),
        F.expr("sort_array(collect_list(daily_return_pct)) AS worst_first"),
        F.expr(
            "min(struct(100 * (ticks - peak.ticks) / peak.ticks AS change, date, peak.date AS since)) AS trough"
        ),
    )
    return symbol_stats.selectExpr(
        "symbol",
        "n_returns",
        "volatility",
        "get(worst_first, CAST((n_returns - 1) div 20 AS int)) AS var_95",
        "abs(trough.change) AS max_drawdown_pct",
        "if(trough.change < 0, trough.since, NULL) AS peak_date",
        "if(trough.change < 0, trough.date, NULL) AS trough_date",
    )


def rolling_beta(returns: DataFrame, period: int = BETA_PERIOD) -> DataFrame:
    """Compute each stock's beta and correlation to the equal-weight market over its last `period` returns.

    The sums use integer arithmetic, so a constant series has a variance of exactly 0. They fit in a bigint as long as
    the returns have passed through `filter_return_outliers`.
    """
    paired_returns = with_market_return(returns).withColumns(
        {"x": to_ticks("market_return"), "y": to_ticks("daily_return_pct")}
    )
    terms = {"sx": "x", "sy": "y", "sxx": "x * x", "syy": "y * y", "sxy": "x * y"}
    rolling_sums = {name: rolling_sum(term, period) for name, term in terms.items()}
    moments = paired_returns.withColumns(
        {"bar_no": bar_number(), **rolling_sums}
    ).selectExpr(
        *BAR_KEY,
        "market_return",
        f"if(bar_no >= {period}, nullif({period} * sxx - sx * sx, 0), NULL) AS market_variance",
        f"nullif({period} * syy - sy * sy, 0) AS variance",
        f"{period} * sxy - sx * sy AS covariance",
    )
    return moments.selectExpr(
        *BAR_KEY,
        "market_return",
        "covariance / market_variance AS beta",
        "covariance / sqrt(CAST(variance AS double) * market_variance) AS correlation",
    )


def range_52_week(bars: DataFrame, days: int = DAYS_PER_YEAR) -> DataFrame:
    """Compute the highest and lowest close over the trailing `days` calendar days, and each bar's distance from them.

    A sliding window would rescan a year of bars for every row. Instead, dates are split into blocks of `days`, so each
    window is a prefix of the bar's own block plus a suffix of the previous one, each covered by a running min/max
    (van Herk, 1992). Every bar is duplicated into the next block to supply that suffix.
    """
    # By default Spark sizes tasks by shuffle bytes, far less than the memory needed to sort the bars and their copies.
    num_partitions = max(
        2 * estimate_task_count(bars), bars.sparkSession.sparkContext.defaultParallelism
    )
    exploded = (
        bars.select(*BAR_KEY, to_ticks("close").alias("ticks"))
        .repartition(num_partitions, "symbol")
        .selectExpr(
            "*",
            f"pmod(unix_date(date), {days}) AS day",
            "explode(array(false, true)) AS is_copy",
        )
        .withColumn(
            "block",
            F.expr(f"(unix_date(date) - day) div {days} + CAST(is_copy AS int)"),
        )
    )
    block_window = Window.partitionBy("symbol", "block")
    suffix_window = cumulative_frame(block_window.orderBy(F.desc("day"), "is_copy"))
    prefix_window = preceding_frame(block_window.orderBy("day"))
    suffix_extremes = exploded.withColumns(
        {
            "peak": F.expr("max(if(is_copy, struct(ticks, date), NULL))").over(
                suffix_window
            ),
            "low": F.expr("min(if(is_copy, ticks, NULL))").over(suffix_window),
        }
    ).filter("NOT is_copy")
    extremes = suffix_extremes.withColumns(
        {
            "peak": F.greatest(
                "peak", F.expr("max(struct(ticks, date))").over(prefix_window)
            ),
            "low": F.least("ticks", "low", F.min("ticks").over(prefix_window)),
        }
    ).withColumn("high", F.expr("greatest(ticks, peak.ticks)"))
    return extremes.select(
        *BAR_KEY,
        from_unscaled("high", schemas.PRICE).alias("high_52w"),
        from_unscaled("low", schemas.PRICE).alias("low_52w"),
        F.expr("if(ticks = high, date, peak.date) AS high_date"),
        percent_change("high", "ticks", schemas.DISTANCE).alias("pct_from_high"),
        percent_change("low", "ticks", schemas.DISTANCE).alias("pct_from_low"),
        F.expr("coalesce(ticks > peak.ticks, false) AS is_new_high"),
    )
