"""Signal analysis: transitions, durations, forward returns and backtests."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.exact import (
    mean_return,
    percent_change,
    price_percent_change,
    to_ticks,
)
from candlemill.functions.rolling import cumulative_return_index, lead_bars, lag_bars
from candlemill.operators.episodes import find_episodes
from candlemill.operators.indicators import BULLISH, OVERSOLD
from candlemill.operators.metrics import MAX_ABS_RETURN_PCT, moving_averages
from candlemill.operators.ranking import compute_lower_median
from candlemill.schemas import BAR_KEY
from candlemill.storage.scratch import materialize

HORIZONS = (1, 5, 20)
FAST_LENGTHS = (5, 10, 20)
SLOW_LENGTHS = (50, 100, 200)

# Each strategy's condition for holding a stock, as a SQL predicate on the indicator mart.
STRATEGIES = {
    "market": "true",
    "trend": f"trend_signal = '{BULLISH}'",
    "oversold": f"rsi_signal = '{OVERSOLD}'",
}


def ma_crossovers(averages: DataFrame) -> DataFrame:
    """Return the bars where `ma_20` crosses above or below `ma_50`. Touching without crossing does not count."""
    flagged = averages.filter("ma_20 != ma_50").withColumn(
        "is_above", F.expr("ma_20 > ma_50")
    )
    crossovers = flagged.withColumn("was_above", lag_bars("is_above")).filter(
        "is_above != was_above"
    )
    return crossovers.selectExpr(
        *BAR_KEY, "if(is_above, 'up', 'down') AS direction", "close", "ma_20", "ma_50"
    )


def signal_episodes(indicators: DataFrame) -> DataFrame:
    """Collapse the daily RSI and trend signals into consecutive runs, with length, price change and next signal."""
    episodes = find_episodes(indicators, rsi="rsi_signal", trend="trend_signal")
    return episodes.withColumn(
        "change_pct", price_percent_change("close", "end_close")
    ).selectExpr(
        "symbol",
        "indicator",
        "date AS start_date",
        "end_date",
        "signal",
        "bar_count",
        "change_pct",
        "next_signal",
    )


def band_breakouts(indicators: DataFrame) -> DataFrame:
    """Return Bollinger Band breakouts, with relative volume and the number of bars the close stays outside the band."""
    side = F.expr(
        "CASE WHEN close > bb_upper THEN 'upper' WHEN close < bb_lower THEN 'lower' END"
    )
    episodes = find_episodes(indicators.withColumn("side", side), bands="side")
    return episodes.filter("side IS NOT NULL").selectExpr(
        *BAR_KEY,
        "side",
        "close",
        "if(side = 'upper', bb_upper, bb_lower) AS band",
        "rsi_14",
        "if(vol_ma_20 > 0, volume / vol_ma_20, NULL) AS volume_ratio",
        "bar_count AS bars_outside",
    )


def signal_forward_returns(
    indicators: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the count, mean and exact median of forward returns for each signal pair and horizon (in bars)."""
    signal_cols = ["rsi_signal", "trend_signal"]
    lead_exprs = {
        f"ticks_{horizon}": lead_bars("ticks", horizon) for horizon in horizons
    }
    return_exprs = (
        percent_change("ticks", f"ticks_{horizon}").alias(f"after_{horizon}")
        for horizon in horizons
    )
    forward_returns = (
        indicators.withColumn("ticks", to_ticks("close"))
        .withColumns(lead_exprs)
        .select(*signal_cols, *return_exprs)
    )

    stack_args = ", ".join(f"{horizon}, after_{horizon}" for horizon in horizons)
    unpivoted = (
        materialize(forward_returns, "forward-returns")
        .selectExpr(
            *signal_cols, f"stack({len(horizons)}, {stack_args}) AS (horizon, outcome)"
        )
        .filter("outcome IS NOT NULL")
    )
    group_cols = [*signal_cols, "horizon"]
    totals = unpivoted.groupBy(*group_cols).agg(
        F.expr("count(*) AS observations"),
        F.expr("count_if(outcome > 0) AS positive_count"),
        mean_return("outcome").alias("mean_return"),
    )
    return totals.join(
        compute_lower_median(unpivoted, group_cols, "outcome").withColumnRenamed(
            "outcome", "median_return"
        ),
        group_cols,
    )


def signal_backtest(
    indicators: DataFrame, strategies: Mapping[str, str] = STRATEGIES
) -> DataFrame:
    """Compute each strategy's daily equal-weight return on the stocks that met its condition on the previous bar.

    `entries` counts new positions. Outlier returns are included, and `suspect_moves` counts them per day. Apply
    `with_split_adjusted_returns` first, or a split will appear as a loss. Transaction costs are ignored, and a
    strategy with no holdings stays in cash.
    """
    holding_flags = {
        f"{name}_{lag}": lag_bars(condition, lag)
        for name, condition in strategies.items()
        for lag in (1, 2)
    }
    result_exprs = (
        F.struct(
            F.lit(name).alias("strategy"),
            F.expr(f"count_if({name}_1) AS holdings"),
            F.expr(f"count_if({name}_1 AND {name}_2 IS NOT TRUE) AS entries"),
            F.expr(
                f"count_if({name}_1 AND abs(daily_return_pct) > {MAX_ABS_RETURN_PCT}) AS suspect_moves"
            ),
            mean_return(f"if({name}_1, daily_return_pct, NULL)").alias("mean_return"),
        )
        for name in strategies
    )
    daily_results = (
        indicators.withColumns(holding_flags)
        .groupBy("date")
        .agg(F.array(*result_exprs).alias("results"))
    )
    return daily_results.selectExpr("date", "inline(results)").withColumn(
        "equity", cumulative_return_index("mean_return", series="strategy")
    )


def trend_period_sweep(
    bars: DataFrame,
    fast_lengths: Sequence[int] = FAST_LENGTHS,
    slow_lengths: Sequence[int] = SLOW_LENGTHS,
) -> DataFrame:
    """Count bullish bars and entries, and sum next-bar returns, for each stock and pair of moving average lengths.

    Each moving average is computed once, and the parameter grid is exploded after aggregating to one row per stock.
    """
    param_grid = {
        f"bullish_{fast}_{slow}": (fast, slow)
        for fast, slow in product(fast_lengths, slow_lengths)
    }
    bullish_flags = {
        name: F.expr(f"ma_{fast} > ma_{slow} AND close > ma_{fast}")
        for name, (fast, slow) in param_grid.items()
    }
    flagged = (
        moving_averages(bars, *fast_lengths, *slow_lengths)
        .withColumns(bullish_flags)
        .withColumns(
            {
                "prev_close": lag_bars("close"),
                **{f"was_{name}": lag_bars(name) for name in param_grid},
            }
        )
        .withColumn("change", price_percent_change("prev_close", "close"))
    )
    results_sql = ", ".join(f"""struct(
            {fast} AS fast,
            {slow} AS slow,
            count_if({name}) AS bullish_bars,
            count_if({name} AND was_{name} IS NOT TRUE) AS entry_count,
            coalesce(sum(change) FILTER (WHERE was_{name}), 0) AS next_return_sum
        )""" for name, (fast, slow) in param_grid.items())
    return (
        flagged.groupBy("symbol")
        .agg(F.expr(f"array({results_sql}) AS results"))
        .selectExpr("symbol", "inline(results)")
    )
