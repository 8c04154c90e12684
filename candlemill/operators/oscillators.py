"""Standard technical indicators not included in the mart, computed from staged bars without rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.rolling import (
    bar_number,
    lag_bars,
    cumulative_agg,
    rolling_agg,
)
from candlemill.functions.smoothing import UNDERFLOW_CUTOFF_DIGITS, with_decayed_sums
from candlemill.operators.indicators import RSI_BARS
from candlemill.operators.metrics import FAST_BARS, previous_close
from candlemill.schemas import BAR_KEY, VOLUME_SUM


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the MACD line, signal line and histogram for each bar. Each EMA is seeded with its first value."""

    def build_ema_spec(value: str, periods: int) -> tuple[str, float]:
        return f"{value} * 2 / {periods + 1}", 1 - 2 / (periods + 1)

    # Subtract the first close so that every EMA starts at 0. Their difference is unchanged.
    close_offset = (F.col("close") - cumulative_agg("first(close)")).cast("double")
    series = bars.select(
        "date", "symbol", bar_number().alias("bar_no"), close_offset.alias("moved")
    )
    emas = with_decayed_sums(
        series, fast=build_ema_spec("moved", fast), slow=build_ema_spec("moved", slow)
    )
    macd = emas.withColumn("macd_line", F.expr("fast - slow"))
    return with_decayed_sums(
        macd, signal_line=build_ema_spec("macd_line", signal)
    ).selectExpr(
        "date",
        "symbol",
        "macd_line",
        "signal_line",
        "macd_line - signal_line AS histogram",
    )


def _with_wilder_averages(
    df: DataFrame, length: int, seed_bar: int, **values: str
) -> DataFrame:
    """Add Wilder averages: null before `seed_bar`, the cumulative sum / `length` on it, and recursive afterward."""
    # Scale up the initial values to offset their decay, so that the seed value is a simple mean.
    decay = (length - 1) / length
    weight = f"pow({decay!r}D, least(bar_no - {seed_bar}, 0)) / {length}"
    series = {
        name: (f"CAST({value} AS double) * {weight}", decay)
        for name, value in values.items()
    }
    sums = with_decayed_sums(
        df.withColumn("bar_no", bar_number()), UNDERFLOW_CUTOFF_DIGITS, **series
    )
    return sums.withColumns(
        {name: F.expr(f"if(bar_no >= {seed_bar}, {name}, NULL)") for name in values}
    )


def smoothed_rsi(bars: DataFrame, length: int = RSI_BARS) -> DataFrame:
    """Compute Wilder's RSI, seeded with a simple mean of the first `length` price changes and smoothed recursively."""
    changes = {
        "avg_gain": "greatest(close - prev_close, 0)",
        "avg_loss": "greatest(prev_close - close, 0)",
    }
    return _with_wilder_averages(
        previous_close(bars), length, length + 1, **changes
    ).selectExpr(
        *BAR_KEY,
        *changes,
        "if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi",
    )


def average_true_range(bars: DataFrame, length: int = RSI_BARS) -> DataFrame:
    """Compute the true range, its Wilder average (ATR), and the ATR as a percentage of the close."""
    true_range = F.expr("greatest(high, prev_close) - least(low, prev_close)")
    ranges = previous_close(bars).withColumn("true_range", true_range)
    return _with_wilder_averages(ranges, length, length, atr="true_range").selectExpr(
        *BAR_KEY, "true_range", "atr", "100 * atr / close AS atr_pct"
    )


def stochastic_oscillator(
    bars: DataFrame, length: int = RSI_BARS, smoothing: int = 3
) -> DataFrame:
    """Compute stochastic %K over the last `length` bars (null if their range is zero) and its moving average, %D."""
    # Include the close in the range, because a bad close can fall outside its own bar's high and low.
    extremes = {
        "lowest": "min(least(low, close))",
        "highest": "max(greatest(high, close))",
    }
    ranges = bars.withColumns(
        {name: rolling_agg(expr, length) for name, expr in extremes.items()}
    )
    percent_k = F.expr(
        "try_divide(100 * CAST(close - lowest AS double), highest - lowest)"
    )
    return ranges.withColumn("percent_k", percent_k).select(
        *BAR_KEY,
        "percent_k",
        rolling_agg("avg(percent_k)", smoothing).alias("percent_d"),
    )


def volume_flow(
    bars: DataFrame, vwap_length: int = FAST_BARS, mfi_length: int = RSI_BARS
) -> DataFrame:
    """Compute on-balance volume, rolling VWAP and the money flow index (MFI). Null or negative volume counts as 0.

    VWAP and MFI use the typical price (the mean of high, low and close) and are null where nothing was traded.
    """
    inputs = bars.withColumns(
        {
            "shares": F.expr("greatest(volume, 0)"),
            "price_sum": F.expr("high + low + close"),
        }
    )
    flows = inputs.withColumns(
        {
            "direction": F.coalesce(
                F.signum(F.col("close") - lag_bars("close")).cast("int"), F.lit(0)
            ),
            "prev_sum": lag_bars("price_sum"),
            "money": F.expr("CAST(price_sum AS double) / 3 * shares"),
        }
    )

    def sum_money_flow(operator: str) -> Column:
        return rolling_agg(
            f"sum(if(price_sum {operator} prev_sum, money, 0))", mfi_length
        )

    traded_value, volume = (
        rolling_agg(f"sum(CAST({name} AS double))", vwap_length)
        for name in ("money", "shares")
    )
    return flows.select(
        *BAR_KEY,
        cumulative_agg(
            f"sum(CAST(direction * shares AS {VOLUME_SUM.simpleString()}))"
        ).alias("on_balance_volume"),
        F.try_divide(traded_value, volume).alias("weighted_price"),
        F.try_divide(100 * sum_money_flow(">"), sum_money_flow("!=")).alias(
            "money_flow_index"
        ),
    )
