"""Indicators and signals for the indicator mart, computed from the rounded values of the daily metrics layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions import exact
from candlemill.functions.rolling import bar_number, rolling_agg
from candlemill.operators.metrics import (
    SLOW_MA_PERIOD,
    daily_metrics,
    daily_return,
    previous_close,
)

RSI_BARS = 14
RSI_UPPER = 70
RSI_LOWER = 30
BAND_WIDTH = 2

# Number of preceding bars needed to compute a row of the indicator mart.
MART_LOOKBACK_BARS = SLOW_MA_PERIOD - 1

OVERBOUGHT = "Overbought"
OVERSOLD = "Oversold"
BULLISH = "Bullish"
BEARISH = "Bearish"
NEUTRAL = "Neutral"

# No loss exceeds 100 percent, so gains of this many ticks already give an RSI of 100.00.
_SATURATING_GAINS = 10**14


def gain_loss(returns: DataFrame) -> DataFrame:
    """Add `gain` and `loss`, the magnitudes of the return's positive and negative parts. Both are 0 if it is null."""
    exprs = {"gain": "daily_return_pct", "loss": "-daily_return_pct"}
    return returns.withColumns(
        {name: F.expr(f"greatest({expr}, 0)") for name, expr in exprs.items()}
    )


def _with_gain_loss_sums(returns: DataFrame, length: int) -> DataFrame:
    """Add `gains` and `losses`, the rolling sums of gains and losses in ticks."""
    sums = {
        "gains": rolling_agg("sum(greatest(move, 0))", length),
        "losses": rolling_agg("sum(greatest(-move, 0))", length),
    }
    return (
        returns.withColumn("move", exact.to_ticks("daily_return_pct"))
        .withColumns(sums)
        .drop("move")
    )


def average_gain_loss(returns: DataFrame, length: int = RSI_BARS) -> DataFrame:
    """Add `avg_gain_<n>` and `avg_loss_<n>`, the unrounded simple averages underlying the RSI."""
    divisor = F.least(bar_number(), F.lit(length)) * exact.TICKS_PER_UNIT
    means = {
        f"avg_gain_{length}": F.col("gains") / divisor,
        f"avg_loss_{length}": F.col("losses") / divisor,
    }
    return (
        _with_gain_loss_sums(returns, length).withColumns(means).drop("gains", "losses")
    )


def rsi(
    returns: DataFrame,
    length: int = RSI_BARS,
    upper: int = RSI_UPPER,
    lower: int = RSI_LOWER,
) -> DataFrame:
    """Add `rsi_<n>` and `rsi_signal`.

    This RSI is 100 * gains / (gains + losses) over the window's percent returns, without smoothing. A window with no
    losses scores 100 even if it is flat. The signal compares the unrounded value with strict bounds, so a row can
    show 70.00 and be overbought.
    """
    gains = f"if(losses = 0, 1, least(gains, {_SATURATING_GAINS}))"
    total = f"({gains} + losses)"
    signal = f"""
        CASE
            WHEN 100 * {gains} > {upper} * {total} THEN '{OVERBOUGHT}'
            WHEN 100 * {gains} < {lower} * {total} THEN '{OVERSOLD}'
            ELSE '{NEUTRAL}'
        END"""
    scaled_gains = f"100 * 100 * {gains}"
    columns = {
        f"rsi_{length}": exact.decimal_divide(scaled_gains, total, schemas.RSI),
        "rsi_signal": F.expr(signal),
    }
    return (
        _with_gain_loss_sums(returns, length)
        .withColumns(columns)
        .drop("gains", "losses")
    )


def bollinger_bands(metrics: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Add `bb_upper` and `bb_lower`, `width` standard deviations above and below the 20-bar moving average."""

    def build_band(sign: str) -> Column:
        return F.expr(
            f"CAST(ma_20 {sign} {width} * stddev_20 AS {schemas.MEAN_PRICE.simpleString()})"
        )

    return metrics.withColumns(
        {"bb_upper": build_band("+"), "bb_lower": build_band("-")}
    )


def trend_signal(metrics: DataFrame) -> DataFrame:
    """Add `trend_signal`: bullish, bearish or neutral, from the order of the close and both rounded moving averages."""
    signal = f"""
        CASE
            WHEN close > ma_20 AND ma_20 > ma_50 THEN '{BULLISH}'
            WHEN close < ma_20 AND ma_20 < ma_50 THEN '{BEARISH}'
            ELSE '{NEUTRAL}'
        END"""
    return metrics.withColumn("trend_signal", F.expr(signal))


def pct_from_ma50(metrics: DataFrame) -> DataFrame:
    """Add `pct_from_ma50`, the close's percent distance from the rounded `ma_50`, or null if `ma_50` is 0."""
    return metrics.withColumn(
        "pct_from_ma50", exact.price_percent_change("ma_50", "close", schemas.DISTANCE)
    )


def with_indicators(metrics: DataFrame) -> DataFrame:
    """Add the RSI, Bollinger Bands, both signals and `pct_from_ma50` to the daily metrics."""
    return (
        metrics.transform(rsi)
        .transform(bollinger_bands)
        .transform(trend_signal)
        .transform(pct_from_ma50)
    )


def technical_indicators(metrics: DataFrame) -> DataFrame:
    """Compute the indicator mart rows from the daily metrics layer."""
    return with_indicators(metrics).selectExpr(*schemas.INDICATOR_MART.names)


def compute_indicators_from_bars(bars: DataFrame) -> DataFrame:
    """Compute the indicator mart rows from staged bars."""
    return technical_indicators(daily_metrics(bars))


def rsi_components(bars: DataFrame) -> DataFrame:
    """Compute the intermediate RSI values that the mart omits."""
    components = (
        bars.transform(previous_close)
        .transform(daily_return)
        .transform(average_gain_loss)
        .transform(gain_loss)
    )
    return components.selectExpr(
        "date",
        "symbol",
        "prev_close",
        "daily_return_pct",
        "gain",
        "loss",
        "avg_gain_14",
        "avg_loss_14",
    )
