from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise
from random import Random

import pytest

from candlemill.operators import indicators, oscillators
from candlemill.operators.indicators import compute_indicators_from_bars
from candlemill.operators.metrics import daily_metrics, daily_return
from tests.builders import column, to_decimals, make_price_series


def exponential_average(values: list, periods: int) -> list:
    return list(
        accumulate(
            values,
            lambda average, value: (2 * value + (periods - 1) * average)
            / (periods + 1),
        )
    )


def reference_macd(
    closes: list, fast: int = 12, slow: int = 26, signal: int = 9
) -> tuple[list[float], list[float]]:
    macd_line = [
        a - b
        for a, b in zip(
            exponential_average(closes, fast), exponential_average(closes, slow)
        )
    ]
    return list(map(float, macd_line)), list(
        map(float, exponential_average(macd_line, signal))
    )


def test_computes_indicators_for_five_bars(spark):
    df = compute_indicators_from_bars(
        make_price_series(spark, A=[100, 110, 99, 99, 118.8])
    )
    assert column(df, "bb_upper") == to_decimals(None, 119.14, 115.17, 112.71, 123.02)
    assert column(df, "bb_lower") == to_decimals(None, 90.86, 90.83, 91.29, 87.70)
    assert column(df, "rsi_14") == to_decimals(100, 100, 50, 50, 75)
    assert column(df, "rsi_signal") == [
        "Overbought",
        "Overbought",
        "Neutral",
        "Neutral",
        "Overbought",
    ]
    assert column(df, "pct_from_ma50") == to_decimals(0, 4.76, -3.88, -2.94, 12.76)


def test_trend_is_neutral_until_moving_averages_diverge(spark):
    df = compute_indicators_from_bars(
        make_price_series(spark, DOWN=range(199, 139, -1), UP=range(101, 161))
    )
    assert (
        column(df, "trend_signal")
        == ["Neutral"] * 20 + ["Bearish"] * 40 + ["Neutral"] * 20 + ["Bullish"] * 40
    )
    assert column(df.filter("symbol = 'UP'"), "ma_50")[49:51] == to_decimals(
        125.5, 126.5
    )


@pytest.mark.parametrize(
    ("closes", "value", "signal"),
    [
        ([50, 50, 50], 100, "Overbought"),
        ([100, 107, 103.79], 70, "Neutral"),
        ([100, 107.001, 103.791], 70, "Overbought"),
        ([100, 103, 95.79], 30, "Neutral"),
        ([100, 102.9995, 95.7895], 30, "Oversold"),
        ([100] + [90] * 14, 0, "Oversold"),
        ([100] + [90] * 15, 100, "Overbought"),
        ([0.0001, 99_999_999.9999] * 8, 100, "Overbought"),
    ],
)
def test_rsi_signal_compares_unrounded_value_with_strict_thresholds(
    spark, closes, value, signal
):
    last_row = (
        compute_indicators_from_bars(make_price_series(spark, A=closes))
        .orderBy("date")
        .collect()[-1]
    )
    assert (last_row.rsi_14, last_row.rsi_signal) == (value, signal)


def test_pct_from_ma50_is_null_when_average_is_zero(spark):
    assert column(
        compute_indicators_from_bars(make_price_series(spark, A=[0.004])),
        "pct_from_ma50",
    ) == [None]


def test_rsi_period_thresholds_and_band_width_are_configurable(spark):
    bars = make_price_series(spark, A=[100, 110, 99, 108.9])
    rsi_df = indicators.rsi(daily_return(bars), length=3, upper=60, lower=55)
    assert column(rsi_df, "rsi_3") == to_decimals(100, 100, 50, 66.67)
    assert column(rsi_df, "rsi_signal")[2:] == ["Oversold", "Overbought"]
    assert column(
        indicators.bollinger_bands(daily_metrics(bars), width=1.5), "bb_upper"
    )[1] == Decimal("115.61")


def test_macd_preserves_precision_at_maximum_prices(spark):
    closes = Random(0).choices(
        ["99999999.9999", "99999999.9996", "99998999.9999"], k=90
    )
    macd_line, signal_line = reference_macd([Fraction(close) for close in closes])
    df = oscillators.compute_macd(make_price_series(spark, A=closes))
    assert column(df, "macd_line") == pytest.approx(macd_line, rel=0, abs=1e-10)
    assert column(df, "signal_line") == pytest.approx(signal_line, rel=0, abs=1e-10)


@pytest.mark.parametrize("periods", [(12, 26, 9), (2, 200, 3)])
def test_macd_matches_recursive_reference_on_long_history(spark, periods):
    closes = Random(0).choices(range(50, 150), k=10_000)
    macd_line, signal_line = reference_macd(closes, *periods)
    df = oscillators.compute_macd(make_price_series(spark, A=closes), *periods)
    assert column(df, "macd_line") == pytest.approx(macd_line, rel=0, abs=1e-9)
    assert column(df, "signal_line") == pytest.approx(signal_line, rel=0, abs=1e-9)


def test_wilder_rsi_retains_history_across_long_flat_period(spark):
    closes = Random(0).choices(range(50, 150), k=2_100) + [100] * 4_500
    changes = [current - previous for previous, current in pairwise(closes)]

    def apply_wilder_smoothing(values: list[int]) -> list[float]:
        return list(
            accumulate(
                values[14:],
                lambda mean, value: (13 * mean + value) / 14,
                initial=sum(values[:14]) / 14,
            )
        )

    gains, losses = (
        apply_wilder_smoothing([max(sign * change, 0) for change in changes])
        for sign in (1, -1)
    )
    actual = column(oscillators.smoothed_rsi(make_price_series(spark, A=closes)), "rsi")
    assert actual[:14] == [None] * 14
    assert actual[14:] == pytest.approx(
        [100 * gain / (gain + loss) for gain, loss in zip(gains, losses)], rel=1e-11
    )
