import math
import statistics
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from candlemill import schemas
from candlemill.operators import metrics
from candlemill.operators.indicators import compute_indicators_from_bars
from tests.builders import (
    column,
    day,
    to_decimals,
    make_df,
    make_price_series,
    make_stored_bar,
)
from tests.comparison import assert_same_rows


def round_to_places(value: Fraction, places: int) -> Decimal:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(magnitude if value >= 0 else -magnitude).scaleb(-places)


def sqrt_to_four_places(value: Fraction) -> Decimal:
    return Decimal((math.isqrt(math.floor(4 * value * 10**8)) + 1) // 2).scaleb(-4)


def test_window_frames_are_row_based_across_calendar_gaps(spark):
    bars = zip([1, 2, 3, 4, 92], [100, 110, 99, 99, 118.8], [10, 15, 20, 21, 36])
    staged_df = make_df(
        spark,
        schemas.BARS,
        (
            make_stored_bar("A", day(n), close, volume=volume)
            for n, close, volume in bars
        ),
    )
    metrics_df = metrics.daily_metrics(staged_df)
    assert metrics_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.DAILY_METRICS
    ]
    assert column(metrics_df, "daily_return_pct") == to_decimals(None, 10, -10, 0, 20)
    assert (
        column(metrics_df, "ma_20")
        == column(metrics_df, "ma_50")
        == to_decimals(100, 105, 103, 102, 105.36)
    )
    assert column(metrics_df, "vol_ma_20") == [10, 13, 15, 17, 20]
    assert column(metrics_df, "stddev_20") == to_decimals(
        None, 7.0711, 6.0828, 5.3541, 8.8288
    )


@pytest.mark.parametrize(
    ("closes", "name", "expected"),
    [
        ([1.00, 1.01], "ma_20", "1.01"),
        ([200, 199.9999], "daily_return_pct", "-0.0001"),
        ([100, 100, 100, 100.0003], "stddev_20", "0.0002"),
        ([0.0001, 0.0001, 0.0001, 99_999_999.9998], "stddev_20", "49999999.9999"),
        ([0.0001, 99_999_999.9999], "daily_return_pct", "99999999999800"),
    ],
)
def test_metrics_round_half_away_from_zero_at_any_magnitude(
    spark, closes, name, expected
):
    assert column(metrics.daily_metrics(make_price_series(spark, A=closes)), name)[
        -1
    ] == Decimal(expected)


@pytest.mark.parametrize("length", [2, 4, 20])
def test_rolling_metrics_match_exact_arithmetic(spark, length):
    rng = Random(length)
    levels = [1, 2**20 - 2, 10**7, 10**12 - 5]
    ticks = [
        level + rng.randrange(5)
        for level in rng.choices(levels, k=25)
        for _ in range(rng.randrange(30))
    ]
    volumes = rng.choices(
        [None, None, 0, 1, -1, -4, 2**32, 2**63 - 1, -(2**63)], k=len(ticks)
    )
    bars = [
        make_stored_bar("A", day(n), Decimal(ticks[n]).scaleb(-4), volume=volumes[n])
        for n in range(len(ticks))
    ]
    metrics_df = make_df(spark, schemas.BARS, bars)
    for add_metric in (
        metrics.moving_averages,
        metrics.volume_average,
        metrics.rolling_stddev,
    ):
        metrics_df = add_metric(metrics_df, length)

    for end, row in enumerate(metrics_df.orderBy("date").collect(), 1):
        closes = [Fraction(value, 10_000) for value in ticks[:end][-length:]]
        non_null_volumes = [
            Fraction(value) for value in volumes[:end][-length:] if value is not None
        ]
        assert row[f"ma_{length}"] == round_to_places(statistics.mean(closes), 2)
        assert row[f"vol_ma_{length}"] == (
            round_to_places(statistics.mean(non_null_volumes), 0)
            if non_null_volumes
            else None
        )
        assert row[f"stddev_{length}"] == (
            sqrt_to_four_places(statistics.variance(closes)) if end > 1 else None
        )


def test_indicators_do_not_depend_on_future_bars_or_other_symbols(spark):
    closes = Random(0).choices(range(50, 150), k=80)
    single_symbol_df = compute_indicators_from_bars(
        make_price_series(spark, A=closes[:60])
    )
    multi_symbol_df = compute_indicators_from_bars(
        make_price_series(spark, a=closes[::-1], A=closes).repartition(5)
    )
    assert_same_rows(
        multi_symbol_df.filter(f"symbol = 'A' AND date <= '{day(60)}'"),
        single_symbol_df,
    )
