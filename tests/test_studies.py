"""Hand-calculated test cases for the audit and analysis operators, covering the most error-prone rule of each."""

from datetime import datetime
from decimal import Decimal

import pytest

from candlemill import schemas
from candlemill.operators import audits, restatements, risk, signals
from candlemill.operators.indicators import compute_indicators_from_bars
from candlemill.operators.metrics import daily_return
from candlemill.operators.staging import stage_prices
from tests.builders import (
    column,
    day,
    to_decimals,
    make_df,
    make_quote,
    make_price_series,
    make_stored_bar,
    collect_sorted_tuples,
)


def make_load_timestamp(load_day: int | None) -> datetime | None:
    return load_day and datetime.combine(day(load_day), datetime.min.time())


@pytest.fixture
def patchy_store(spark):
    """Return bars with gaps: day 4 is not a trading day, and B is invalid on days 3-4 and missing after day 5."""
    closes = {"A": {1: 1, 2: 1, 3: 1, 5: 1, 6: 1}, "B": {1: 7, 3: 0, 4: 0, 5: 8}}
    bars = (
        make_stored_bar(symbol, day(n), close)
        for symbol in closes
        for n, close in closes[symbol].items()
    )
    return make_df(spark, schemas.BRONZE, bars)


def test_price_jumps_are_classified_by_adjacent_bars(spark):
    jumps = audits.detect_price_jumps(
        make_price_series(spark, A=[100, 120, 1200, 120, 60, 60, 30])
    )
    assert collect_sorted_tuples(jumps, "date", "kind") == [
        (day(3), "spike"),
        (day(4), "rebound"),
        (day(5), "level_shift"),
        (day(7), "unconfirmed"),
    ]


def test_point_in_time_return_uses_previous_bar_known_at_load_time(spark):
    load_days = [None, 20, 30, 10, 20, None]
    bars = [
        make_stored_bar("A", day(n), 100 + n, loaded_at=make_load_timestamp(load_day))
        for n, load_day in enumerate(load_days, 1)
    ]
    returns = restatements.compute_point_in_time_returns(
        make_df(spark, schemas.BRONZE, bars)
    )
    assert column(returns, "known_prev_date") == [
        None,
        day(1),
        day(2),
        day(1),
        day(4),
        day(1),
    ]
    assert column(returns, "restated") == [False, False, False, True, False, True]


def test_split_adjustment_applies_only_to_bars_loaded_before_split(spark):
    bars = [(1, 100, 2), (2, 50, 3), (3, 50, 4)]
    bronze = make_df(
        spark,
        schemas.BRONZE,
        (
            make_stored_bar("A", day(n), close, loaded_at=make_load_timestamp(load_day))
            for n, close, load_day in bars
        ),
    )
    split_quotes = [
        make_quote(1, day(4), "A.NS", day(3), stock_splits=5),
        make_quote(2, day(5), "A.NS", day(3), stock_splits=2),
    ]
    quotes = make_df(spark, schemas.DAILY_QUOTES, split_quotes)
    adjusted_df = restatements.adjust_for_splits(bronze, quotes)
    assert (column(adjusted_df, "factor"), column(adjusted_df, "adj_return_pct")) == (
        [2, 1, 1],
        [None, 0, 0],
    )
    assert restatements.extract_corporate_actions(quotes, bronze).collect() == [
        (day(3), "A", "split", 2, day(4), 1)
    ]


def test_ma_crossovers_ignore_touches_without_crossing(spark):
    rows = (
        {"symbol": "A", "date": day(n), "ma_20": fast_ma, "ma_50": 5}
        for n, fast_ma in enumerate([5, 6, 5, 6, 5, 4], 1)
    )
    crossovers = signals.ma_crossovers(make_df(spark, schemas.INDICATOR_MART, rows))
    assert collect_sorted_tuples(crossovers, "date", "direction") == [(day(6), "down")]


def test_backtest_applies_signal_to_next_bar_return(spark):
    indicators = compute_indicators_from_bars(
        make_price_series(spark, A=[100, 90, 99, 99])
    )
    backtest_df = signals.signal_backtest(indicators, {"dips": "daily_return_pct < 0"})
    assert column(backtest_df, "holdings", ["date"]) == [0, 0, 1, 0]
    assert column(backtest_df, "equity", ["date"]) == pytest.approx(
        [100, 100, 110, 110]
    )


def test_52_week_high_expires_after_364_days(spark):
    closes = {1: 9, 100: 5, 365: 5, 366: 5, 367: 6, 800: 1}
    ranges = risk.range_52_week(
        make_df(
            spark,
            schemas.BARS,
            (make_stored_bar("A", day(n), close) for n, close in closes.items()),
        )
    )
    assert column(ranges, "high_52w") == to_decimals(9, 9, 9, 5, 6, 1)
    assert column(ranges, "high_date") == [day(1)] * 3 + [day(366), day(367), day(800)]
    assert column(ranges, "is_new_high") == [False] * 4 + [True, False]


def test_max_drawdown_spans_latest_peak_to_earliest_trough(spark):
    summary = risk.risk_summary(
        daily_return(
            make_price_series(spark, FALLS=[100, 90, 100, 75, 80, 75], RISES=[1, 2])
        )
    )
    assert collect_sorted_tuples(
        summary, "symbol", "var_95", "max_drawdown_pct", "peak_date", "trough_date"
    ) == [
        ("FALLS", Decimal(-25), 25, day(3), day(4)),
        ("RISES", Decimal(100), 0, None, None),
    ]
