from decimal import Decimal

import pytest

from candlemill import schemas
from candlemill.operators import reports, sectors
from candlemill.operators.indicators import compute_indicators_from_bars
from candlemill.sources import nifty
from tests.builders import (
    column,
    day,
    to_decimals,
    make_df,
    make_price_series,
    collect_sorted_tuples,
)


@pytest.fixture
def one_day(spark):
    # The returns are synthetic.
    returns = {
        "TATAMOTORS": 3,
        "INFY": 2,
        "TCS": 2,
        "ZZZ": 0,
        "SBIN": -1,
        "WIPRO": None,
        "UPL": None,
    }
    rows = (
        {"date": day(1), "symbol": symbol, "daily_return_pct": value}
        for symbol, value in returns.items()
    )
    return sectors.compute_sector_performance(
        make_df(spark, schemas.INDICATOR_MART, rows), nifty.sector_map(spark)
    )


def test_unmapped_symbols_share_sector_average_and_null_returns_rank_last(one_day):
    assert collect_sorted_tuples(
        one_day, "daily_return_rank", "symbol", "sector", "sector_avg_return"
    ) == [
        (1, "TATAMOTORS", None, Decimal("1.5")),
        (2, "INFY", "IT", 2),
        (2, "TCS", "IT", 2),
        (4, "ZZZ", None, Decimal("1.5")),
        (5, "SBIN", "Banking", -1),
        (6, "UPL", "Chemicals", None),
        (6, "WIPRO", "IT", 2),
    ]


def test_top_movers_skip_null_returns_and_break_ties_by_symbol(one_day):
    assert collect_sorted_tuples(
        reports.top_gainers(one_day, count=2), "position", "symbol"
    ) == [(1, "TATAMOTORS"), (2, "INFY")]
    assert collect_sorted_tuples(
        reports.top_losers(one_day, count=2), "position", "symbol"
    ) == [(1, "SBIN"), (2, "ZZZ")]


def test_snapshot_returns_latest_row_per_symbol_as_of_date(spark):
    snapshot = reports.get_latest_signals(
        compute_indicators_from_bars(
            make_price_series(spark, GONE=[5], LIVE=[9, 8, 7])
        ),
        as_of=day(2),
    )
    assert collect_sorted_tuples(
        snapshot, "symbol", "date", "is_current", "rsi_signal"
    ) == [
        ("GONE", day(1), False, "Overbought"),
        ("LIVE", day(2), True, "Oversold"),
    ]


def test_price_history_moving_average_includes_bars_before_requested_range(spark):
    history = reports.get_price_history(
        compute_indicators_from_bars(
            make_price_series(spark, A=[1, 2, 3, 4], B=[9] * 4)
        ),
        "A",
        days=2,
    )
    assert column(history, "ma_20") == to_decimals(2, 2.5)


def test_built_in_universes_differ_by_one_unmapped_symbol(spark):
    inputs = nifty.NiftyInputs(spark, "unused")
    assert (inputs.universe("backfill").count(), inputs.universe("daily").count()) == (
        50,
        49,
    )
    assert inputs.sector_map().selectExpr(
        "count(DISTINCT symbol)", "count(DISTINCT sector)"
    ).first() == (49, 14)
