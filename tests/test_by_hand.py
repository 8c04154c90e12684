"""End-to-end query tests on small synthetic bar and quote datasets, checked against hand-computed values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from candlemill.plans.daily import daily_load
from candlemill.queries.directory import QUERIES
from candlemill.schemas import DAILY_QUOTES
from tests.builders import (
    day,
    make_download_line,
    make_ohlcv,
    make_quote,
    make_stored_bar,
    collect_sorted_tuples,
)
from tests.odd_market import odd_market, write_tables

pytestmark = pytest.mark.usefixtures("interpreted")

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
TICKER_LISTS = [{"ticker": "A.NS", "list_name": name} for name in ("daily", "backfill")]
SECTORS = [
    {"symbol": symbol, "sector": sector} for symbol, sector in zip("AABCDE", "XXXXXY")
]


def bars_from_closes(**closes_by_symbol) -> list[dict]:
    """Build stored bars from each symbol's closes, given as a list (consecutive days) or a dict keyed by day number."""
    series = {
        symbol: closes if isinstance(closes, dict) else dict(enumerate(closes, 1))
        for symbol, closes in closes_by_symbol.items()
    }
    return [
        make_stored_bar(symbol, day(day_number), close)
        for symbol in series
        for day_number, close in series[symbol].items()
    ]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query and return the selected columns as sorted tuples, with floats and decimals rounded to six places."""

    def run_query(
        name: str, columns: str, bars=(), quotes=(), **extra_tables
    ) -> list[tuple]:
        stored_bars = [bar | {"id": bar_id} for bar_id, bar in enumerate(bars, 1)]
        tables = {
            "bronze_stock_prices": stored_bars,
            "daily_quotes": quotes,
            "ticker_universe": TICKER_LISTS,
            "sector_map": SECTORS,
        }
        data_dir = write_tables(
            tmp_path_factory.mktemp("inputs"),
            dict.fromkeys(odd_market(), []) | tables | extra_tables,
        )
        result = QUERIES[name](spark, data_dir).selectExpr(*columns.split())
        result = collect_sorted_tuples(result, *result.columns)
        return [
            tuple(
                round(float(v), 6) if isinstance(v, float | Decimal) else v for v in row
            )
            for row in result
        ]

    return run_query


def test_sector_summary_counts_new_stock_but_ignores_its_null_return(run):
    bars = bars_from_closes(A=[100, 110], B=[100, 95], C={2: 7}, E=[5], UNMAPPED=[3, 4])
    assert run("sector_summary", "sector stock_count avg_return", bars) == [
        (None, 1, 33.3333),
        ("X", 3, 2.5),
    ]


def test_rsi_components_include_first_bar_as_zero_gain_and_loss(run):
    rows = run(
        "rsi_components",
        "date prev_close gain loss avg_gain_14 avg_loss_14",
        bars_from_closes(A=[100, 130] + [117] * 14),
    )
    assert rows[:3] == [
        (day(1), None, 0, 0, 0, 0),
        (day(2), 100, 30, 0, 15, 0),
        (day(3), 130, 0, 10, 10, 3.333333),
    ]
    assert [row[4:] for row in rows[-2:]] == [(2.142857, 0.714286), (0, 0.714286)]


def test_sector_index_compounds_mean_daily_returns(run):
    bars = bars_from_closes(A=[100, 120, 60], B=[100, 100])
    assert run("sector_index", "date index_level", bars) == [
        (day(1), 100),
        (day(2), 110),
        (day(3), 55),
    ]


def test_sector_leaders_keep_ties(run):
    bars = bars_from_closes(A=[100, 108], B=[100, 104], C=[100, 102], D=[100, 102])
    leaders = [("A", 1, 4), ("B", 2, 0), ("C", 3, -2), ("D", 3, -2)]
    assert run("sector_leaders", "symbol sector_rank excess_return", bars) == leaders


def test_sector_rotation_previous_rank_is_null_after_month_without_bars(run):
    bars = bars_from_closes(
        A={1: 100, 2: 110, 3: 121, 40: 121, 100: 121}, E={1: 100, 2: 105, 40: 210}
    )
    assert run(
        "sector_rotation",
        "month_start sector return_sum month_rank previous_rank",
        bars,
    ) == [
        (JANUARY, "X", 20, 1, None),
        (JANUARY, "Y", 5, 2, None),
        (FEBRUARY, "X", 0, 2, 1),
        (FEBRUARY, "Y", 100, 1, 2),
        (APRIL, "X", 0, 1, None),
    ]


def test_market_breadth_accumulates_advance_decline_line(run):
    bars = bars_from_closes(A=[10, 11, 12], B=[10, 9, 10], C=[10, 9, 9])
    assert run(
        "market_breadth",
        "date advancers decliners unchanged above_ma50 oversold ad_line",
        bars,
    ) == [
        (day(1), 0, 0, 0, 0, 0, 0),
        (day(2), 1, 2, 0, 1, 2, -1),
        (day(3), 2, 0, 1, 2, 1, 1),
    ]


def test_momentum_deciles_rank_by_last_bar_of_month(run):
    bars = bars_from_closes(A={1: 100, 2: 120, 40: 60}, B={1: 100, 2: 80, 40: 100})
    assert run("momentum_deciles", "month_start decile mean_next_return", bars) == [
        (JANUARY, 1, 25),
        (JANUARY, 6, -50),
        (FEBRUARY, 1, None),
        (FEBRUARY, 6, None),
    ]


def test_forward_returns_use_lower_median(run):
    columns = "rsi_signal horizon observations positive_count mean_return median_return"
    assert run(
        "signal_forward_returns", columns, bars_from_closes(A=[100, 110, 88])
    ) == [("Overbought", 1, 2, 1, -5, -20)]


def test_signal_episodes_cover_every_bar_once(run):
    assert run(
        "signal_episodes",
        "indicator start_date signal bar_count change_pct",
        bars_from_closes(A=[100, 110, 99, 50]),
    ) == [
        ("rsi", day(1), "Overbought", 2, 10),
        ("rsi", day(3), "Neutral", 1, 0),
        ("rsi", day(4), "Oversold", 1, 0),
        ("trend", day(1), "Neutral", 4, -50),
    ]


def test_breakout_ends_when_close_is_back_inside_band(run):
    # After 19 closes of 100, a close of 120 gives mean 101 and stddev sqrt(20). The fourth 120 is back inside the band.
    bars = bars_from_closes(A=[100] * 19 + [120] * 5)
    assert run("band_breakouts", "date side band volume_ratio bars_outside", bars) == [
        (day(20), "upper", 109.94, 1, 3)
    ]


def test_trend_sweep_is_bullish_only_when_fast_average_exceeds_slow(run):
    bars = bars_from_closes(A=[10] * 5 + [20, 30, 3])
    rows = run(
        "trend_period_sweep", "slow fast bullish_bars entry_count next_return_sum", bars
    )
    assert rows[:3] == [(50, 5, 2, 1, 50 - 90), (50, 10, 0, 0, 0), (50, 20, 0, 0, 0)]


def test_rolling_beta_requires_fifty_returns(run):
    bars = bars_from_closes(A=[100, 110] * 25 + [100], B=[7] * 51)
    assert run("rolling_beta", "date symbol market_return beta correlation", bars)[
        -3:
    ] == [
        (day(50), "B", 5, None, None),
        (day(51), "A", -4.5455, round((10 + 9.0909) / (5 + 4.5455), 6), 1),
        (day(51), "B", -4.5455, 0, None),
    ]


def test_resampling_keeps_first_open_even_if_null(run):
    bars = [
        make_stored_bar("A", day(2), 10, open=None),
        make_stored_bar("A", day(5), 8, volume=None),
    ]
    bars += bars_from_closes(A={15: 12})
    assert run(
        "resample_bars",
        "grain period_start open high low close volume return_pct",
        bars,
    ) == [
        ("month", JANUARY, None, 12, 8, 12, 200, None),
        ("week", day(1), None, 10, 8, 8, 100, None),
        ("week", day(15), 12, 12, 12, 12, 100, 50),
    ]


def test_true_range_includes_gap_from_previous_close(run):
    bars = [
        make_stored_bar("A", day(n), 100, high=101, low=99) for n in range(1, 15)
    ] + [make_stored_bar("A", day(15), 116)]
    rows = run("average_true_range", "date true_range atr", bars)
    assert rows[-3:] == [
        (day(13), 2, None),
        (day(14), 2, 2),
        (day(15), 16, (13 * 2 + 16) / 14),
    ]


def test_stochastic_oscillator_is_capped_at_100_when_close_exceeds_high(run):
    bars = [
        make_stored_bar("A", day(n), close, high=20, low=10)
        for n, close in enumerate([15, 12, 25], 1)
    ]
    rows = run("stochastic_oscillator", "date percent_k percent_d", bars)
    assert rows == [(day(1), 50, 50), (day(2), 20, 35), (day(3), 100, 56.666667)]


def test_volume_indicators_weight_prices_by_volume(run):
    bars = [
        make_stored_bar("A", day(n), close, volume=volume)
        for n, close, volume in [(1, 10, 100), (2, 20, 300), (3, 5, 400)]
    ]
    assert run(
        "volume_flow", "date on_balance_volume weighted_price money_flow_index", bars
    ) == [
        (day(1), 0, 10, None),
        (day(2), 300, 17.5, 100),
        (day(3), -100, 11.25, 75),
    ]


def test_backtest_counts_losses_except_those_caused_by_splits(run):
    def run_market_backtest(**tables) -> list[tuple]:
        rows = run(
            "signal_backtest",
            "strategy date suspect_moves equity",
            bars_from_closes(A=[100, 100, 75, 50]),
            **tables
        )
        return [row[2:] for row in rows if row[0] == "market"]

    # Returns are rounded to four decimal places, so the last one is -33.3333.
    assert run_market_backtest() == [(0, 100), (0, 100), (1, 75), (1, 50.000025)]
    assert run_market_backtest(
        quotes=[make_quote(1, day(5), "A.NS", day(4), stock_splits=1.5)]
    )[-1] == (0, 75)


def test_quantiles_preserve_decimal_returns_beyond_double_precision(run):
    # Compare as strings, since converting to a double would hide any precision loss.
    bars = bars_from_closes(A=["0.0003", "99999999.9998"], E=[100, 101])
    assert run("approx_return_quantiles", "sector string(p50)", bars) == [
        ("X", "33333333333166.6667"),
        ("Y", "1.0000"),
    ]


def test_repair_rescales_older_bars_using_next_anchor(run):
    downloaded_closes = [
        (1, 12, 99),
        (2, 12, 10),
        (2, 13, 11),
        (2, 15, 12),
        (3, 16, -1),
    ]
    lines = [
        make_download_line(download_id, day(n), A=make_ohlcv(close))
        for download_id, n, close in downloaded_closes
    ]
    bars = bars_from_closes(A={11: "0.0005", 12: 20, 14: 30, 15: 12, 16: 13})
    assert run("repair_history", "date close action", bars, history_quotes=lines) == [
        (day(11), 0.0003, "rescaled"),
        (day(12), 10, "replaced"),
        (day(13), 11, "inserted"),
        (day(14), 30, "kept"),
        (day(15), 12, "kept"),
        (day(16), 13, "kept"),
    ]


CORRECTED_QUOTES = [
    make_quote(quote_id, day(9), "A.NS", day(n), close)
    for quote_id, n, close in [(1, 3, 50), (2, 3, 12), (3, 2, 10)]
]


def test_ingest_streams_keep_first_quote_and_recompute_after_late_arrival(run):
    bars = bars_from_closes(A={1: 8, 4: 25})
    assert [
        row[1] for row in run("ingest_stream", "date close", bars, CORRECTED_QUOTES)
    ] == [8, 10, 50, 25]
    returns = run("stream_indicators", "date daily_return_pct", bars, CORRECTED_QUOTES)
    assert [row[1] for row in returns] == [None, 25, 400, -50]


def test_latest_quote_and_weekly_bar_streams_use_corrected_quote(run):
    assert run(
        "stream_latest_quotes",
        "date quote_id close change_pct",
        quotes=CORRECTED_QUOTES,
    ) == [(day(3), 2, 12, 20)]
    assert run(
        "stream_weekly_bars",
        "open high close volume day_count",
        quotes=CORRECTED_QUOTES,
    ) == [(10, 12, 12, 200, 2)]


def test_sector_board_breaks_best_stock_ties_by_ascending_symbol(run):
    bars = bars_from_closes(C=[10, 11], B=[20, 22], A=[10, 8])
    assert run(
        "stream_sector_board", "return_count avg_return best_symbol best_return", bars
    ) == [(3, 0, "B", 10)]


def test_quality_monitor_counts_duplicate_quote_once_per_violated_rule(run):
    quotes = [
        make_quote(1, day(2), "X", day(1)),
        *[make_quote(2, day(2), "X", None, high=-1)] * 2,
    ]
    columns = "quote_count bad_prices high_below_low critical_nulls passed"
    assert run("stream_quality_monitor", columns, quotes=quotes) == [
        (2, 1, 1, 1, False)
    ]


def test_rsi_alerts_fire_only_on_signal_change(run):
    quotes = [
        make_quote(n, day(n + 1), "A.NS", day(n), close)
        for n, close in enumerate([100] * 15 + [90, 81, 162], 1)
    ]
    rows = run("stream_rsi_alerts", "quote_id rsi_14 rsi_signal", quotes=quotes)
    assert rows == [(16, 0, "Oversold"), (18, 83.33, "Overbought")]
