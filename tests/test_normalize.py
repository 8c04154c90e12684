import math
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from candlemill import schemas
from candlemill.operators import normalize
from candlemill.sources.nifty import create_ticker_universe
from candlemill.sources.tables import Inputs
from tests.builders import (
    column,
    day,
    make_df,
    make_quote,
    make_raw_bar,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows

ROUNDING_TIES = st.integers(-(10**12), 10**12).map(
    lambda ticks: (2 * ticks + 1) / 20_000
)


def stored_price(price: float) -> Decimal | None:
    if not abs(price) < 1e9:
        return None
    rounded = Decimal(repr(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


@settings(max_examples=10, deadline=None, database=None)
@given(prices=st.lists(ROUNDING_TIES | st.floats() | st.floats(-1, 1), min_size=100))
@example(
    prices=[
        1.00005,
        0.00005,
        -0.00005,
        585.7999878,
        0.0003,
        99_999_999.99995,
        -99_999_999.99995,
    ]
)
def test_prices_are_rounded_from_shortest_decimal_representation(spark, prices):
    prices = [
        math.nextafter(price, toward)
        for price in prices
        for toward in (-math.inf, price, math.inf)
    ]
    bars = make_df(
        spark,
        schemas.RAW_BARS,
        (make_raw_bar("A", day(n), price) for n, price in enumerate(prices)),
    )
    assert column(normalize.coerce_bars(bars), "close") == list(
        map(stored_price, prices)
    )


def test_volumes_are_truncated_toward_zero(spark):
    volumes = {
        10.9: 10,
        -10.9: -10,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        math.nan: None,
    }
    bars = make_df(
        spark,
        schemas.RAW_BARS,
        (make_raw_bar("A", day(n), volume=volume) for n, volume in enumerate(volumes)),
    )
    assert column(normalize.coerce_bars(bars), "volume") == list(volumes.values())


def test_ticker_suffix_is_removed_by_literal_match(spark):
    symbols = {
        "PENSUM.NS": "PENSUM",
        "M&M.NS": "M&M",
        "A.NS-B.NS": "A-B",
        "a.ns": "a.ns",
        " A.NS ": " A ",
    }
    quotes = make_df(
        spark,
        schemas.DAILY_QUOTES,
        (make_quote(n, day(2), ticker, day(1)) for n, ticker in enumerate(symbols)),
    )
    assert column(normalize.normalize_quotes(quotes), "symbol", ["quote_id"]) == list(
        symbols.values()
    )


def test_quote_date_uses_exchange_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 1, 18, 29, 59, 999_999, UTC),
        datetime(2024, 1, 1, 18, 30, tzinfo=UTC),
        None,
    ]
    quotes = make_df(
        spark,
        schemas.DAILY_QUOTES,
        ({"quote_id": n, "date": ts} for n, ts in enumerate(timestamps)),
    )
    assert column(normalize.normalize_quotes(quotes), "date", ["quote_id"]) == [
        day(1),
        day(2),
        None,
    ]
    assert column(normalize.normalize_quotes(quotes, "UTC"), "date", ["quote_id"]) == [
        day(1),
        day(1),
        None,
    ]


def test_lookback_window_excludes_run_date(spark):
    bars = make_df(
        spark, schemas.RAW_BARS, (make_raw_bar("A", day(n)) for n in range(6, 12))
    )
    assert column(normalize.filter_lookback(bars, day(10), 2), "date") == [
        day(8),
        day(9),
    ]


def test_nan_in_wide_dataframe_drops_only_affected_ticker_bar(spark):
    bar_template = (
        "named_struct('Open', 1, 'High', 3, 'Low', 1, 'Close', 2, 'Volume', {})"
    )
    wide_df = spark.sql(
        f"""SELECT DATE '2024-01-01' AS Date, {bar_template.format(5)} AS `M&M.NS`, {bar_template.format("double('nan')")} AS `B.NS`"""
    )
    universe = create_ticker_universe(spark, ["M&M.NS", "M&M.NS", "B.NS"])
    bars = normalize.extract_download_bars(
        normalize.nest_ticker_columns(wide_df, download_id=7), universe, as_of=day(2)
    )
    assert collect_sorted_tuples(bars, *bars.columns) == [
        (7, day(1), "M&M", 1, 3, 1, 2, 5)
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_inputs_support_non_parquet_formats(spark, odd_dir, tmp_path, file_format):
    quotes = Inputs(spark, odd_dir).quotes()
    converted_inputs = Inputs(spark, str(tmp_path), file_format)
    writer = quotes.write.options(
        header=True, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
    )
    writer.save(converted_inputs.path("daily_quotes"), file_format)
    assert_same_rows(converted_inputs.quotes(), quotes)
