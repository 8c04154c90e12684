"""Small input tables that exercise edge cases. All data is synthetic, including the malformed files.

Covers ties, boundary values for every type, nulls, NaN, duplicates, late-arriving bars, a skewed ticker with a third of
all quotes, and symbols whose code point order differs from their alphabetical or UTF-16 code unit order.
"""

import json
import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill import schemas
from tests.builders import make_download_line, make_ohlcv, make_quote, make_stored_bar

SCHEMAS = {
    "daily_quotes": schemas.DAILY_QUOTES,
    "history_quotes": schemas.HISTORY_QUOTES,
    "quote_files": schemas.QUOTE_FILES,
    "bronze_stock_prices": schemas.BRONZE,
    "ticker_universe": schemas.TICKER_UNIVERSE,
    "sector_map": schemas.SECTOR_MAP,
}

_CORRELATED_SYMBOLS = ["TWIN-1", "twin-2", "Ｔwin", "𝐓win"]
_SYMBOLS = [
    *_CORRELATED_SYMBOLS,
    "HOT",
    "M&M",
    "PENSUM",
    "FLAT",
    "FLAT ",
    "TINY",
    "HUGE",
    "WILD",
    "STEPS",
]
_OVERLONG_SYMBOL = "A" * 21
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    0.0,
    -0.0,
    -3.5,
    0.00004,
    0.00005,
    1.00005,
    585.7999878,
    99_999_999.9999,
]
_OVERFLOW_NUMBERS = [math.inf, -math.inf, 1e19]


def _trading_days(start_date: date, end_date: date) -> list[date]:
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < 5 or day.day == 1]


def _generate_close_price(symbol: str, trade_date: date, rng: Random) -> float:
    correlated_base = 100 + 3 * Random(trade_date.toordinal()).random()
    price_overrides = {
        "FLAT": 50,
        "FLAT ": 50,
        "TINY": rng.choice([0.0001, 0.0002, 0.004]),
        "HUGE": 99_999_999.9999 - rng.choice([0, 0.0003, 1000]),
        "WILD": rng.choice([0.0001, 200, 199.9999, 99_999_999.9999]),
        "STEPS": rng.choice([100, 100, 120, 80, 101]),
        **dict.fromkeys(_CORRELATED_SYMBOLS, correlated_base + rng.random()),
    }
    return round(
        price_overrides.get(
            symbol,
            100
            + 20 * math.sin(trade_date.toordinal() / 6 + len(symbol))
            + rng.random(),
        ),
        4,
    )


def _generate_bronze_rows(rng: Random) -> list[dict]:
    rows = [make_stored_bar("ONCE", date(2024, 12, 31), 7)]
    year_ago_dates = [
        date(2023, 12, 30),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 2),
    ]
    for trade_date in year_ago_dates + _trading_days(
        date(2024, 9, 2), date(2024, 12, 31)
    ):
        for symbol in rng.sample(_SYMBOLS, len(_SYMBOLS) - (rng.random() < 0.5)):
            delay_days = rng.choice([1] * 12 + [9, 40, 130])
            loaded_at = rng.choice(
                [datetime.combine(trade_date + timedelta(days=delay_days), time())] * 20
                + [None]
            )
            volume = rng.choice(
                [100, 15, 20, 0, -5, None, 2**63 - 1, -(2**63)]
                if symbol == "WILD"
                else range(50)
            )
            close = _generate_close_price(symbol, trade_date, rng)
            rows.append(
                make_stored_bar(
                    symbol, trade_date, close, loaded_at=loaded_at, volume=volume
                )
            )
            if rng.random() < 0.06:
                rows[-1][rng.choice(schemas.PRICE_COLUMNS)] = rng.choice(
                    [None, Decimal(0), Decimal(-1)]
                )
    return [row | {"id": 3 * i} for i, row in enumerate(rows)]


def _generate_quote_rows(rng: Random) -> list[dict]:
    tickers = (
        [f"{symbol}.NS" for symbol in _SYMBOLS]
        + ["HOT.NS"] * 6
        + ["hot.ns", "M&M.NS.NS", "UNLISTED.NS"]
    )
    rows = []
    for run_date in _trading_days(date(2024, 12, 23), date(2025, 2, 7)):
        for ticker in rng.choices(tickers, k=50) + [f"{_OVERLONG_SYMBOL}.NS"] * (
            run_date.day == 15
        ):
            trade_date = run_date - timedelta(
                days=rng.choice([1] * 10 + [2] * 6 + [0, 3, 45])
            )
            price = _generate_close_price(
                ticker.split(".")[0], trade_date, Random(rng.choice([1, 1, 2]))
            )
            splits = rng.choice([0.0] * 150 + [2.0, 0.2, math.inf, math.nan, None])
            row = make_quote(
                7 * len(rows) - 100,
                run_date,
                ticker,
                trade_date,
                price,
                stock_splits=splits,
                volume=10.9,
            )
            row["dividends"] = 1.5 if trade_date.day == 20 else 0.0
            row["fetched_at"] += timedelta(minutes=rng.choice([0, 29, 30, -20_000]))
            row["date"] = rng.choice(
                [row["date"]] * 40 + [row["date"] - timedelta(microseconds=1), None]
            )
            if rng.random() < 0.15:
                row[rng.choice(schemas.NUMERIC_COLUMNS)] = rng.choice(
                    _EDGE_CASE_NUMBERS + _OVERFLOW_NUMBERS * (run_date.day % 7 == 0)
                )
            rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _downloads(rng: Random) -> list[dict]:
    existing_dates = _trading_days(date(2024, 11, 20), date(2025, 1, 2))
    backfill_dates = _trading_days(date(2024, 1, 2), date(2024, 1, 12))
    # Downloads 1 to 3 overlap transitively. Each later download has one data quality issue.
    batches = [(existing_dates, _CORRELATED_SYMBOLS + ["FLAT ", "TINY"])]
    batches += [
        (backfill_dates, ["HOT", "M&M"]),
        (backfill_dates, ["M&M", "FLAT"]),
        (backfill_dates, ["FLAT", "HUGE"]),
    ]
    batches += [(backfill_dates, ["WILD", "UNLISTED"])] * 7 + [
        (backfill_dates, [_OVERLONG_SYMBOL]),
        (backfill_dates, ["UNLISTED"]),
    ]
    rows = []
    for download_id, (trade_dates, symbols) in enumerate(batches):
        for trade_date in trade_dates:
            missing_values = rng.choice(
                [{}] * 8 + [{"volume": math.nan}, {"open": None}]
            )
            bars = {
                symbol: make_ohlcv(_generate_close_price(symbol, trade_date, rng))
                for symbol in symbols
            }
            rows.append(
                make_download_line(
                    download_id,
                    trade_date,
                    **bars | {symbols[0]: bars[symbols[0]] | missing_values},
                )
            )
    extra_date = date(2024, 1, 20)
    invalid_bars = [
        make_ohlcv(5, open=0),
        make_ohlcv(5, high=4.99999),
        make_ohlcv(99_999_999.99995),
        make_ohlcv(5, volume=2.0**63),
    ]
    rows += [
        make_download_line(download_id, extra_date, WILD=bar)
        for download_id, bar in enumerate(invalid_bars, 4)
    ]
    rows += [make_download_line(8, None, WILD=make_ohlcv(5))] * 2 + [
        make_download_line(9, extra_date, WILD=make_ohlcv(5))
    ] * 2
    rows += [
        make_download_line(10, extra_date, WILD=make_ohlcv(0.00004)),
        make_download_line(13, extra_date),
        {"download_id": 14},
    ]
    return rows + [make_download_line(10, extra_date) | {"bars": [None]}]


def _generate_file_rows(rng: Random) -> list[dict]:
    fields = ["Date", "Open", "High", "Low", "Close", "Volume", "Note"]
    rows = []
    for file_id in range(120):
        file_format = rng.choice(["csv", "json"] * 8 + ["xml"])
        columns = rng.sample(fields, rng.choice([7] * 9 + [6]))
        records = [
            dict.fromkeys(fields, rng.choice([10.5, 7, -2.5e-3]))
            | {
                "Date": f"2025-01-0{rng.randint(1, 3)}"
                + rng.choice(["", " 00:00:00+05:30"])
            }
            | rng.choice(
                [{}] * 20
                + [
                    {"Date": "2024-12-31"},
                    {"Date": "2025-02-30"},
                    {"Low": None},
                    {"Low": "n/a"},
                ]
            )
            | rng.choice(
                [{}] * 20 + [{"High": 1e8}, {"Volume": 9e18}, {"Volume": 1e19}]
            )
            for _ in range(rng.randint(0, 4))
        ]
        if file_format == "json":
            lines = [
                json.dumps({name: record[name] for name in columns})
                for record in records
            ]
        else:
            lines = [",".join(columns)] + [
                ",".join(str(record[name] or "") for name in columns)
                for record in records
            ]
        body = "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
        rows.append(
            {
                "file_id": file_id,
                "ticker": rng.choice([*_SYMBOLS, _OVERLONG_SYMBOL, "UNLISTED"]) + ".NS",
                "file_format": file_format,
                "landed_at": datetime(2025, 1, 4),
                "body": rng.choice(
                    [body] * 12 + [body[:-12], None, "\r\n", "<html>busy</html>"]
                ),
            }
        )
    return rows


@cache
def odd_market(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = Random(seed)
    tickers = [
        f"{symbol}.NS"
        for symbol in [*_SYMBOLS, "HOT", "M&M.NS", "SILENT", _OVERLONG_SYMBOL]
    ]
    universe_rows = [
        {"ticker": ticker, "list_name": name}
        for ticker in tickers
        for name in ("backfill", "daily")
    ]
    sectors = [
        (symbol, "Twins")
        for symbol in [*_CORRELATED_SYMBOLS, "TWIN-1", "FLAT", "FLAT "]
    ]
    sectors += [
        ("HOT", "b"),
        ("HOT", "B"),
        ("HOT", None),
        ("M&M", "B"),
        ("STEPS", "B"),
        ("TINY", None),
        ("GONE", "B"),
    ]
    return {
        "bronze_stock_prices": _generate_bronze_rows(rng),
        "daily_quotes": _generate_quote_rows(rng),
        "history_quotes": _downloads(rng),
        "quote_files": _generate_file_rows(rng),
        "ticker_universe": universe_rows,
        "sector_map": [
            {"symbol": symbol, "sector": sector} for symbol, sector in sectors
        ],
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write the input tables to a directory and return its path."""
    for table_name, rows in tables.items():
        write_rows(directory / f"{table_name}.parquet", table_name, rows)
    return str(directory)
