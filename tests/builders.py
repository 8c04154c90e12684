"""Builders for small test DataFrames. All stocks and prices are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.functions.dates import EXCHANGE_ZONE
from candlemill.session import create_literal_df


def create_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins and shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def to_decimals(*values: float | str | None) -> list[Decimal | None]:
    return [None if value is None else Decimal(str(value)) for value in values]


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return create_literal_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def column(
    df: DataFrame, name: str, order_by: Sequence[str] = ("symbol", "date")
) -> list:
    return [row[name] for row in df.orderBy(*order_by).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_ohlcv(price: float | Decimal, **overrides) -> dict:
    return {**dict.fromkeys(schemas.PRICE_COLUMNS, price), "volume": 100, **overrides}


def make_raw_bar(
    symbol: str | None, session_date: date | None, price: float = 10.0, **overrides
) -> dict:
    return {"date": session_date, "symbol": symbol, **make_ohlcv(price, **overrides)}


def make_stored_bar(
    symbol: str, session_date: date, price: float | str | Decimal, **overrides
) -> dict:
    return make_raw_bar(symbol, session_date, *to_decimals(price), **overrides)


def make_price_series(
    spark: SparkSession, **closes: Sequence[float | str | Decimal]
) -> DataFrame:
    """Build staged bars on consecutive days from each symbol's closing prices."""
    bars = (
        make_stored_bar(symbol, day(number), close)
        for symbol in closes
        for number, close in enumerate(closes[symbol], 1)
    )
    return make_df(spark, schemas.BARS, bars)


def make_quote(
    quote_id: int,
    run_date: date,
    ticker: str,
    session_date: date | None,
    price: float = 10.0,
    **overrides,
) -> dict:
    exchange_tz = ZoneInfo(EXCHANGE_ZONE)
    return {
        "quote_id": quote_id,
        "run_date": run_date,
        "fetched_at": datetime.combine(run_date, time(16), exchange_tz),
        "ticker": ticker,
        "date": session_date and datetime.combine(session_date, time(), exchange_tz),
        **make_ohlcv(price, **overrides),
    }


def make_download_line(
    download_id: int, session_date: date | None, **bars: dict
) -> dict:
    """Build one bulk download record from each symbol's `make_ohlcv` values."""
    entries = [{"ticker": f"{symbol}.NS", **ohlcv} for symbol, ohlcv in bars.items()]
    return {
        "download_id": download_id,
        "date": session_date and datetime.combine(session_date, time()),
        "bars": entries,
    }


def make_returns_df(spark: SparkSession, matrix: pd.DataFrame) -> DataFrame:
    """Unpivot a symbol-by-date matrix into a daily returns DataFrame, skipping NaN entries."""
    rows = (
        (*key, Decimal(f"{value:.4f}"))
        for key, value in matrix.stack().dropna().items()
    )
    schema = schemas.build_schema(
        symbol=schemas.STRING, date=schemas.DATE, daily_return_pct=schemas.RETURN
    )
    return create_literal_df(spark, rows, schema)
