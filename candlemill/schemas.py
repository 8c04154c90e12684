"""Explicit schemas for the input and warehouse tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BAR_KEY = ["date", "symbol"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
NUMERIC_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *NUMERIC_COLUMNS]

DATE = DateType()
STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()

PRICE = DecimalType(12, 4)
MEAN_PRICE = DecimalType(11, 2)
RETURN = DecimalType(18, 4)
DISTANCE = DecimalType(18, 2)
RSI = DecimalType(5, 2)
PRICE_SUM = DecimalType(38, 4)
VOLUME_SUM = DecimalType(38, 0)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by one nullable column per keyword argument, in order."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


_RAW_NUMERIC_TYPES = dict.fromkeys(NUMERIC_COLUMNS, DOUBLE)
_STORED_PRICE_TYPES = dict.fromkeys(PRICE_COLUMNS, PRICE)

# Inputs

DAILY_QUOTES = build_schema(
    quote_id=LONG,
    run_date=DATE,
    fetched_at=TIMESTAMP,
    ticker=STRING,
    date=TIMESTAMP,
    **_RAW_NUMERIC_TYPES,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
)
HISTORY_QUOTES = build_schema(
    download_id=LONG,
    date=TIMESTAMP_NTZ,
    bars=ArrayType(build_schema(ticker=STRING, **_RAW_NUMERIC_TYPES)),
)
# The `path` column is optional in a table of landed files.
QUOTE_FILES = build_schema(
    file_id=LONG,
    ticker=STRING,
    file_format=STRING,
    landed_at=TIMESTAMP,
    body=STRING,
    path=STRING,
)
TICKER_UNIVERSE = build_schema(ticker=STRING, list_name=STRING)
SECTOR_MAP = build_schema(symbol=STRING, sector=STRING)

# The store and the model layers

RAW_BARS = build_schema(date=DATE, symbol=STRING, **_RAW_NUMERIC_TYPES)
BARS = build_schema(date=DATE, symbol=STRING, **_STORED_PRICE_TYPES, volume=LONG)
BRONZE = build_schema(StructField("id", LONG), *BARS, loaded_at=TIMESTAMP_NTZ)

# The store adds lineage columns: the load type, the ID of the source quote, file or download, and the run date if a
# scheduled run inserted the bar. All three are null for bars imported from an existing table.
STORE = build_schema(*BRONZE, origin=STRING, origin_id=LONG, inserted_on=DATE)

DAILY_METRICS = build_schema(
    *BARS,
    daily_return_pct=RETURN,
    ma_20=MEAN_PRICE,
    ma_50=MEAN_PRICE,
    vol_ma_20=LONG,
    stddev_20=PRICE,
)
INDICATOR_MART = build_schema(
    *BARS,
    daily_return_pct=RETURN,
    ma_20=MEAN_PRICE,
    ma_50=MEAN_PRICE,
    vol_ma_20=LONG,
    bb_upper=MEAN_PRICE,
    bb_lower=MEAN_PRICE,
    rsi_14=RSI,
    rsi_signal=STRING,
    trend_signal=STRING,
    pct_from_ma50=DISTANCE,
)
SECTOR_MART = build_schema(
    date=DATE,
    symbol=STRING,
    sector=STRING,
    close=PRICE,
    daily_return_pct=RETURN,
    rsi_14=RSI,
    rsi_signal=STRING,
    trend_signal=STRING,
    ma_20=MEAN_PRICE,
    ma_50=MEAN_PRICE,
    bb_upper=MEAN_PRICE,
    bb_lower=MEAN_PRICE,
    sector_avg_return=RETURN,
    daily_return_rank=LONG,
)

# Logs

RUN_LOG = build_schema(
    run_date=DATE,
    status=STRING,
    offered_rows=LONG,
    offered_symbols=LONG,
    inserted_rows=LONG,
    total_rows=LONG,
    today_rows=LONG,
    is_stale=BOOLEAN,
)
FILE_RUN_LOG = build_schema(
    run_date=DATE,
    status=STRING,
    file_count=LONG,
    skipped_files=LONG,
    offered_rows=LONG,
    offered_symbols=LONG,
    inserted_rows=LONG,
    inserted_close=PRICE_SUM,
    total_rows=LONG,
    is_stale=BOOLEAN,
)
_DOWNLOAD_CHECKS = build_schema(
    download_id=LONG,
    row_count=LONG,
    not_empty=LONG,
    positive_prices=LONG,
    high_low=LONG,
    critical_nulls=LONG,
    null_dates=LONG,
    null_symbols=LONG,
    long_symbols=LONG,
    overflows=LONG,
    repeated_keys=LONG,
)
DOWNLOAD_LOG = build_schema(
    *_DOWNLOAD_CHECKS,
    stored_keys=LONG,
    contested_keys=LONG,
    appended_rows=LONG,
    checked_at=TIMESTAMP_NTZ,
)
REPAIR_LOG = build_schema(*_DOWNLOAD_CHECKS, is_sound=BOOLEAN)
FILE_LOG = build_schema(
    file_id=LONG,
    symbol=STRING,
    status=STRING,
    record_count=LONG,
    inserted_rows=LONG,
    inserted_volume=VOLUME_SUM,
    fault=STRING,
    path=STRING,
    checked_at=TIMESTAMP_NTZ,
)
SKIPPED_FILES = build_schema(
    file_id=LONG,
    ticker=STRING,
    file_format=STRING,
    landed_at=TIMESTAMP,
    reason=STRING,
    path=STRING,
)
QUARANTINE = build_schema(
    quote_id=LONG,
    run_date=DATE,
    ticker=STRING,
    date=DATE,
    **_RAW_NUMERIC_TYPES,
    reason=STRING,
)

# Per-folder statistics for large tables

RETURN_MONTHS = build_schema(folder=STRING, symbol=STRING, month=DATE, bars=LONG)
STOCK_MONTHS = build_schema(*RETURN_MONTHS, last_loaded_at=TIMESTAMP_NTZ)
STORED_DAYS = build_schema(
    folder=STRING,
    origin=STRING,
    inserted_on=DATE,
    date=DATE,
    bars=LONG,
    close_sum=PRICE_SUM,
)

# Tables maintained by streaming queries

QUOTED_BARS = build_schema(StructField("quote_id", LONG), *BARS)
QUOTED_CLOSES = build_schema(date=DATE, symbol=STRING, quote_id=LONG, close=PRICE)
LATEST_QUOTES = build_schema(
    symbol=STRING,
    date=DATE,
    quote_id=LONG,
    close=PRICE,
    volume=LONG,
    prev_close=PRICE,
    change_pct=RETURN,
    prev_date=DATE,
    prev_quote_id=LONG,
)
CHECKED_QUOTES = build_schema(
    quote_id=LONG,
    fetched_on=DATE,
    window_start=TIMESTAMP,
    bad_prices=BOOLEAN,
    high_below_low=BOOLEAN,
    critical_nulls=BOOLEAN,
)
FEED_QUALITY = build_schema(
    window_start=TIMESTAMP,
    quote_count=LONG,
    bad_prices=LONG,
    high_below_low=LONG,
    critical_nulls=LONG,
    passed=BOOLEAN,
)
WEEKLY_BARS = build_schema(
    symbol=STRING,
    week_start=DATE,
    **_STORED_PRICE_TYPES,
    volume=VOLUME_SUM,
    day_count=LONG,
)
RSI_ALERTS = build_schema(
    *QUOTED_CLOSES, rsi_14=RSI, rsi_signal=STRING, previous_signal=STRING
)
BAR_RETURNS = build_schema(
    date=DATE, symbol=STRING, close=PRICE, daily_return_pct=RETURN
)
SECTOR_BOARD = build_schema(
    date=DATE,
    sector=STRING,
    return_count=LONG,
    avg_return=RETURN,
    best_symbol=STRING,
    best_return=RETURN,
)
