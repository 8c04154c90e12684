"""Reader for the vendor's wide-format frames: one row per trading day, with a `Date` and an OHLCV struct per ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.normalize import nest_ticker_columns
from candlemill.schemas import NUMERIC_COLUMNS

_OHLCV_DDL = ", ".join(f"{name.capitalize()} double" for name in NUMERIC_COLUMNS)
_FAILFAST_OPTIONS = "map('mode', 'FAILFAST')"


def read_wide_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet frame, or any number of JSON Lines frames under `<path>/download_id=<id>`, as bulk downloads.

    Each line has the form
    {"Date": "2025-01-02", "ACME.NS": {"Open": 1, "High": 2, "Low": 1, "Close": 2, "Volume": 9}, ...}, with null for a
    ticker that didn't trade. Tickers come from each line's column names, so frames with different tickers can all be
    read in one scan. A malformed line fails the read.
    """
    if path.rstrip("/").endswith(".parquet"):
        return nest_ticker_columns(spark.read.parquet(path), download_id=1)

    lines = spark.read.text(path, recursiveFileLookup=True).filter("trim(value) != ''")
    column_entries = F.expr(
        f"map_entries(from_json(value, 'map<string, string>', {_FAILFAST_OPTIONS}))"
    )
    is_date_sql = (
        "column.key = 'Date' AND NOT coalesce(startswith(column.value, '{'), false)"
    )
    parsed_entry_sql = f"struct(column.key AS ticker, from_json(column.value, '{_OHLCV_DDL}', {_FAILFAST_OPTIONS}) AS bar)"
    ohlcv_fields_sql = ", ".join(
        f"entry.bar.{name.capitalize()} AS {name}" for name in NUMERIC_COLUMNS
    )
    ticker_bars_sql = f"transform(filter(columns, column -> NOT ({is_date_sql})), column -> {parsed_entry_sql})"
    return lines.withColumn("columns", column_entries).selectExpr(
        "bigint(regexp_extract(_metadata.file_path, '/download_id=(-?[0-9]+)/[^/]*$')) AS download_id",
        f"CAST(get(filter(columns, column -> {is_date_sql}), 0).value AS timestamp_ntz) AS date",
        f"transform({ticker_bars_sql}, entry -> struct(entry.ticker AS ticker, {ohlcv_fields_sql})) AS bars",
    )
