"""Normalize vendor data into long-format bars.

A *raw bar* has `date`, `symbol` and five doubles with NaN replaced by null. `coerce_bars` casts it to the storage types.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions import feed
from candlemill.functions.dates import EXCHANGE_ZONE, to_local_date, in_lookback
from candlemill.operators.joins import join_lookup
from candlemill.operators.keys import last_bar_per_key
from candlemill.schemas import BAR_COLUMNS, NUMERIC_COLUMNS, PRICE_COLUMNS, QUARANTINE

BACKFILL_DAYS = 365
DAILY_LOOKBACK_DAYS = 2


def restrict_to_universe(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep the rows whose `ticker` has an exact match in `universe`."""
    return join_lookup(quotes, universe.select("ticker"), ["ticker"], "left_semi")


def flag_listed(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Add `is_listed`. Duplicate tickers in `universe` don't cause join fan-out."""
    tickers = universe.select("ticker").distinct().withColumn("is_listed", F.lit(True))
    return join_lookup(quotes, tickers, ["ticker"], "left").withColumn(
        "is_listed", F.isnotnull("is_listed")
    )


def filter_lookback(
    bars: DataFrame,
    as_of: Column | date,
    lookback_days: int,
    keep_undated: bool = False,
) -> DataFrame:
    """Keep rows from the `lookback_days` days before `as_of`, optionally retaining null dates for validation."""
    is_recent = in_lookback(as_of, lookback_days)
    return bars.filter(is_recent | F.isnull("date") if keep_undated else is_recent)


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Drop bars with null or NaN in any numeric column. In bulk downloads these mark days a stock didn't trade."""
    return bars.dropna(subset=NUMERIC_COLUMNS)


def unpivot_quotes(downloads: DataFrame) -> DataFrame:
    """Explode each download record's `bars` array into one row per entry, with the record's calendar date."""
    return downloads.selectExpr(
        "download_id", "CAST(date AS date) AS date", "bars"
    ).selectExpr("download_id", "date", "inline(bars)")


def nest_ticker_columns(
    wide_df: DataFrame, download_id: int, date_column: str = "Date"
) -> DataFrame:
    """Convert a DataFrame with one (Open, High, Low, Close, Volume) struct column per ticker to the download schema."""

    def build_bar_struct(ticker: str) -> Column:
        bar = F.col(f"`{ticker}`")
        numeric_cols = (
            bar[name.capitalize()].cast("double").alias(name)
            for name in NUMERIC_COLUMNS
        )
        return F.struct(F.lit(ticker).alias("ticker"), *numeric_cols)

    return wide_df.select(
        F.lit(download_id).cast("long").alias("download_id"),
        F.col(date_column).cast("timestamp_ntz").alias("date"),
        F.array(
            *(build_bar_struct(name) for name in wide_df.columns if name != date_column)
        ).alias("bars"),
    )


def extract_download_bars(
    downloads: DataFrame,
    universe: DataFrame,
    as_of: date,
    lookback_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Extract complete raw bars for listed tickers from bulk downloads, keeping those in the lookback or undated."""
    recent = filter_lookback(
        unpivot_quotes(downloads), as_of, lookback_days, keep_undated=True
    )
    listed = restrict_to_universe(drop_incomplete(recent), universe)
    return listed.withColumn("symbol", feed.ticker_to_symbol()).selectExpr(
        "download_id", *BAR_COLUMNS
    )


def normalize_quotes(quotes: DataFrame, timezone: str = EXCHANGE_ZONE) -> DataFrame:
    """Convert per-ticker quotes to raw bars dated in the exchange's time zone, preserving other columns."""
    numeric_cols = {name: feed.nan_to_null(name) for name in NUMERIC_COLUMNS}
    return quotes.withColumns(
        {
            "date": to_local_date("date", timezone),
            "symbol": feed.ticker_to_symbol(),
            **numeric_cols,
        }
    )


def coerce_bars(bars: DataFrame) -> DataFrame:
    """Cast raw bars to storage types. Out-of-range values become null, so check `storage_rejection_reason` first."""
    return bars.withColumns(
        {
            **{name: feed.to_stored_price(name) for name in PRICE_COLUMNS},
            "volume": feed.to_stored_volume(),
        }
    )


def get_listed_quotes(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Return quotes for listed tickers as raw bars, preserving duplicates."""
    projected = quotes.selectExpr(
        "quote_id", "run_date", "ticker", "date", *NUMERIC_COLUMNS
    )
    return normalize_quotes(restrict_to_universe(projected, universe))


def get_storable_quotes(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the listed quotes that satisfy the storage constraints, as raw bars."""
    return get_listed_quotes(quotes, universe).filter(feed.is_storable())


def get_quarantined_quotes(listed_quotes: DataFrame) -> DataFrame:
    """Return the distinct rows from `get_listed_quotes` that can't be stored, with the rejection `reason`."""
    checked = listed_quotes.withColumn("reason", feed.storage_rejection_reason())
    return checked.filter("reason IS NOT NULL").selectExpr(*QUARANTINE.names).distinct()


def get_valid_quotes(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the storable quotes that would pass staging validation, as raw bars."""
    return (
        get_listed_quotes(quotes, universe)
        .filter(feed.is_valid_after_rounding())
        .selectExpr("quote_id", *BAR_COLUMNS)
    )


def get_latest_valid_quotes(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the latest valid quote for each bar, cast to the storage types."""
    return coerce_bars(
        last_bar_per_key(get_valid_quotes(quotes, universe), ["quote_id"])
    )


def classify_quotes(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Return distinct quotes cast to the storage types, with a `status` of `ok` or the rejection reason."""
    distinct = flag_listed(
        quotes.selectExpr("quote_id", "ticker", "date", *NUMERIC_COLUMNS), universe
    ).distinct()
    status = F.when(
        F.col("is_listed"), F.coalesce(feed.storage_rejection_reason(), F.lit("ok"))
    ).otherwise("unlisted")
    classified = normalize_quotes(distinct).withColumn("status", status)
    return coerce_bars(classified).selectExpr("quote_id", *BAR_COLUMNS, "status")


def label_source(bars: DataFrame, source: str, id_column: str) -> DataFrame:
    """Tag raw bars with their feed name (`source`) and their id in that feed (`source_id`)."""
    return bars.withColumn("source", F.lit(source)).selectExpr(
        "source", f"{id_column} AS source_id", *BAR_COLUMNS
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches with the same columns by name, preserving duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)
