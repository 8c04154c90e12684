"""Audits of stored data: invalid rows, price anomalies, and mismatches with the vendor and manually curated lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import feed
from candlemill.functions.dates import month_start
from candlemill.functions.exact import (
    from_unscaled,
    percent_change,
    to_ticks,
    total_volume,
)
from candlemill.functions.rolling import lead_bars, lag_bars
from candlemill.operators.episodes import find_episodes
from candlemill.operators.keys import last_bar_per_key
from candlemill.operators.quality import count_rows_per_symbol
from candlemill.schemas import BAR_KEY, PRICE

JUMP_PERCENT = 20
MIN_STALE_BARS = 5


def audit_staging(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that staging drops, that would fail the quality gate, or that pass both but are invalid."""
    flags = {
        "dropped_by_staging": ~F.coalesce(feed.is_valid_bar(), F.lit(False)),
        "fails_gate": feed.fails_quality_gate(),
        "outside_range": F.expr(
            "coalesce(greatest(open, close) > high OR least(open, close) < low, false)"
        ),
        "bad_volume": F.expr("coalesce(volume < 0, true)"),
        "missing_open": F.isnull("open"),
    }
    return (
        bronze.withColumns(flags)
        .filter(" OR ".join(flags))
        .selectExpr(*BAR_KEY, "id", *flags)
    )


def detect_price_jumps(bars: DataFrame, threshold_pct: int = JUMP_PERCENT) -> DataFrame:
    """Find closes more than `threshold_pct` percent from the previous close, and classify them by the adjacent bars.

    A 'spike' is reversed by the next bar, which is then a 'rebound'; both suggest a data error. A 'level_shift'
    persists, as after an unadjusted split. A jump on the latest bar is 'unconfirmed'.
    """

    def is_within_threshold(price: str, base: str) -> str:
        return f"100 * abs({price} - {base}) <= {threshold_pct} * {base}"

    adjacent_ticks = {
        "prev": lag_bars("ticks"),
        "before_prev": lag_bars("ticks", 2),
        "next": lead_bars("ticks"),
    }
    jumps = (
        bars.withColumn("ticks", to_ticks("close"))
        .withColumns(adjacent_ticks)
        .filter(f"NOT {is_within_threshold('ticks', 'prev')}")
    )
    kind_sql = f"""
        CASE
            WHEN {is_within_threshold("ticks", "before_prev")} THEN 'rebound'
            WHEN {is_within_threshold("next", "prev")} THEN 'spike'
            WHEN next IS NULL THEN 'unconfirmed'
            ELSE 'level_shift'
        END"""
    return jumps.select(
        *BAR_KEY,
        from_unscaled("prev", PRICE).alias("prev_close"),
        from_unscaled("ticks", PRICE).alias("close"),
        percent_change("prev", "ticks").alias("daily_return_pct"),
        F.expr(kind_sql).alias("kind"),
    )


def detect_stale_prices(bars: DataFrame, min_bars: int = MIN_STALE_BARS) -> DataFrame:
    """Find runs of at least `min_bars` consecutive bars with the same close. Long runs make the RSI read overbought."""
    episodes = find_episodes(bars.withColumn("level", F.col("close")), price="level")
    return episodes.filter(F.col("bar_count") >= min_bars).selectExpr(
        "symbol",
        "date AS start_date",
        "end_date",
        "close",
        "bar_count",
        "next_signal IS NULL AS is_open",
    )


def detect_universe_drift(
    ticker_lists: DataFrame, sector_map: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Find stocks that are missing from either ticker list or from bronze, or don't map to exactly one sector."""
    combined = (
        ticker_lists.select(feed.ticker_to_symbol().alias("symbol"), "list_name")
        .unionByName(
            sector_map.select("symbol", "sector").distinct(), allowMissingColumns=True
        )
        .unionByName(count_rows_per_symbol(bronze), allowMissingColumns=True)
    )
    stocks = combined.groupBy("symbol").agg(
        F.expr("bool_or(list_name <=> 'backfill') AS in_backfill"),
        F.expr("bool_or(list_name <=> 'daily') AS in_daily"),
        F.expr("count(sector) AS sector_count"),
        F.expr("coalesce(sum(row_count), 0) AS stored_rows"),
    )
    return stocks.filter(
        "NOT (in_backfill AND in_daily AND sector_count = 1 AND stored_rows > 0)"
    )


def reconcile_closes(downloaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys where newly downloaded raw bars don't match the stored bars for the same days and stocks.

    Downloaded bars are deduplicated by keeping the latest download, with ties broken by the highest close.
    """
    valid = downloaded.select("download_id", *BAR_KEY, "close").filter(
        F.isnotnull("date") & feed.is_price_in_range("close")
    )
    latest = last_bar_per_key(valid, ["download_id", "close"]).select(
        *BAR_KEY, feed.to_stored_price("close").alias("fresh_close")
    )
    comparable = stored.join(valid.select("symbol").distinct(), "symbol", "left_semi")
    joined = latest.join(
        comparable.selectExpr(*BAR_KEY, "close AS stored_close", "true AS is_stored"),
        BAR_KEY,
        "full",
    )
    status_sql = """
        CASE
            WHEN is_stored IS NULL THEN 'not_stored'
            WHEN fresh_close IS NULL THEN 'not_downloaded'
            ELSE 'different'
        END AS status"""
    mismatches = joined.filter("(stored_close = fresh_close) IS NOT TRUE")
    return mismatches.selectExpr(*BAR_KEY, status_sql, "stored_close", "fresh_close")


def compute_monthly_totals(bronze: DataFrame) -> DataFrame:
    """Compute monthly control totals for bronze: counts, exact sums and a `fingerprint` checksum over all columns."""
    return bronze.groupBy(month_start().alias("month_start")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT symbol) AS symbol_count"),
        F.expr("min(id) AS min_id"),
        F.expr("max(id) AS max_id"),
        F.expr("CAST(sum(CAST(close AS decimal(18,4))) AS decimal(38,4)) AS close_sum"),
        total_volume().alias("volume_sum"),
        F.expr(f"bit_xor(xxhash64({', '.join(bronze.columns)})) AS fingerprint"),
    )
