"""Streaming feed monitors: hourly data quality metrics and RSI overbought/oversold alerts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions import feed
from candlemill.functions.dates import (
    to_local_date,
    distinct_dates,
    truncate_to_utc_hour,
)
from candlemill.functions.rolling import (
    bar_number,
    stock_window_desc,
    lag_bars,
    cumulative_frame,
)
from candlemill.operators.indicators import NEUTRAL, RSI_BARS, rsi
from candlemill.operators.keys import first_bar_per_key
from candlemill.operators.metrics import daily_return, get_latest_bars
from candlemill.operators.normalize import normalize_quotes, get_valid_quotes
from candlemill.operators.quality import passes_rules
from candlemill.storage.table import Table
from candlemill.storage.warehouse import (
    ACCEPTED_CLOSES,
    CHECKED_QUOTES,
    FEED_QUALITY,
    RSI_ALERTS,
    Warehouse,
)
from candlemill.streaming.runner import run_stream

log = logging.getLogger(__name__)

_FEED_RULES = ("bad_prices", "high_below_low", "critical_nulls")

# The number of closes needed for a full RSI window.
_RSI_CLOSES = RSI_BARS + 1

# Sentinel id for quotes accepted in earlier batches, so they sort before all incoming quotes.
_PREVIOUSLY_ACCEPTED_ID = -(2**63)


def check_quotes(quotes: DataFrame) -> DataFrame:
    """Return each quote's id, its UTC fetch date and hour, and a violation flag for each data quality rule."""
    violations = (
        feed.has_nonpositive_price(),
        feed.has_high_below_low(),
        feed.has_critical_null(),
    )
    return normalize_quotes(quotes).select(
        "quote_id",
        to_local_date("fetched_at", "UTC").alias("fetched_on"),
        truncate_to_utc_hour("fetched_at").alias("window_start"),
        *(condition.alias(rule) for rule, condition in zip(_FEED_RULES, violations)),
    )


def update_feed_quality(checked: DataFrame, warehouse: Warehouse) -> None:
    """Append checked quotes that aren't stored yet and recompute the hourly counts for the batch's fetch dates."""
    state_table = warehouse.table(CHECKED_QUOTES)
    state_table.append_missing(checked.distinct())
    days = distinct_dates(checked, "fetched_on")
    counts = (F.count_if(rule).alias(rule) for rule in _FEED_RULES)
    hourly_stats = (
        state_table.read_days(days)
        .groupBy("window_start")
        .agg(F.expr("count(*) AS quote_count"), *counts)
    )
    warehouse.table(FEED_QUALITY).merge(
        hourly_stats.withColumn("passed", passes_rules(*_FEED_RULES))
    )


def stream_quality_monitor(
    quotes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the `feed_quality` table: counts of distinct quotes and of each rule's violations per fetch hour."""
    checked = check_quotes(quotes)
    return run_stream(
        checked,
        lambda df: update_feed_quality(df, warehouse),
        warehouse,
        FEED_QUALITY,
        every,
    )


def update_rsi_alerts(quotes: DataFrame, warehouse: Warehouse) -> None:
    """Append an alert for each valid quote that changes its stock's RSI signal to overbought or oversold.

    Alerts can't be retracted, so a quote is accepted only if it is dated after all earlier quotes for its stock. Alerts
    are published before the closes: a retry after a failure in between finds the same alerts and skips them.
    """
    state_table = warehouse.table(ACCEPTED_CLOSES)
    history = get_latest_bars(state_table.read(), _RSI_CLOSES).withColumn(
        "quote_id", F.lit(_PREVIOUSLY_ACCEPTED_ID)
    )
    incoming = quotes.withColumn("close", feed.to_stored_price("close")).selectExpr(
        *history.columns
    )
    deduplicated = first_bar_per_key(incoming.unionByName(history), ["quote_id"])
    running_min_id = F.min("quote_id").over(cumulative_frame(stock_window_desc()))
    accepted = state_table.write(
        deduplicated.withColumn("first_since", running_min_id).filter(
            "quote_id = first_since"
        )
    )

    signals = rsi(daily_return(accepted.rows)).withColumns(
        {"bar_no": bar_number(), "previous_signal": lag_bars("rsi_signal")}
    )
    alerts = signals.filter(F.col("quote_id") != _PREVIOUSLY_ACCEPTED_ID).filter(
        f"bar_no >= {_RSI_CLOSES} AND rsi_signal NOT IN ('{NEUTRAL}', previous_signal)"
    )
    warehouse.table(RSI_ALERTS).append_missing(alerts)
    state_table.publish(
        accepted,
        replacing=state_table.folders,
        last_quote_id=_check_order(quotes, state_table),
    )


def _check_order(quotes: DataFrame, state_table: Table) -> int:
    """Warn about quotes that arrive out of id order, and return the highest quote id seen so far."""
    last_id = state_table.properties.get("last_quote_id", _PREVIOUSLY_ACCEPTED_ID)
    id_col = F.col("quote_id")
    [(n_late, max_id)] = quotes.agg(
        F.count_if(id_col < last_id), F.greatest(F.max(id_col), F.lit(last_id))
    ).collect()
    if n_late:
        log.warning(
            "%d quotes arrived after quote %d; unless they are replays, alerts may be missing",
            n_late,
            last_id,
        )
    return max_id


def stream_rsi_alerts(
    quotes: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the append-only `rsi_alerts` table. Quotes should arrive in id order; a warning is logged otherwise."""

    def process_batch(batch_df: DataFrame) -> None:
        update_rsi_alerts(get_valid_quotes(batch_df, universe), warehouse)

    return run_stream(quotes, process_batch, warehouse, RSI_ALERTS, every)
