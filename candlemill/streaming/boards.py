"""Live tables that are restated when corrections or late bars arrive. Results don't depend on arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.dates import distinct_dates, month_start, week_start
from candlemill.functions.exact import price_percent_change
from candlemill.functions.rolling import stock_window_desc
from candlemill.operators.calendar import period_bar
from candlemill.operators.changes import find_recompute_scope, mark_affected_bars
from candlemill.operators.keys import (
    last_bar_per_key,
    merge_latest_quote_ids,
    filter_new_bars,
)
from candlemill.operators.metrics import daily_return, get_latest_bars
from candlemill.operators.normalize import get_latest_valid_quotes
from candlemill.operators.sectors import attach_sector, sector_board
from candlemill.operators.staging import stage_prices
from candlemill.plans.summaries import refresh_return_months
from candlemill.schemas import BAR_KEY
from candlemill.storage import warehouse as tables
from candlemill.storage.scratch import materialize
from candlemill.storage.warehouse import Warehouse
from candlemill.streaming.runner import run_stream


def stream_latest_quotes(
    quotes: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `latest_quotes` table: each stock's latest bar and its change from the previous close."""

    def process_batch(batch_df: DataFrame) -> None:
        update_latest_quotes(get_latest_valid_quotes(batch_df, universe), warehouse)

    return run_stream(quotes, process_batch, warehouse, tables.LATEST_QUOTES, every)


def update_latest_quotes(quotes: DataFrame, warehouse: Warehouse) -> None:
    """Merge a batch of quotes from `get_latest_valid_quotes` into the `latest_quotes` table.

    A date that drops out of a stock's latest two can never re-enter them, so the table itself is the only state needed.
    """
    table = warehouse.table(tables.LATEST_QUOTES)
    unpivot_expr = "stack(2, date, quote_id, close, volume, prev_date, prev_quote_id, prev_close, NULL)"
    existing = table.read().selectExpr(
        "symbol", f"{unpivot_expr} AS (date, quote_id, close, volume)"
    )
    latest_two = get_latest_bars(
        merge_latest_quote_ids(existing.filter("date IS NOT NULL"), quotes), 2
    )
    window = stock_window_desc()
    prev_columns = {
        f"prev_{name}": F.lead(name).over(window)
        for name in ("date", "quote_id", "close")
    }
    latest = latest_two.withColumns(
        {**prev_columns, "age": F.row_number().over(window)}
    ).filter("age = 1")
    table.overwrite(
        latest.withColumn("change_pct", price_percent_change("prev_close", "close"))
    )


def stream_weekly_bars(
    quotes: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `weekly_bars` table, with corrections superseding the original quotes."""

    def process_batch(batch_df: DataFrame) -> None:
        update_weekly_bars(get_latest_valid_quotes(batch_df, universe), warehouse)

    return run_stream(quotes, process_batch, warehouse, tables.WEEKLY_BARS, every)


def update_weekly_bars(quotes: DataFrame, warehouse: Warehouse) -> None:
    """Recompute the weekly bars affected by a batch of quotes from `get_latest_valid_quotes`.

    A correction can lower a week's high, so daily quotes must be stored as well as the weekly aggregate. They are
    append-only and deduplicated on read, keeping the latest quote per stock and date.
    """
    prior_snapshot = warehouse.table(tables.QUOTED_DAYS)
    incoming = warehouse.table(tables.QUOTED_DAYS).append(quotes).rows
    affected_keys = incoming.select(
        "symbol", week_start().alias("week_start")
    ).distinct()
    days = [
        monday + timedelta(days=n)
        for monday in distinct_dates(incoming, week_start())
        for n in range(7)
    ]
    existing = prior_snapshot.read_days(days).withColumn("week_start", week_start())
    existing = last_bar_per_key(
        existing.join(affected_keys, affected_keys.columns, "left_semi"), ["quote_id"]
    )
    weekly_bars = (
        merge_latest_quote_ids(existing, incoming)
        .groupBy("symbol", week_start().alias("week_start"))
        .agg(*period_bar(), F.expr("count(*) AS day_count"))
    )
    warehouse.table(tables.WEEKLY_BARS).merge(weekly_bars, updates=affected_keys)


def stream_sector_board(
    bronze: DataFrame,
    sector_map: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `sector_board` table from a stream of bronze bars: daily mean return and top stock per sector."""

    def process_batch(batch_df: DataFrame) -> None:
        update_sector_board(batch_df, sector_map, warehouse)

    closes = stage_prices(bronze).select(*BAR_KEY, "close")
    return run_stream(closes, process_batch, warehouse, tables.SECTOR_BOARD, every)


def update_sector_board(
    bars: DataFrame, sector_map: DataFrame, warehouse: Warehouse
) -> None:
    """Compute returns for each new valid bar and the bar after it, then refresh `sector_board` for those dates."""
    returns = warehouse.table(tables.BAR_RETURNS)
    # Deduplicate replayed rows after repartitioning by symbol, so the windows below can reuse that shuffle.
    incoming = (
        bars.selectExpr(*BAR_KEY, "close", "true AS is_new")
        .repartition("symbol")
        .distinct()
    )
    input_bars = incoming
    if returns.folders:
        new_stats = bars.select(
            "symbol",
            month_start().alias("month"),
            F.expr("1L AS bars"),
            F.expr("true AS has_new"),
        )
        month_stats = refresh_return_months(warehouse).unionByName(
            new_stats, allowMissingColumns=True
        )
        existing = filter_new_bars(
            find_recompute_scope(month_stats, reach=1).needed.read(returns), bars
        )
        input_bars = incoming.unionByName(
            existing.selectExpr(*BAR_KEY, "close", "false AS is_new")
        )
    updates = materialize(
        daily_return(mark_affected_bars(input_bars, reach=1)).filter("is_reached"),
        "restated-returns",
    )
    returns.merge(updates)

    affected = returns.read_days(distinct_dates(updates))
    warehouse.table(tables.SECTOR_BOARD).merge(
        sector_board(attach_sector(affected, sector_map))
    )
