"""Summary tables that let small loads and updates avoid full scans of the large tables.

Table folders are immutable, so each is aggregated only once, when first seen. Folders missed by an interrupted job are
picked up on the next refresh.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.dates import month_start
from candlemill.operators.staging import filter_valid_bars
from candlemill.storage.table import Table
from candlemill.storage.warehouse import (
    BAR_RETURNS,
    RETURN_MONTHS,
    STOCK_MONTHS,
    STORED_DAYS,
    Warehouse,
)


def refresh_stock_months(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the store's valid bar counts and `last_loaded_at` by `folder`, `symbol` and `month`."""

    def aggregate(df: DataFrame) -> DataFrame:
        return _aggregate_by_month(
            filter_valid_bars(df), "max(loaded_at) AS last_loaded_at"
        )

    return _refresh_summary(warehouse.store(), warehouse.table(STOCK_MONTHS), aggregate)


def refresh_return_months(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the bar counts of the sector board's returns state table by `folder`, `symbol` and `month`."""
    return _refresh_summary(
        warehouse.table(BAR_RETURNS),
        warehouse.table(RETURN_MONTHS),
        _aggregate_by_month,
    )


def refresh_stored_days(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the store's bar counts and `close_sum` by `folder`, `origin`, `inserted_on` and `date`."""

    def aggregate(df: DataFrame) -> DataFrame:
        totals = F.expr("count(*) AS bars"), F.sum("close").cast(
            schemas.PRICE_SUM
        ).alias("close_sum")
        return df.groupBy("folder", "origin", "inserted_on", "date").agg(*totals)

    return _refresh_summary(warehouse.store(), warehouse.table(STORED_DAYS), aggregate)


def _aggregate_by_month(bars: DataFrame, *also: str) -> DataFrame:
    grouped = bars.groupBy("folder", "symbol", month_start().alias("month"))
    return grouped.agg(F.expr("count(*) AS bars"), *map(F.expr, also))


def _refresh_summary(
    table: Table, summary: Table, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sync `summary` with the folders of `table`, scanning only new folders, and return its rows."""
    processed_folders = set(summary.properties.get("counted", ()))
    new_folders = table.folders.keys() - processed_folders
    removed_folders = processed_folders - table.folders.keys()
    if new_folders or removed_folders:
        totals = aggregate(table.scan_by_folder(new_folders))
        if removed_folders:
            totals = totals.unionByName(
                summary.read().filter(~F.col("folder").isin(removed_folders))
            )
        summary.publish(
            summary.write(totals),
            summary.folders if removed_folders else (),
            counted=sorted(table.folders),
        )
    return summary.read()
