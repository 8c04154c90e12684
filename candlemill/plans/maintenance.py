"""Warehouse maintenance: validate tables, compact files and find unreferenced storage locations."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.audits import compute_monthly_totals
from candlemill.operators.layer_checks import run_layer_checks
from candlemill.storage.bronze import sort_for_storage
from candlemill.storage.catalog import METRICS_VIEW, STAGING_VIEW
from candlemill.storage.scratch import materialize
from candlemill.storage.warehouse import (
    BRONZE,
    DOWNLOAD_LOG,
    FILE_LOG,
    INDICATOR_MART,
    SECTOR_MART,
    TABLE_NAMES,
    Warehouse,
)

# The column summed as a control total for each catalog relation.
_MEASURE_COLUMNS = {
    BRONZE: "volume",
    STAGING_VIEW: "close",
    METRICS_VIEW: "stddev_20",
    INDICATOR_MART: "rsi_14",
    SECTOR_MART: "sector_avg_return",
}


class CompactionError(RuntimeError):
    """The compacted data doesn't match the original. The original files remain in use."""


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Validate keys and ranges in the store and both marts, and check the marts hold exactly the store's valid bars."""
    return run_layer_checks(*map(warehouse.read, (BRONZE, INDICATOR_MART, SECTOR_MART)))


def collect_catalog_stats(spark: SparkSession, database: str) -> DataFrame:
    """Return the type, row count, latest date and control total of each catalog relation, read in a new session."""
    session = spark.newSession()

    def get_relation_stats(relation: str) -> DataFrame:
        full_name = f"`{database}`.{relation}"
        return session.table(full_name).selectExpr(
            f"'{relation}' AS relation",
            (
                "'view' AS kind"
                if session.catalog.getTable(full_name).tableType == "VIEW"
                else "'table' AS kind"
            ),
            "count(*) AS row_count",
            "max(date) AS last_date",
            f"sum(CAST({_MEASURE_COLUMNS[relation]} AS decimal(38,4))) AS measure_sum",
        )

    return reduce(
        lambda acc, df: acc.union(df), map(get_relation_stats, _MEASURE_COLUMNS)
    )


def compact_store(
    warehouse: Warehouse, months: Collection[date] | None = None
) -> DataFrame:
    """Compact the small files from daily loads into a few large files per month, sorted by symbol and date.

    The new files replace the old ones only if each month's counts, sums and fingerprint match. Returns those totals.
    """
    store = warehouse.store()
    folders = store.folders_holding(months)
    original = store.scan(folders)
    staged = store.write(sort_for_storage(store.arrange(original)))

    totals = materialize(compute_monthly_totals(staged.rows), "monthly-totals")
    if sorted(totals.collect()) != sorted(compute_monthly_totals(original).collect()):
        raise CompactionError(
            f"the rewritten files of {store.path} differ from the old ones"
        )
    store.publish(staged, replacing=folders)
    return totals


def compact_table(warehouse: Warehouse, name: str) -> None:
    """Compact any other table that grows by appends, such as a log or streaming state table, in a single write."""
    table = warehouse.table(name)
    table.publish(table.write(table.arrange(table.read())), replacing=table.folders)


def unused_locations(warehouse: Warehouse) -> list[str]:
    """Return the locations no table references, after completing log and catalog updates left by interrupted jobs."""
    for log_table_name in (DOWNLOAD_LOG, FILE_LOG):
        warehouse.store().complete_log(warehouse.table(log_table_name))
    warehouse.update_catalog()
    return [
        location
        for name in TABLE_NAMES
        for location in warehouse.table(name).unused_locations()
    ]
