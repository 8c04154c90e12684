"""Incrementally refresh the marts with new, late-arriving and corrected bars.

The result matches a full rebuild. Each mart commits its watermark atomically with its changes and depends only on the
store, so the marts can be refreshed, interrupted and retried independently.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.dates import distinct_dates, timestamp_ntz_literal
from candlemill.operators.changes import (
    UPDATED,
    detect_changed_rows,
    find_recompute_scope,
    mark_affected_bars,
)
from candlemill.operators.indicators import MART_LOOKBACK_BARS, with_indicators
from candlemill.operators.joins import materialize_if_shuffled
from candlemill.operators.metrics import daily_metrics
from candlemill.operators.sectors import with_sector_avg_and_rank
from candlemill.operators.staging import filter_valid_bars
from candlemill.plans.marts import LOADED_THROUGH
from candlemill.plans.summaries import refresh_stock_months
from candlemill.schemas import BAR_COLUMNS
from candlemill.session import create_empty_df
from candlemill.storage.bronze import BronzeStore
from candlemill.storage.scratch import dense_writer, materialize
from candlemill.storage.table import Table
from candlemill.storage.warehouse import INDICATOR_MART, SECTOR_MART, Warehouse

INDICATOR_CHANGES = schemas.build_schema(*schemas.INDICATOR_MART, change=schemas.STRING)
SECTOR_CHANGES = schemas.build_schema(
    *schemas.SECTOR_MART, old_rank=schemas.LONG, change=schemas.STRING
)


def update_indicator_mart(warehouse: Warehouse) -> DataFrame:
    """Merge pending changes into the indicator mart and return them, with the change type in `change`.

    New rows are appended, so only the monthly partitions containing updated rows are rewritten.
    """
    store = warehouse.store()
    mart = warehouse.table(INDICATOR_MART)
    if _get_watermark(mart) >= store.last_loaded_at:
        warehouse.update_catalog()
        return create_empty_df(warehouse.spark, INDICATOR_CHANGES)
    staged = mart.write(
        mart.arrange_if_few(_get_changed_indicators(warehouse, store, mart)),
        notes=["change"],
    )
    mart.merge_draft(
        staged,
        updates=staged.rows.filter(F.col("change") == UPDATED),
        **_build_watermark_properties(store),
    )
    return staged.rows


def update_sector_mart(warehouse: Warehouse, sector_map: DataFrame) -> DataFrame:
    """Recompute averages and ranks for dates with changed bars. Return the changes, with `old_rank` and `change`.

    `sector_map` must match the one used to build the mart. If it has changed, rebuild the mart.
    """
    store = warehouse.store()
    mart = warehouse.table(SECTOR_MART)
    if _get_watermark(mart) >= store.last_loaded_at:
        warehouse.update_catalog()
        return create_empty_df(warehouse.spark, SECTOR_CHANGES)
    changes = _get_changed_indicators(
        warehouse, store, mart, without=["sector", "sector_avg_return"]
    )
    changes = materialize(changes, "restated", dense_writer)
    affected_dates = distinct_dates(changes)
    keys = mart.pack_keys(changes)
    unchanged = materialize_if_shuffled(
        mart.drop_keys(mart.read_days(affected_dates).drop("sector"), keys), keys
    )
    combined = unchanged.unionByName(
        changes, allowMissingColumns=True
    ).withColumnsRenamed(
        {"daily_return_rank": "old_rank", "sector_avg_return": "old_mean"}
    )
    has_changed = F.expr(
        "daily_return_rank != old_rank OR NOT sector_avg_return <=> old_mean"
    )
    recomputed = with_sector_avg_and_rank(combined, sector_map).withColumn(
        "change", F.coalesce("change", F.when(has_changed, UPDATED))
    )
    staged = mart.write(mart.arrange_if_few(recomputed), notes=["old_rank", "change"])
    mart.merge_days(staged, affected_dates, **_build_watermark_properties(store))
    return staged.rows.filter("change IS NOT NULL")


def _get_watermark(mart: Table) -> datetime:
    if LOADED_THROUGH not in mart.properties:
        raise ValueError(
            f"{mart.path} has to be built in full before it can be updated"
        )
    return datetime.fromisoformat(mart.properties[LOADED_THROUGH])


def _build_watermark_properties(store: BronzeStore) -> dict[str, str]:
    return {LOADED_THROUGH: store.last_loaded_at.isoformat()}


def _recompute_indicators(bars: DataFrame) -> DataFrame:
    return with_indicators(
        daily_metrics(mark_affected_bars(bars, MART_LOOKBACK_BARS))
    ).filter("is_reached")


def _get_changed_indicators(
    warehouse: Warehouse, store: BronzeStore, mart: Table, without: Sequence[str] = ()
) -> DataFrame:
    """Return the rows changed by bars loaded after the mart's watermark, comparing only the indicators it stores."""
    is_new, has_new = (
        F.col(name) > timestamp_ntz_literal(_get_watermark(mart))
        for name in ("loaded_at", "last_loaded_at")
    )
    scope = find_recompute_scope(
        refresh_stock_months(warehouse).withColumn("has_new", has_new),
        MART_LOOKBACK_BARS,
    )
    bars = filter_valid_bars(scope.needed.read(store)).select(
        *BAR_COLUMNS, is_new.alias("is_new")
    )
    existing = scope.affected.read(mart).drop(*without)
    return detect_changed_rows(bars, existing, _recompute_indicators).selectExpr(
        *existing.columns, "change"
    )
