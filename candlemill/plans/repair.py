"""Repair the store from fresh bulk downloads when splits and dividends have made its history stale."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators import quality
from candlemill.operators.changes import INSERTED
from candlemill.operators.joins import materialize_if_shuffled, join_lookup
from candlemill.operators.keys import last_bar_per_key
from candlemill.operators.normalize import (
    BACKFILL_DAYS,
    coerce_bars,
    extract_download_bars,
)
from candlemill.operators.restatements import KEPT, repair_bars
from candlemill.plans.inserts import with_origin
from candlemill.plans.marts import refresh_marts
from candlemill.schemas import BAR_COLUMNS
from candlemill.storage.scratch import dense_writer, materialize, scratch_scope
from candlemill.storage.warehouse import REPAIR_LOG, Warehouse

log = logging.getLogger(__name__)


def repair_history(
    downloads: DataFrame,
    universe: DataFrame,
    sector_map: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Merge valid downloads into the store, back-adjust older bars to match, and rebuild both marts.

    For duplicate keys, the latest download wins. The `repair_log` table records which downloads were invalid and why.
    Changes are committed atomically and the repair is idempotent, so a retry never rescales a bar twice. Returns every
    bar in the repaired store with the `action` taken.
    """
    store = warehouse.store().create()
    bars = materialize_if_shuffled(
        extract_download_bars(downloads, universe, as_of, days_back), universe
    )
    checks = quality.check_constraints(
        bars, store.read(months=[]), downloads.select("download_id").distinct()
    )
    checks = checks.withColumn(
        "is_sound", quality.passes_rules(*quality.VALIDATION_RULES)
    )
    results = warehouse.table(REPAIR_LOG).overwrite(checks).rows
    if invalid_count := results.filter("NOT is_sound").count():
        log.warning(
            "%d unsound downloads were left out of the repair; see the table %s",
            invalid_count,
            REPAIR_LOG,
        )

    valid_bars = join_lookup(
        bars,
        results.filter("is_sound").select("download_id"),
        ["download_id"],
        "left_semi",
    )
    latest_bars = coerce_bars(last_bar_per_key(valid_bars, ["download_id"]))
    stored = store.read().selectExpr("id AS stored_id", *BAR_COLUMNS)
    repaired = materialize(repair_bars(stored, latest_bars), "repaired", dense_writer)
    with scratch_scope():
        upserts = store.add_audit_columns(
            with_origin(
                repaired.filter(F.col("action") != KEPT), "repair", "download_id"
            )
        )
        changes = materialize(
            upserts.withColumn("id", F.coalesce("stored_id", "id")), "changes"
        )
        store.merge(changes, updates=changes.filter(F.col("action") != INSERTED))
    refresh_marts(warehouse, sector_map)
    return repaired.select(*BAR_COLUMNS, "action")
