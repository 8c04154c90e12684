"""Load bulk downloads. All downloads are validated in one pass, and each is loaded in full or rejected."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import timestamp_ntz_literal
from candlemill.operators import quality
from candlemill.operators.deliveries import ticker_outcomes
from candlemill.operators.joins import materialize_if_shuffled, join_lookup
from candlemill.operators.normalize import (
    BACKFILL_DAYS,
    coerce_bars,
    extract_download_bars,
    filter_lookback,
)
from candlemill.plans.inserts import with_origin
from candlemill.storage.scratch import materialize, scratch_scope
from candlemill.storage.warehouse import DOWNLOAD_LOG, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Backfill results. `verdicts` has one row per download; `failed_rules` counts the failing downloads per rule."""

    verdicts: DataFrame
    failed_rules: dict[str, int]
    total_rows: int


def backfill(
    downloads: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    days_back: int = BACKFILL_DAYS,
) -> BackfillReport:
    """Load the downloads that pass the quality checks and the store's constraints, creating the store if needed.

    A download takes precedence over later ones even when its own keys are already stored, so rerunning with the same
    downloads inserts nothing.
    """
    results = _validate_and_load_downloads(
        downloads, universe, warehouse, as_of, days_back, quality.VALIDATION_RULES
    )
    rules = (*quality.VALIDATION_RULES, "stored_keys", "contested_keys")
    [failure_counts] = results.selectExpr(
        *(f"count_if({rule} > 0) AS {rule}" for rule in rules)
    ).collect()
    failed_rules = {
        rule: failure_counts[rule] for rule in rules if failure_counts[rule]
    }
    for rule, count in failed_rules.items():
        log.warning(
            "%d downloads were refused under the rule %s; see the table %s",
            count,
            rule,
            DOWNLOAD_LOG,
        )
    total_rows = warehouse.store().read().count()
    log.info("the store holds %d rows after the backfill", total_rows)
    return BackfillReport(results, failed_rules, total_rows)


def backfill_by_ticker(
    frames: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill from the output of `read_wide_frames`, parsing it only once, and return each listed ticker's outcome."""
    frames = materialize(frames, "frames")
    results = backfill(frames, universe, warehouse, as_of, days_back).verdicts
    return ticker_outcomes(
        frames, results.filter("appended_rows > 0"), universe, as_of, days_back
    )


def append_downloads(
    downloads: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Append downloads that meet the store's constraints, skipping quality checks. Return the validation results."""
    return _validate_and_load_downloads(
        downloads, universe, warehouse, as_of, days_back, quality.CONSTRAINTS
    )


@scratch_scope()
def _validate_and_load_downloads(
    downloads: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    days_back: int,
    rules: Sequence[str],
) -> DataFrame:
    """Load each download that passes all `rules` and has no existing or conflicting keys.

    A key conflicts if it also appears in a valid download with a lower id, whether or not that download is loaded.
    """
    store = warehouse.store().create()
    bars = materialize_if_shuffled(
        extract_download_bars(downloads, universe, as_of, days_back), universe
    )

    def get_download_bars(selected_downloads: DataFrame) -> DataFrame:
        return join_lookup(
            bars, selected_downloads.select("download_id"), ["download_id"], "left_semi"
        )

    stored = filter_lookback(store.read(), as_of, days_back)
    checks = materialize(
        quality.check_constraints(
            bars, stored, downloads.select("download_id").distinct()
        ),
        "checks",
    )
    conflicts = quality.contested_keys(
        get_download_bars(checks.filter(quality.passes_rules(*rules))), "download_id"
    )
    is_accepted = quality.passes_rules(*rules, "stored_keys", "contested_keys")
    results = (
        checks.join(conflicts, "download_id", "left")
        .fillna(0, "contested_keys")
        .withColumn(
            "appended_rows", F.when(is_accepted, F.col("row_count")).otherwise(0)
        )
        .withColumn("checked_at", timestamp_ntz_literal(store.next_load_time()))
    )

    staged_log = warehouse.table(DOWNLOAD_LOG).write(results)
    accepted = get_download_bars(staged_log.rows.filter("appended_rows > 0"))
    store.publish_logged(
        store.write_new(with_origin(coerce_bars(accepted), "download", "download_id")),
        staged_log,
    )
    return staged_log.rows
