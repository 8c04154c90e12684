"""Load the daily feed: scheduled runs, catch-up loads for missed bars, and upserts of corrections."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.dates import in_lookback, is_in_dates, timestamp_ntz_literal
from candlemill.operators import normalize, quality
from candlemill.operators.changes import INSERTED, UPDATED, detect_changed_rows
from candlemill.operators.joins import materialize_if_shuffled, join_calendar
from candlemill.operators.normalize import DAILY_LOOKBACK_DAYS
from candlemill.plans.inserts import find_missing_bars, with_origin
from candlemill.plans.summaries import refresh_stored_days
from candlemill.schemas import NUMERIC_COLUMNS
from candlemill.session import create_literal_df
from candlemill.storage.scratch import materialize, scratch_scope
from candlemill.storage.warehouse import RUN_LOG, Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
EMPTY = "empty"
FAILED = "failed"


def create_run_dates_df(spark: SparkSession, run_days: Collection[date]) -> DataFrame:
    """Create a DataFrame with the distinct `run_days` in a `run_date` column."""
    return create_literal_df(
        spark, zip(set(run_days)), schemas.build_schema(run_date=schemas.DATE)
    )


@scratch_scope()
def daily_load(
    quotes: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    run_days: Collection[date] | None = None,
    days_back: int = DAILY_LOOKBACK_DAYS,
) -> DataFrame:
    """Process the runs for `run_days` (default: all runs in the feed) and return their run log entries.

    A run's candidates are its quotes for listed tickers from the preceding `days_back` days. If any can't be stored,
    the run fails and inserts nothing; otherwise it inserts the first quote for each new key. Failure doesn't depend on
    the store's contents, so all runs are processed in one pass, with the same result as running them sequentially.
    """
    store = warehouse.store().create()
    if run_days is None:
        run_dates_df = quotes.select("run_date").distinct()
    else:
        run_dates_df = create_run_dates_df(warehouse.spark, run_days)
        quotes = quotes.filter(is_in_dates("run_date", run_days))
    candidates = normalize.filter_lookback(
        normalize.get_listed_quotes(quotes, universe), F.col("run_date"), days_back
    )
    candidates = materialize_if_shuffled(candidates, universe)
    status = f"CASE WHEN row_count = 0 THEN '{EMPTY}' WHEN unstorable_rows > 0 THEN '{FAILED}' ELSE '{LOADED}' END"
    runs = materialize(
        quality.summarize_batches(candidates, run_dates_df).withColumn(
            "status", F.expr(status)
        ),
        "runs",
    )

    accepted = join_calendar(
        candidates, runs.filter(f"status = '{LOADED}'"), "run_date", "left_semi"
    )
    bars = find_missing_bars(
        accepted, store, ["run_date", "quote_id"]
    ).withColumnRenamed("run_date", "inserted_on")
    store.insert(with_origin(bars, "daily", "quote_id"))
    return log_runs(runs, "daily", warehouse, RUN_LOG)


def log_runs(
    runs: DataFrame, origin: str, warehouse: Warehouse, log_table_name: str
) -> DataFrame:
    """Upsert `summarize_batches` output and the insert totals for `origin` into a run log, and return the entries.

    Bar counts come from the store's summary table, so retrying an interrupted job logs the same values as the first
    attempt would have.
    """
    counts = refresh_stored_days(warehouse)
    origin_filter = f"origin = '{origin}'"
    counts_by_run_date = counts.selectExpr(
        "inserted_on AS run_date", "origin", "bars", "close_sum"
    )
    counts_by_bar_date = counts.selectExpr(
        "date AS run_date", "if(inserted_on > date, 0, bars) AS stored_in_time"
    )
    run_stats = runs.withColumnsRenamed(
        {"row_count": "offered_rows", "symbol_count": "offered_symbols"}
    )
    totals = (
        run_stats.unionByName(counts_by_run_date, allowMissingColumns=True)
        .unionByName(counts_by_bar_date, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            *(F.max(name).alias(name) for name in run_stats.drop("run_date").columns),
            F.expr("coalesce(sum(bars), 0) AS growth"),
            F.expr(
                f"coalesce(sum(bars) FILTER (WHERE {origin_filter}), 0) AS inserted_rows"
            ),
            F.expr(
                f"coalesce(sum(close_sum) FILTER (WHERE {origin_filter}), 0) AS inserted_close"
            ),
            F.expr("coalesce(sum(stored_in_time), 0) AS today_rows"),
        )
    )
    # The unpartitioned window is small: one row per calendar day, plus a null-date row for bars loaded outside a run.
    running_totals = totals.withColumn(
        "total_rows", F.expr("sum(growth) OVER (ORDER BY run_date NULLS FIRST)")
    )
    entries = running_totals.filter("status IS NOT NULL").withColumn(
        "is_stale", F.expr("today_rows = 0")
    )
    rows = sorted(entries.collect())
    table = warehouse.table(log_table_name)
    entries = create_literal_df(warehouse.spark, rows, entries.schema).coalesce(1)
    table.merge(entries)
    _log_run_results(rows)
    return entries.select(*table.schema.names)


def _log_run_results(runs: list[Row]) -> None:
    for status in (FAILED, EMPTY):
        if run_dates := [
            run.run_date.isoformat() for run in runs if run.status == status
        ]:
            log.warning(
                "%s runs, which stored nothing: %s", status, ", ".join(run_dates)
            )
    if runs:
        _log_store_size(runs[-1].run_date, runs[-1].total_rows, runs[-1].today_rows)


def _log_store_size(as_of: date, total_rows: int, today_rows: int) -> None:
    log.info(
        "the store holds %d rows, %d of them dated %s", total_rows, today_rows, as_of
    )
    if not today_rows:
        log.warning(
            "the store has no bars dated %s; the market may have been closed", as_of
        )


def report_freshness(bronze: DataFrame, as_of: date) -> DataFrame:
    """Count all stored bars and those dated `as_of`. A date with no bars logs a warning rather than raising."""
    counts = materialize(quality.check_freshness(bronze, as_of), "freshness")
    row = counts.first()
    _log_store_size(as_of, row.total_rows, row.today_rows)
    return counts


@scratch_scope()
def catch_up(
    quotes: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    days_back: int = DAILY_LOOKBACK_DAYS,
) -> DataFrame:
    """Insert and return the bars that scheduled runs missed, such as Friday bars. `origin` records the reason."""
    store = warehouse.store().create()
    was_in_lookback = F.bool_or(in_lookback(F.col("run_date"), days_back)).alias(
        "was_offered"
    )
    storable_quotes = materialize_if_shuffled(
        normalize.get_storable_quotes(quotes, universe), universe
    )
    bars = find_missing_bars(storable_quotes, store, ["quote_id"], was_in_lookback)
    reason = F.expr("if(was_offered, 'failed_run', 'outside_lookback')")
    return store.insert(with_origin(bars, reason, "quote_id")).rows


@scratch_scope()
def upsert_latest(
    quotes: DataFrame, universe: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the latest valid quote for each key, so that vendor corrections replace stored bars.

    An updated bar keeps its id and gets a new load timestamp, which incremental refreshes use to detect it. Returns
    the whole store, with an `action` column recording what happened to each row.
    """
    store = warehouse.store().create()
    candidates = materialize(
        normalize.get_latest_valid_quotes(quotes, universe), "candidates"
    )
    stored = store.read_matching(candidates, "id", *NUMERIC_COLUMNS).withColumnRenamed(
        "id", "stored_id"
    )
    upserts = store.add_audit_columns(
        with_origin(detect_changed_rows(candidates, stored), "correction", "quote_id")
    )
    changes = materialize(
        upserts.withColumn("id", F.coalesce("stored_id", "id")), "changes"
    )

    is_new = F.col("id") > store.last_id
    is_modified = F.col("loaded_at") > timestamp_ntz_literal(store.last_loaded_at)
    store.merge(changes, updates=changes.filter(F.col("change") == UPDATED))
    return store.read().withColumn(
        "action", F.when(is_new, INSERTED).when(is_modified, UPDATED).otherwise("kept")
    )
