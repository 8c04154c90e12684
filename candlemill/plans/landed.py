"""Read and load landed per-ticker files. Invalid files are reported and skipped without failing the load."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions import feed
from candlemill.functions.dates import timestamp_ntz_literal
from candlemill.functions.exact import total_volume
from candlemill.operators.normalize import (
    DAILY_LOOKBACK_DAYS,
    filter_lookback,
    flag_listed,
    restrict_to_universe,
)
from candlemill.operators.quality import summarize_batches
from candlemill.plans.daily import EMPTY, LOADED, log_runs, create_run_dates_df
from candlemill.plans.inserts import find_missing_bars, with_origin
from candlemill.sources.landed import (
    explode_file_records,
    select_by_landing_date,
    parse_files,
    get_skipped_files,
)
from candlemill.storage.scratch import materialize, scratch_scope
from candlemill.storage.warehouse import (
    FILE_LOG,
    FILE_RUN_LOG,
    SKIPPED_FILES,
    Warehouse,
)


def scan_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the records from valid files, and log the other files with a reason in the `skipped_files` table."""
    parsed = materialize(parse_files(files), "parsed-files")
    warehouse.table(SKIPPED_FILES).merge(get_skipped_files(parsed))
    return explode_file_records(parsed)


def scan_incremental(
    files: DataFrame,
    universe: DataFrame,
    as_of: date,
    days_back: int = DAILY_LOOKBACK_DAYS,
) -> DataFrame:
    """Read listed tickers' valid files that landed on `as_of` and return raw bars for the prior `days_back` days."""
    records = explode_file_records(
        parse_files(
            restrict_to_universe(select_by_landing_date(files, [as_of]), universe)
        )
    )
    bars = filter_lookback(records, as_of, days_back).withColumn(
        "symbol", feed.ticker_to_symbol()
    )
    return bars.selectExpr("file_id", "record_no", *schemas.BAR_COLUMNS)


def _check_files(files: DataFrame, universe: DataFrame) -> DataFrame:
    """Parse the files once and add `symbol` and `status` columns."""
    status = (
        F.when(F.expr("NOT is_listed"), "unlisted")
        .when(F.isnotnull("fault"), "corrupt")
        .when(F.expr("size(records) = 0"), "empty")
        .when(feed.has_long_symbol() | feed.any_overflow("records"), "unstorable")
        .otherwise("loaded")
    )
    parsed = parse_files(flag_listed(files, universe)).withColumn(
        "symbol", feed.ticker_to_symbol()
    )
    return materialize(parsed.withColumn("status", status), "checked-files")


@scratch_scope()
def load_files(
    files: DataFrame, universe: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Insert bars from valid files, keeping the earliest record for each new key.

    Returns this load's file log entries, one per file. The log's totals reconcile with the bars inserted from files,
    even if a load is interrupted and retried.
    """
    store = warehouse.store().create()
    checked = _check_files(files, universe)
    records = explode_file_records(checked.filter("status = 'loaded'"), "symbol")
    staged_bars = store.write_new(
        with_origin(
            find_missing_bars(records, store, ["file_id", "record_no"]),
            "file",
            "file_id",
        )
    )
    file_totals = staged_bars.rows.groupBy(F.expr("origin_id AS file_id")).agg(
        F.expr("count(*) AS inserted_rows"), total_volume().alias("inserted_volume")
    )
    file_stats = checked.withColumn(
        "record_count",
        F.expr("if(status IN ('loaded', 'unstorable'), size(records), 0L)"),
    )
    log_columns = {
        "inserted_rows": F.expr("coalesce(inserted_rows, 0)"),
        "inserted_volume": F.expr("coalesce(inserted_volume, 0)").cast(
            schemas.VOLUME_SUM
        ),
        "checked_at": timestamp_ntz_literal(store.next_load_time()),
    }
    staged_log = warehouse.table(FILE_LOG).write(
        file_stats.join(file_totals, "file_id", "left").withColumns(log_columns)
    )
    store.publish_logged(staged_bars, staged_log)
    return staged_log.rows


@scratch_scope()
def daily_file_load(
    files: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    run_days: Collection[date] | None = None,
    days_back: int = DAILY_LOOKBACK_DAYS,
) -> DataFrame:
    """Process the scheduled runs for `run_days` (default: every landing date) and return their run log entries.

    Each run reads the listed tickers' files that landed that day, filters to the preceding `days_back` days and inserts
    the first record for each new key. Empty, corrupt or unstorable files are logged in the `skipped_files` table
    without failing the run. All runs are processed in one pass, with the same result as running them sequentially.
    """
    store = warehouse.store().create()
    landed_files = select_by_landing_date(files, run_days)
    checked = _check_files(landed_files, universe).filter("is_listed")
    skipped = checked.filter("status != 'loaded'").withColumn(
        "reason", F.coalesce("fault", "status")
    )
    warehouse.table(SKIPPED_FILES).merge(skipped)

    records = explode_file_records(
        checked.filter("status = 'loaded'"), "symbol", "run_date"
    )
    candidates = filter_lookback(records, F.col("run_date"), days_back)
    bars = find_missing_bars(candidates, store, ["run_date", "file_id", "record_no"])
    store.insert(
        with_origin(
            bars.withColumnRenamed("run_date", "inserted_on"), "file", "file_id"
        )
    )

    run_dates_df = (
        landed_files.select("run_date").distinct()
        if run_days is None
        else create_run_dates_df(warehouse.spark, run_days)
    )
    counts = F.expr("count(*) AS file_count"), F.expr(
        "count_if(status != 'loaded') AS skipped_files"
    )
    runs = (
        summarize_batches(candidates, run_dates_df)
        .join(checked.groupBy("run_date").agg(*counts), "run_date", "left")
        .fillna(0)
    )
    status = F.when(F.col("row_count") == 0, EMPTY).otherwise(LOADED)
    return log_runs(runs.withColumn("status", status), "file", warehouse, FILE_RUN_LOG)
