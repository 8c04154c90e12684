"""Queries that load bars into the store and return its contents or a load report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.normalize import get_storable_quotes
from candlemill.operators.quality import CONSTRAINTS
from candlemill.plans import backfill, daily, inserts, landed, maintenance
from candlemill.queries.common import (
    AS_OF,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from candlemill.schemas import BAR_COLUMNS
from candlemill.sources.tables import BACKFILL_LIST, DAILY_LIST, Inputs
from candlemill.storage.warehouse import BRONZE


def backfill_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load a year of bulk downloads into a new store, each all-or-nothing, and return the stored bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    backfill.backfill(
        inputs.downloads(), inputs.universe(BACKFILL_LIST), warehouse, as_of
    )
    return warehouse.read(BRONZE).selectExpr(*BAR_COLUMNS)


def backfill_verdicts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the backfill and return each download's violation counts per rule and its appended row count."""
    inputs = Inputs(spark, data_dir)
    report = backfill.backfill(
        inputs.downloads(),
        inputs.universe(BACKFILL_LIST),
        create_empty_warehouse(spark),
        as_of,
    )
    return report.verdicts.drop("checked_at")


def append_strict(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Append bulk downloads to the seeded store, enforcing its constraints, and return each download's violations."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    results = backfill.append_downloads(
        inputs.downloads(), inputs.universe(BACKFILL_LIST), warehouse, as_of
    )
    return results.selectExpr(
        "download_id", "row_count", *CONSTRAINTS, "appended_rows"
    ).drop("null_symbols")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first storable quote for each new key in a single batch, and return the inserted bars."""
    inputs = Inputs(spark, data_dir)
    batch = get_storable_quotes(inputs.quotes(), inputs.universe(DAILY_LIST))
    inserted = inserts.insert_if_absent(
        batch, create_seeded_warehouse(inputs).store(), arrival="quote_id"
    )
    return inserted.rows.selectExpr(*BAR_COLUMNS, "origin_id AS quote_id")


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every scheduled run in the feed and return all stored bars with the run date that inserted each."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    daily.daily_load(inputs.quotes(), inputs.universe(DAILY_LIST), warehouse)
    return warehouse.read(BRONZE).selectExpr(*BAR_COLUMNS, "inserted_on")


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every scheduled run in the feed and return the run log."""
    inputs = Inputs(spark, data_dir)
    return daily.daily_load(
        inputs.quotes(), inputs.universe(DAILY_LIST), create_seeded_warehouse(inputs)
    )


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the scheduled runs, then insert and return the bars they missed, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    quotes = inputs.quotes()
    universe = inputs.universe(DAILY_LIST)
    warehouse = create_seeded_warehouse(inputs)
    daily.daily_load(quotes, universe, warehouse)
    missed_bars = daily.catch_up(quotes, universe, warehouse)
    return missed_bars.selectExpr(
        *BAR_COLUMNS, "origin_id AS quote_id", "origin AS reason"
    )


def upsert_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed so that corrections replace stored bars, and return the store with each row's action."""
    inputs = Inputs(spark, data_dir)
    merged = daily.upsert_latest(
        inputs.quotes(), inputs.universe(DAILY_LIST), create_seeded_warehouse(inputs)
    )
    return merged.selectExpr(*BAR_COLUMNS, "action")


def load_landed_files(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Load the landed CSV and JSON files into the store and return each file's load result."""
    inputs = Inputs(spark, data_dir)
    entries = landed.load_files(
        inputs.landed_files(landing),
        inputs.universe(DAILY_LIST),
        create_seeded_warehouse(inputs),
    )
    return entries.drop("fault", "path", "checked_at")


def daily_file_load(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Process a scheduled run for each landing date and return the run log."""
    inputs = Inputs(spark, data_dir)
    return landed.daily_file_load(
        inputs.landed_files(landing),
        inputs.universe(DAILY_LIST),
        create_seeded_warehouse(inputs),
    )


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store into monthly partitions and return the verified totals for each month."""
    return maintenance.compact_store(
        create_seeded_warehouse(Inputs(spark, data_dir))
    ).drop("fingerprint")
