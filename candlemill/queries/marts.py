"""Queries that build, refresh and return the model layers."""

from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlemill.plans import incremental, maintenance, marts, repair, workflows
from candlemill.queries.common import (
    AS_OF,
    DATABASE,
    NEW_SINCE,
    catalogued_warehouse,
    create_seeded_warehouse,
)
from candlemill.schemas import BAR_KEY
from candlemill.sources.tables import BACKFILL_LIST, DAILY_LIST, Inputs
from candlemill.streaming.ingest import ingest_batch


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: typed bars without audit columns or invalid rows."""
    return marts.publish_staging(Inputs(spark, data_dir).bronze())


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics view: daily return, moving averages of close and volume, and standard deviation."""
    return marts.publish_daily_metrics(Inputs(spark, data_dir).bronze())


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator mart: Bollinger Bands, RSI, signals and the distance from the 50-bar moving average."""
    return marts.rebuild_indicator_mart(
        create_seeded_warehouse(Inputs(spark, data_dir))
    )


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector mart: one row per stock and day, with the sector average return and market-wide rank."""
    inputs = Inputs(spark, data_dir)
    return marts.rebuild_sector_mart_alone(
        create_seeded_warehouse(inputs), inputs.sector_map()
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four layers and return the two marts joined on date and symbol."""
    inputs = Inputs(spark, data_dir)
    refreshed_marts = marts.refresh_marts(
        create_seeded_warehouse(inputs), inputs.sector_map()
    )
    sector_metrics = refreshed_marts.sectors.selectExpr(
        *BAR_KEY, "sector", "sector_avg_return", "daily_return_rank"
    )
    return refreshed_marts.indicators.join(sector_metrics, BAR_KEY)


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four layers and return the data quality check results for the store and the marts."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    marts.refresh_marts(warehouse, inputs.sector_map())
    return maintenance.check_warehouse(warehouse)


def first_time_build(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    target: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Bootstrap a warehouse from the bulk downloads only and return its sector mart."""
    inputs = Inputs(spark, data_dir)
    sources = inputs.downloads(), inputs.universe(BACKFILL_LIST), inputs.sector_map()
    with catalogued_warehouse(spark, target, database) as (warehouse, database):
        return workflows.first_time_build(*sources, warehouse, database, as_of).sectors


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    target: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Return catalog statistics after each of an initial build, a daily run, an incremental update and compaction."""
    inputs = Inputs(spark, data_dir)
    backfill_sources = (inputs.downloads(), inputs.universe(BACKFILL_LIST))
    sector_map = inputs.sector_map()
    daily_sources = (inputs.quotes(), inputs.universe(DAILY_LIST))
    snapshots = []
    with catalogued_warehouse(spark, target, database) as (warehouse, database):

        def record_stats(step: str) -> None:
            snapshots.append(
                maintenance.collect_catalog_stats(spark, database)
                .selectExpr(f"'{step}' AS step", "*")
                .toArrow()
            )

        workflows.first_time_build(
            *backfill_sources, sector_map, warehouse, database, as_of
        )
        record_stats("first_build")
        workflows.end_of_day(*daily_sources, sector_map, warehouse, as_of)
        record_stats("end_of_day")
        ingest_batch(*daily_sources, warehouse)
        incremental.update_indicator_mart(warehouse)
        incremental.update_sector_mart(warehouse, sector_map)
        record_stats("update")
        maintenance.compact_store(warehouse)
        record_stats("compact")
    return spark.createDataFrame(pa.concat_tables(snapshots))


def repair_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Repair the store from the bulk downloads and return its bars with the repair action and recomputed returns."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    backfill_sources = (inputs.downloads(), inputs.universe(BACKFILL_LIST))
    repaired = repair.repair_history(
        *backfill_sources, inputs.sector_map(), warehouse, as_of
    )
    returns = marts.read_marts(warehouse).sectors.select(
        *BAR_KEY, "daily_return_pct", "sector_avg_return"
    )
    return repaired.join(returns, BAR_KEY, "left")


def end_of_day_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the pipeline for one trading day, from ingestion to the dashboard, and return the sector mart."""
    inputs = Inputs(spark, data_dir)
    sources = inputs.quotes(), inputs.universe(DAILY_LIST), inputs.sector_map()
    return workflows.end_of_day(
        *sources, create_seeded_warehouse(inputs), as_of
    ).marts.sectors


def incremental_indicator_refresh(
    spark: SparkSession, data_dir: str, new_since: datetime = NEW_SINCE
) -> DataFrame:
    """Build the indicator mart as of just before `new_since`, update it incrementally, and return the changes."""
    warehouse = create_seeded_warehouse(Inputs(spark, data_dir))
    marts.rebuild_indicator_mart(warehouse, new_since - timedelta.resolution)
    return incremental.update_indicator_mart(warehouse)


def incremental_sector_refresh(
    spark: SparkSession, data_dir: str, new_since: datetime = NEW_SINCE
) -> DataFrame:
    """Build the sector mart as of just before `new_since`, update it incrementally, and return the changes."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    sector_map = inputs.sector_map()
    marts.rebuild_sector_mart_alone(
        warehouse, sector_map, new_since - timedelta.resolution
    )
    return incremental.update_sector_mart(warehouse, sector_map)
