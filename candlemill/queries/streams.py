"""Streaming queries that process all available data in an input table and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries.common import create_empty_warehouse, create_seeded_warehouse
from candlemill.schemas import BAR_COLUMNS
from candlemill.sources.tables import DAILY_LIST, Inputs
from candlemill.storage import warehouse as tables
from candlemill.streaming import boards, ingest, monitors


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quotes into the store without a lookback window and return the stored bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    ingest.ingest_stream(inputs.quote_stream(), inputs.universe(DAILY_LIST), warehouse)
    return warehouse.read(tables.BRONZE).selectExpr(*BAR_COLUMNS)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the indicator mart as quotes are ingested and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    ingest.stream_indicators(
        inputs.quote_stream(), inputs.universe(DAILY_LIST), warehouse
    )
    return warehouse.read(tables.INDICATOR_MART)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quotes and return each stock's latest bar and price change."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    boards.stream_latest_quotes(
        inputs.quote_stream(), inputs.universe(DAILY_LIST), warehouse
    )
    return warehouse.read(tables.LATEST_QUOTES).drop("prev_date", "prev_quote_id")


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote stream into weekly bars, with corrections replacing the original quotes."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    boards.stream_weekly_bars(
        inputs.quote_stream(), inputs.universe(DAILY_LIST), warehouse
    )
    return warehouse.read(tables.WEEKLY_BARS)


def stream_sector_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze bars and return the average return and top-performing stock per sector and day."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    boards.stream_sector_board(inputs.bronze_stream(), inputs.sector_map(), warehouse)
    return warehouse.read(tables.SECTOR_BOARD)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's data quality violations in hourly windows of fetch time."""
    warehouse = create_empty_warehouse(spark)
    monitors.stream_quality_monitor(Inputs(spark, data_dir).quote_stream(), warehouse)
    return warehouse.read(tables.FEED_QUALITY)


def stream_rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quotes and return the alert log of stocks that became overbought or oversold."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    monitors.stream_rsi_alerts(
        inputs.quote_stream(), inputs.universe(DAILY_LIST), warehouse
    )
    return warehouse.read(tables.RSI_ALERTS)
