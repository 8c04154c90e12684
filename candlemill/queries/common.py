"""Shared helpers for the built-in queries: default dates, scratch warehouses and lazily derived layers."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.indicators import compute_indicators_from_bars
from candlemill.operators.metrics import daily_return
from candlemill.operators.sectors import attach_sector
from candlemill.operators.staging import stage_prices
from candlemill.sources.tables import Inputs
from candlemill.storage.scratch import create_scratch_dir
from candlemill.storage.warehouse import BRONZE, Warehouse

# The job run date, the load-time cutoff from which bars count as new, and the first forecast date.
AS_OF = date(2025, 1, 2)
NEW_SINCE = datetime(2024, 12, 30)
FORECAST_FROM = date(2024, 10, 1)

DATABASE = "candlemill"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with no tables."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


@contextmanager
def catalogued_warehouse(
    spark: SparkSession, target: str | None, database: str
) -> Iterator[tuple[Warehouse, str]]:
    """Yield the warehouse at `target` and the name of its catalog database.

    Without a target, yield a scratch warehouse. Its files are temporary, so its database is dropped on exit.
    """
    if target:
        yield Warehouse(spark, target), database
        return
    database = f"{database}_{uuid.uuid4().hex}"
    try:
        yield create_empty_warehouse(spark), database
    finally:
        spark.sql(
            "DROP DATABASE IF EXISTS IDENTIFIER(:name) CASCADE", {"name": database}
        )


def create_seeded_warehouse(inputs: Inputs) -> Warehouse:
    """Create a scratch warehouse whose store is seeded from the input bronze table."""
    warehouse = create_empty_warehouse(inputs.spark)
    warehouse.adopt(inputs.path(BRONZE))
    return warehouse


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid bars from the input bronze table."""
    return stage_prices(Inputs(spark, data_dir).bronze())


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid bars and add daily returns."""
    return daily_return(read_bars(spark, data_dir))


def read_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid bars and add daily returns and sectors."""
    return attach_sector(
        read_returns(spark, data_dir), Inputs(spark, data_dir).sector_map()
    )


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator mart rows from the valid bars. Spark prunes any unused columns."""
    return compute_indicators_from_bars(read_bars(spark, data_dir))
