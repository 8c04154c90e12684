"""Register tables and views in the Spark catalog for SQL access."""

import uuid
from collections.abc import Iterable
from importlib import resources
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from candlemill.storage import files
from candlemill.storage.table import Table

STAGING_VIEW = "stg_stock_prices"
METRICS_VIEW = "int_daily_returns"

# Threads that share a session publish under the same view names, and each must read back its own DataFrame.
_PUBLISH_LOCK = Lock()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name` and return that view."""
    with _PUBLISH_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


def register_database(
    spark: SparkSession, database: str, location: str, tables: Iterable[Table]
) -> None:
    """Register `tables` as external tables over their current folders, and define the staging and metrics views.

    Missing catalog objects are created. The views are stored as SQL, so they persist as long as the catalog does.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_path(spark, location)}"
    )
    for table in tables:
        _register_table(table, f"`{database}`.{table.name}")
    for view in (STAGING_VIEW, METRICS_VIEW):
        query = (resources.files(__package__) / "views" / f"{view}.sql").read_text(
            encoding="utf-8"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{view} AS {query.format(database=f'`{database}`')}"
        )


def _register_table(table: Table, name: str) -> None:
    """Create or update an external table with one partition per folder of `table`."""
    if table.shared_folders:
        raise ValueError(
            f"{table.path} shares files, whose layout a catalog may not be able to read"
        )
    spark = table.spark
    data_location = _quote_path(table.spark, table.location("data/"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}, folder string) USING parquet "
        f"PARTITIONED BY (folder) LOCATION {data_location}"
    )
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and isn't an external table; pointing it elsewhere would delete its files"
        )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {data_location}")

    locations = (
        files.qualify_path(spark, table.location(folder)) for folder in table.folders
    )
    expected = {
        uuid.uuid5(uuid.NAMESPACE_URL, location).hex: location for location in locations
    }
    existing = {
        partition.removeprefix("folder=")
        for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if to_drop := [
        f"PARTITION (folder = '{key}')" for key in existing - expected.keys()
    ]:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(to_drop)}")
    if to_add := expected.keys() - existing:
        partitions = (
            f"PARTITION (folder = '{key}') LOCATION {_quote_path(spark, expected[key])}"
            for key in to_add
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partitions)}")


def _quote_path(spark: SparkSession, path: str) -> str:
    escaped = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
