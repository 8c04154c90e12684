"""The warehouse: a root folder containing the bronze store, marts, logs and streaming checkpoints."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.schemas import BAR_KEY
from candlemill.storage import catalog, files
from candlemill.storage.bronze import BronzeStore
from candlemill.storage.table import Table

BRONZE = "bronze_stock_prices"
INDICATOR_MART = "mart_technical_indicators"
SECTOR_MART = "mart_sector_performance"

RUN_LOG = "run_log"
FILE_RUN_LOG = "file_run_log"
DOWNLOAD_LOG = "download_log"
REPAIR_LOG = "repair_log"
FILE_LOG = "file_log"
SKIPPED_FILES = "skipped_files"
QUARANTINE = "quarantined_quotes"

STOCK_MONTHS = "stock_months"
STORED_DAYS = "stored_days"
RETURN_MONTHS = "return_months"

LATEST_QUOTES = "latest_quotes"
CHECKED_QUOTES = "checked_quotes"
FEED_QUALITY = "feed_quality"
QUOTED_DAYS = "quoted_days"
WEEKLY_BARS = "weekly_bars"
ACCEPTED_CLOSES = "accepted_closes"
RSI_ALERTS = "rsi_alerts"
BAR_RETURNS = "bar_returns"
SECTOR_BOARD = "sector_board"

# Maps each table name to its schema, key columns and the date key column used for monthly partitioning.
_TABLE_SPECS = {
    INDICATOR_MART: (schemas.INDICATOR_MART, BAR_KEY, "date"),
    SECTOR_MART: (schemas.SECTOR_MART, BAR_KEY, "date"),
    RUN_LOG: (schemas.RUN_LOG, ["run_date"], None),
    FILE_RUN_LOG: (schemas.FILE_RUN_LOG, ["run_date"], None),
    DOWNLOAD_LOG: (schemas.DOWNLOAD_LOG, ["checked_at", "download_id"], None),
    REPAIR_LOG: (schemas.REPAIR_LOG, ["download_id"], None),
    FILE_LOG: (schemas.FILE_LOG, ["checked_at", "file_id"], None),
    SKIPPED_FILES: (schemas.SKIPPED_FILES, ["file_id", "path"], None),
    QUARANTINE: (schemas.QUARANTINE, ["run_date", "quote_id"], "run_date"),
    STOCK_MONTHS: (schemas.STOCK_MONTHS, ["folder", "symbol", "month"], None),
    STORED_DAYS: (
        schemas.STORED_DAYS,
        ["folder", "origin", "inserted_on", "date"],
        None,
    ),
    RETURN_MONTHS: (schemas.RETURN_MONTHS, ["folder", "symbol", "month"], None),
    LATEST_QUOTES: (schemas.LATEST_QUOTES, ["symbol"], None),
    CHECKED_QUOTES: (schemas.CHECKED_QUOTES, ["fetched_on", "quote_id"], "fetched_on"),
    FEED_QUALITY: (schemas.FEED_QUALITY, ["window_start"], None),
    QUOTED_DAYS: (schemas.QUOTED_BARS, BAR_KEY, "date"),
    WEEKLY_BARS: (schemas.WEEKLY_BARS, ["week_start", "symbol"], "week_start"),
    ACCEPTED_CLOSES: (schemas.QUOTED_CLOSES, BAR_KEY, None),
    RSI_ALERTS: (schemas.RSI_ALERTS, BAR_KEY, "date"),
    BAR_RETURNS: (schemas.BAR_RETURNS, BAR_KEY, "date"),
    SECTOR_BOARD: (schemas.SECTOR_BOARD, ["date", "sector"], None),
}
TABLE_NAMES = (BRONZE, *_TABLE_SPECS)
_CATALOG_TABLES = (BRONZE, INDICATOR_MART, SECTOR_MART)


@dataclass(frozen=True)
class Warehouse:
    """The output location for all jobs. `root` may be on any file system shared by the cluster."""

    spark: SparkSession
    root: str

    def store(self) -> BronzeStore:
        """Open the latest snapshot of the bronze store."""
        return BronzeStore(self.spark, f"{self.root}/{BRONZE}", self.update_catalog)

    def table(self, name: str) -> Table:
        """Open the latest snapshot of a table in `TABLE_NAMES`."""
        if name == BRONZE:
            return self.store()
        on_publish = self.update_catalog if name in _CATALOG_TABLES else None
        return Table(self.spark, f"{self.root}/{name}", *_TABLE_SPECS[name], on_publish)

    def read(self, name: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it hasn't been created."""
        return self.table(name).read()

    def adopt(self, source: str) -> None:
        """Initialize the store from a Parquet bronze table, sharing its files until it is registered in a catalog."""
        store = BronzeStore(self.spark, f"{self.root}/{BRONZE}").copy_from(source)
        if self._databases():
            store.unshare()
            self.update_catalog()

    def register(self, database: str) -> None:
        """Register the store, both views and both marts in a catalog database. Later jobs keep it in sync."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database's name has only letters, digits and underscores: {database}"
            )
        self.store().unshare()
        self._show_in(database)
        if database not in self._databases():
            files.create_text(
                self.spark, f"{self.root}/catalog/{database}.database", ""
            )

    def update_catalog(self) -> None:
        """Sync the registered databases with the latest table snapshots."""
        for database in self._databases():
            self._show_in(database)

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _databases(self) -> list[str]:
        markers = files.list_matching_names(
            self.spark, f"{self.root}/catalog/*.database"
        )
        return [marker.removesuffix(".database") for marker in markers]

    def _show_in(self, database: str) -> None:
        # Dropping a database deletes its location, so table data must be stored outside it.
        catalog.register_database(
            self.spark,
            database,
            f"{self.root}/catalog/{database}",
            map(self.table, _CATALOG_TABLES),
        )
