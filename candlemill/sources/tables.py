"""Batch and streaming readers for the input tables, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sources.landed import read_landing_folder
from candlemill.storage import files

BACKFILL_LIST = "backfill"
DAILY_LIST = "daily"

_TEXT_OPTIONS = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or folder of Parquet, ORC, JSON Lines or CSV with a header. A malformed record fails the read."""
    return spark.read.load(path, file_format, schema, **_TEXT_OPTIONS)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files that arrive in a folder as a stream, oldest first. A single file is read as one micro-batch."""
    if files.is_file(spark, path):
        # A streaming file source requires a directory or a glob pattern.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(path, file_format, schema, **_TEXT_OPTIONS, **options)


@dataclass(frozen=True)
class Inputs:
    """A folder of input tables, each a file or a folder named `<table>.<file_format>`."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.root}/{table}.{self.file_format}"

    def quotes(self) -> DataFrame:
        """Read the raw quotes from the daily fetch, one row per quote."""
        return self._read("daily_quotes", schemas.DAILY_QUOTES)

    def quote_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the daily quotes as a stream."""
        path = self.path("daily_quotes")
        return read_file_stream(
            self.spark, path, schemas.DAILY_QUOTES, self.file_format, files_per_batch
        )

    def downloads(self) -> DataFrame:
        """Read the bulk downloads, one row per download and trading day with an array of bars."""
        return self._read("history_quotes", schemas.HISTORY_QUOTES)

    def landed_files(self, landing_dir: str | None = None) -> DataFrame:
        """Read per-ticker text files, one row per file, from `landing_dir` if given or else the `quote_files` table."""
        return (
            read_landing_folder(self.spark, landing_dir)
            if landing_dir
            else self._read("quote_files", schemas.QUOTE_FILES)
        )

    def bronze(self) -> DataFrame:
        """Read the existing bronze table of bars."""
        return self._read("bronze_stock_prices", schemas.BRONZE)

    def bronze_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the bronze table as a stream."""
        path = self.path("bronze_stock_prices")
        return read_file_stream(
            self.spark, path, schemas.BRONZE, self.file_format, files_per_batch
        )

    def ticker_lists(self) -> DataFrame:
        """Read the daily and backfill ticker lists."""
        return self._read("ticker_universe", schemas.TICKER_UNIVERSE)

    def universe(self, list_name: str) -> DataFrame:
        """Return the tickers in the given list."""
        return (
            self.ticker_lists().filter(F.col("list_name") == list_name).select("ticker")
        )

    def sector_map(self) -> DataFrame:
        """Read the manually maintained symbol-to-sector mapping."""
        return self._read("sector_map", schemas.SECTOR_MAP)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(table), schema, self.file_format)
