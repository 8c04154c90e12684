"""The bronze store: one row per (date, symbol), each with a unique id and a load timestamp."""

from collections.abc import Callable, Collection
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.dates import timestamp_ntz_literal, month_start
from candlemill.storage import files
from candlemill.storage.table import StagedWrite, Table

# The `origin` value for bars ingested by a streaming job.
STREAM_ORIGIN = "stream"


def sort_for_storage(bars: DataFrame) -> DataFrame:
    """Sort bars within partitions by month, symbol and date, which compresses best in files and shuffles."""
    return bars.sortWithinPartitions(month_start(), "symbol", "date")


class BronzeStore(Table):
    """The bronze table of bars. Table properties track the max id and load time, so loads never scan for them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_publish: Callable[[], None] | None = None,
    ):
        super().__init__(
            spark, path, schemas.STORE, schemas.BAR_KEY, "date", on_publish
        )

    @property
    def last_id(self) -> int:
        """The high-water mark for stored ids."""
        return self.properties.get("last_id", 0)

    @property
    def last_loaded_at(self) -> datetime:
        """The high-water mark for load timestamps."""
        return datetime.fromisoformat(
            self.properties.get("last_loaded_at", "1970-01-01")
        )

    @property
    def last_streamed_id(self) -> int | None:
        """The high-water mark for the ids of quotes stored by streaming jobs."""
        return self.properties.get("last_streamed_id")

    def copy_from(self, source: str) -> Self:
        """Create the store as a shallow clone of a Parquet bronze table, unless the store already exists.

        The clone references the source files until it rewrites their rows. The source files are never modified.
        """
        if not self.exists:
            self.publish(
                StagedWrite(self, {files.qualify_path(self.spark, source): None})
            )
        return self

    def next_load_time(self) -> datetime:
        """Return the current UTC time, advanced past the last load if needed. Incremental refreshes need this order."""
        return max(
            datetime.now(UTC).replace(tzinfo=None),
            self.last_loaded_at + timedelta(microseconds=1),
        )

    def add_audit_columns(self, bars: DataFrame) -> DataFrame:
        """Add the load timestamp and unique ids greater than all stored ids.

        Each partition has its own id range. Write the result before any shuffle, or a retry could duplicate an id.
        """
        audit_columns = {
            "id": F.expr(f"monotonically_increasing_id() + {self.last_id + 1}"),
            "loaded_at": timestamp_ntz_literal(self.next_load_time()),
        }
        if "inserted_on" not in bars.columns:
            audit_columns["inserted_on"] = F.expr("CAST(NULL AS date)")
        return bars.withColumns(audit_columns)

    def write_new(self, bars: DataFrame) -> StagedWrite:
        """Stage typed bars whose keys are known to be new. They must include `origin` and `origin_id`."""
        return self.write(
            self.add_audit_columns(sort_for_storage(self.arrange_if_few(bars)))
        )

    def insert(self, bars: DataFrame) -> StagedWrite:
        """Stage bars with `write_new` and publish them."""
        return self.publish(self.write_new(bars))

    def publish(
        self, staged: StagedWrite, replacing: Collection[str] = (), **properties
    ) -> StagedWrite:
        """Publish a staged write and update the id and load time high-water marks in the same commit."""
        if staged.folders:
            max_exprs = (
                "max(id)",
                "max(loaded_at)",
                f"max(origin_id) FILTER (WHERE origin = '{STREAM_ORIGIN}')",
            )
            [(last_id, last_loaded_at, streamed_id)] = staged.rows.selectExpr(
                *max_exprs
            ).collect()
            properties["last_id"] = max(self.last_id, last_id or 0)
            properties["last_loaded_at"] = max(
                self.last_loaded_at, last_loaded_at or datetime.min
            ).isoformat()
            properties["last_streamed_id"] = max(
                {self.last_streamed_id, streamed_id} - {None}, default=None
            )
        return super().publish(staged, replacing, **properties)

    def publish_logged(self, bars: StagedWrite, log_entries: StagedWrite) -> None:
        """Publish bars, then their log entries.

        The first commit records the staged log folders, so `complete_log` can recover from a failure between the two.
        """
        self.complete_log(log_entries.table)
        self.publish(
            bars, **{f"entries_for_{log_entries.table.name}": log_entries.folders}
        )
        self.complete_log(log_entries.table)

    def complete_log(self, log_table: Table) -> None:
        """Publish the log entries staged by the last load, unless they are already published."""
        folders = self.properties.get(f"entries_for_{log_table.name}")
        if folders and folders != log_table.properties.get("last_entries"):
            log_table.publish(StagedWrite(log_table, folders), last_entries=folders)
