"""Atomic, manifest-based commits for plain Parquet tables.

Spark's overwrite deletes the old files before the new ones exist, and its append exposes files one at a time. Loads
must be atomic, so each write is staged in a new folder and becomes visible only when a small versioned manifest
lists it. A job that fails at any point leaves the last published version intact. Files are never deleted.

    <table>/data/<write id>/month=2025-01-01/part-....parquet
    <table>/manifests/0000000007.json
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from itertools import filterfalse
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlemill.functions.dates import (
    day_of_month_bitmask,
    distinct_dates,
    is_in_dates,
    month_start,
    distinct_month_starts,
)
from candlemill.session import create_empty_df, fits_broadcast, estimate_task_count
from candlemill.storage import files
from candlemill.storage.scratch import (
    dense_writer,
    materialize_if_large,
    parquet_writer,
)

# Maps each table folder to its month partition, or to None if it may contain any month.
Folders = dict[str, str | None]

# Cap write tasks at this multiple of max(estimated tasks, default parallelism) to limit the number of output files.
_WRITER_HEADROOM = 3


def _is_managed_folder(folder: str) -> bool:
    return folder.startswith("data/")


class ConcurrentWriteError(RuntimeError):
    """Another job published to the table after this one opened it. Retry the job."""


@dataclass
class StagedWrite:
    """Data that is written but not yet published. `notes` are extra file columns outside the table schema."""

    table: "Table"
    folders: Folders
    notes: Sequence[StructField] = ()

    @cached_property
    def rows(self) -> DataFrame:
        """The staged rows, read back from their files."""
        return self.table.scan(self.folders, self.notes)


class Table:
    """A Parquet table with a declared schema and a key, partitioned by the month of its key column `dated_by`.

    An instance sees a snapshot of the table as of opening, plus its own writes. Only one job should write at a time.
    `on_publish` runs after every publish, even a no-op, so a retry recovers from a failure just before the callback.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: str | None,
        on_publish: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.on_publish = on_publish
        self.schema = schema
        self.key = list(key)
        self.dated_by = dated_by
        latest_file = files.get_last_matching_name(spark, f"{path}/manifests/*.json")
        manifest = (
            json.loads(files.read_text(spark, f"{path}/manifests/{latest_file}"))
            if latest_file
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.folders: Folders = manifest.get("folders", {})
        self.properties: dict = manifest.get("properties", {})

    @property
    def exists(self) -> bool:
        """Whether the table has been created, even if it is empty."""
        return self.version > 0

    @property
    def shared_folders(self) -> list[str]:
        """The files and folders that this table references but another table owns."""
        return list(filterfalse(_is_managed_folder, self.folders))

    def location(self, folder: str) -> str:
        """Return the full path of a managed or shared folder."""
        return f"{self.path}/{folder}" if _is_managed_folder(folder) else folder

    def folders_holding(self, months: Collection[date] | None) -> list[str]:
        """Return the folders that may contain rows for `months`, given as month start dates. None means all months."""
        if months is None:
            return list(self.folders)
        partition_values = (
            {None, *(month.isoformat() for month in months)} if months else set()
        )
        return [
            folder
            for folder, month in self.folders.items()
            if month in partition_values
        ]

    def scan(
        self, folders: Collection[str], notes: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read the given folders, including any extra columns listed in `notes`."""
        schema = StructType([*self.schema, *notes])
        reader = self.spark.read.schema(schema)
        managed_paths = [
            self.location(folder) for folder in folders if _is_managed_folder(folder)
        ]
        df = (
            reader.parquet(*managed_paths)
            if managed_paths
            else create_empty_df(self.spark, schema)
        )
        for shared_path in filterfalse(_is_managed_folder, folders):
            df = df.unionByName(reader.parquet(shared_path))
        return df

    def scan_by_folder(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders and add a `folder` column with each row's source folder."""
        managed_folders = [folder for folder in folders if _is_managed_folder(folder)]
        folder_col = F.regexp_extract(
            F.input_file_name(), "/(data/[0-9a-f]+(/month=[^/]+)?)/[^/]+$", 1
        )
        df = self.scan(managed_folders).withColumn("folder", folder_col)
        for shared_path in filterfalse(_is_managed_folder, folders):
            df = df.unionByName(
                self.scan([shared_path]).withColumn("folder", F.lit(shared_path))
            )
        return df

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `months`. Other partitions are pruned before file listing."""
        df = self.scan(self.folders_holding(months))
        if not months:
            return df
        # The range predicate is pushed down, so Parquet statistics can skip data in folders that span several months.
        in_range = F.col(self.dated_by).between(
            min(months), max(months) + timedelta(days=30)
        )
        return df.filter(
            in_range & is_in_dates(f"trunc({self.dated_by}, 'month')", months)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days."""
        return self.scan(self.folders_holding(distinct_month_starts(days))).filter(
            is_in_dates(self.dated_by, days)
        )

    def read_matching(self, df: DataFrame, *columns: str) -> DataFrame:
        """Read the key columns and `columns` for a superset of the stored rows whose key appears in `df`.

        A large table is pruned to the dates in `df`, and to its keys if they can be broadcast, so joining a small
        batch with the result never shuffles the whole table.
        """
        select_cols = [*self.key, *columns]
        if fits_broadcast(stored := self.read().select(*select_cols)):
            # Sorted keys compress so well that file sizes underestimate the cost of broadcasting them.
            return stored.hint("shuffle_hash")
        stored = self.read_days(distinct_dates(df, self.dated_by)).select(*select_cols)
        keys = df.select(*self.key)
        return (
            stored.join(F.broadcast(keys.distinct()), self.key, "left_semi")
            if fits_broadcast(keys)
            else stored
        )

    def create(self) -> Self:
        """Create an empty table if it doesn't exist."""
        self.publish(StagedWrite(self, {}))
        return self

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by month to avoid a small file per task and month. Large months are split across tasks."""
        if not self.dated_by:
            return df
        return df.withColumn("month", month_start(self.dated_by)).hint(
            "rebalance", "month"
        )

    def arrange_if_few(self, df: DataFrame) -> DataFrame:
        """Rebalance input that fits in one task. Larger input is only coalesced; each task writes a file per month."""
        if not self.dated_by or (num_tasks := estimate_task_count(df)) <= 1:
            return self.arrange(df)
        return df.coalesce(
            _WRITER_HEADROOM
            * max(num_tasks, self.spark.sparkContext.defaultParallelism)
        )

    def write(self, df: DataFrame, notes: Sequence[str] = ()) -> StagedWrite:
        """Stage `df` in a new folder without repartitioning or publishing it. `notes` lists extra columns to write."""
        df, folder = self._conform(df, notes), f"data/{uuid.uuid4().hex}"
        if self.dated_by:
            writer = dense_writer(
                df.withColumn("month", month_start(self.dated_by))
            ).partitionBy("month")
        else:
            writer = parquet_writer(df)
        writer.save(self.location(folder))
        return StagedWrite(
            self, self._folders_in(folder), [df.schema[name] for name in notes]
        )

    def publish(
        self, staged: StagedWrite, replacing: Collection[str] = (), **properties
    ) -> StagedWrite:
        """Atomically commit a staged write, drop the `replacing` folders from the manifest and update `properties`."""
        folders = {
            folder: month
            for folder, month in self.folders.items()
            if folder not in replacing
        } | staged.folders
        properties = self.properties | properties
        if not self.exists or (folders, properties) != (self.folders, self.properties):
            version = self.version + 1
            metadata = {
                "version": version,
                "schema": self.schema.simpleString(),
                "properties": properties,
            }
            manifest = json.dumps(metadata | {"folders": folders}, indent=1)
            try:
                files.create_text(
                    self.spark, f"{self.path}/manifests/{version:010d}.json", manifest
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.path} changed while this job was running"
                ) from error
            self.version, self.folders, self.properties = version, folders, properties
        if self.on_publish:
            self.on_publish()
        return staged

    def append(self, df: DataFrame) -> StagedWrite:
        """Append `df` atomically."""
        return self.publish(self.write(self.arrange(df)))

    def append_missing(self, df: DataFrame) -> StagedWrite:
        """Append only the rows whose key isn't in the table yet, which makes the call idempotent."""
        return self.append(df.join(self.read_matching(df), self.key, "left_anti"))

    def overwrite(self, df: DataFrame, **properties) -> StagedWrite:
        """Replace the whole table atomically. The old rows stay readable until the new ones are published."""
        return self.publish(
            self.write(self.arrange_if_few(df)), self.folders, **properties
        )

    def unshare(self) -> None:
        """Replace the `shared_folders` with copies in managed folders."""
        if shared := self.shared_folders:
            self.publish(self.write(self.arrange(self.scan(shared))), shared)

    def merge(
        self, df: DataFrame, updates: DataFrame | None = None, **properties
    ) -> StagedWrite:
        """Upsert `df` by key, rewriting only the month partitions that contain matched rows.

        Finding the matches scans the keys of `df` several times. If the rows that may match an existing key are
        already known, pass them as `updates` to skip those scans.
        """
        if not self.folders:
            return self.overwrite(df, **properties)
        if updates is None:
            updates = (
                df.join(self.read_matching(df), self.key, "left_semi")
                if self.dated_by
                else df
            )
        affected, unchanged = self._rewritten_for(updates)
        return self.publish(
            self.write(unchanged.unionByName(self._conform(self.arrange(df)))),
            affected,
            **properties,
        )

    def merge_draft(
        self, staged: StagedWrite, updates: DataFrame, **properties
    ) -> None:
        """Upsert a staged write without writing its rows again."""
        self._publish_with_kept(staged, *self._rewritten_for(updates), **properties)

    def merge_days(
        self, staged: StagedWrite, days: Collection[date], **properties
    ) -> None:
        """Replace all stored rows for `days` with a staged write, without a join. Rewrites only the affected months."""
        affected = self.folders_holding(
            distinct_dates(self.read_days(days), month_start(self.dated_by))
        )
        unchanged = self.scan(affected).filter(
            F.isnull(self.dated_by) | ~is_in_dates(self.dated_by, days)
        )
        self._publish_with_kept(staged, affected, unchanged, **properties)

    def pack_keys(self, df: DataFrame) -> DataFrame:
        """Encode the keys of `df` for `drop_keys`.

        The days of each month are packed into a bitmask, so the keys of a large update can still be broadcast and
        the unchanged rows aren't shuffled.
        """
        non_date_keys = [
            F.col(name).alias(f"new_{name}")
            for name in self.key
            if name != self.dated_by
        ]
        if not self.dated_by:
            return materialize_if_large(df.select(*non_date_keys))
        by_month = df.groupBy(
            *non_date_keys, month_start(self.dated_by).alias("new_month")
        )
        return materialize_if_large(
            by_month.agg(
                F.bit_or(day_of_month_bitmask(self.dated_by)).alias("new_days")
            )
        )

    def drop_keys(self, df: DataFrame, packed_keys: DataFrame) -> DataFrame:
        """Anti-join `df` against keys encoded by `pack_keys`."""
        join_conditions = [
            F.expr(f"{name} <=> new_{name}")
            for name in self.key
            if name != self.dated_by
        ]
        if self.dated_by:
            join_conditions.append(
                month_start(self.dated_by).eqNullSafe(F.col("new_month"))
            )
            join_conditions.append(
                day_of_month_bitmask(self.dated_by).bitwiseAND(F.col("new_days")) != 0
            )
        return df.join(packed_keys, join_conditions, "left_anti")

    def unused_locations(self) -> list[str]:
        """List old manifests and replaced or orphaned writes, for a retention policy to delete while no job runs."""
        manifests = files.list_matching_names(
            self.spark, f"{self.path}/manifests/*.json"
        )
        data_folders = [
            folder
            for name in files.list_matching_names(self.spark, f"{self.path}/data/*")
            for folder in self._folders_in(f"data/{name}") or [f"data/{name}"]
        ]
        unused = [folder for folder in data_folders if folder not in self.folders]
        return [
            f"{self.path}/{entry}"
            for entry in (*unused, *(f"manifests/{name}" for name in manifests[:-1]))
        ]

    def _rewritten_for(self, updates: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the folders that may contain keys from `updates`, and the unchanged rows in those folders."""
        packed_keys = self.pack_keys(updates)
        affected = self.folders_holding(
            distinct_dates(packed_keys, "new_month") if self.dated_by else None
        )
        return affected, self.drop_keys(self.scan(affected), packed_keys)

    def _publish_with_kept(
        self,
        staged: StagedWrite,
        affected: Collection[str],
        unchanged: DataFrame,
        **properties,
    ) -> None:
        rewritten = self.write(unchanged).folders if affected else {}
        self.publish(
            StagedWrite(self, staged.folders | rewritten), affected, **properties
        )

    def _folders_in(self, write_folder: str) -> Folders:
        if not self.dated_by:
            return {write_folder: None}
        partitions = files.list_matching_names(
            self.spark, f"{self.location(write_folder)}/month=*"
        )
        return {
            f"{write_folder}/{name}": name.removeprefix("month=") for name in partitions
        }

    def _conform(self, df: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        actual_types = {field.name: field.dataType for field in df.schema}
        mismatched = [
            field.simpleString()
            for field in self.schema
            if actual_types.get(field.name) != field.dataType
        ]
        if mismatched:
            raise TypeError(
                f"rows for {self.path} lack the columns {', '.join(mismatched)}"
            )
        return df.selectExpr(*self.schema.names, *notes)
