"""Scratch tables in the cluster's shared checkpoint directory, used to truncate lineage."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import NumericType

from candlemill.session import fits_broadcast
from candlemill.storage.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="candlemill-", ignore_cleanup_errors=True)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _local_root().name


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a folder in the shared checkpoint directory, deleted when its `scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, _checkpoint_root(spark), prefix)
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created by a block or decorated job. Its result must not depend on them."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for numeric columns, whose values rarely repeat."""
    num_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return rows.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{name}": False for name in num_cols}
    )


def dense_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for large bar tables, using bit-packed delta encoding and zstd compression.

    Avoid it for lookup tables: their file sizes would underestimate the cost of broadcasting them.
    """
    return (
        parquet_writer(rows)
        .option("parquet.writer.version", "v2")
        .option("compression", "zstd")
    )


def materialize(
    rows: DataFrame,
    prefix: str,
    writer_factory: Callable[[DataFrame], DataFrameWriter] = parquet_writer,
) -> DataFrame:
    """Compute `rows` once, write them to shared scratch storage and read them back.

    The result survives executor loss, and downstream joins can be planned from its size on disk.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, prefix)}/rows"
    writer_factory(rows).save(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for an accurate size estimate, unless Spark already considers them small enough to broadcast.

    Spark estimates an aggregate or filter to be as large as its input, however few rows it returns.
    """
    return rows if fits_broadcast(rows) else materialize(rows, "measured")
