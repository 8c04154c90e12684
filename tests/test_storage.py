from datetime import date
from pathlib import Path

import pytest

from candlemill import schemas
from candlemill.plans.inserts import append_strict
from candlemill.plans.maintenance import CompactionError, compact_store
from candlemill.sources.tables import Inputs
from candlemill.storage import scratch
from candlemill.storage.table import ConcurrentWriteError, Table
from candlemill.storage.warehouse import BRONZE
from tests.builders import (
    day,
    make_df,
    make_raw_bar,
    make_price_series,
    make_stored_bar,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("interpreted")


def open_table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "bars"), schemas.BARS, schemas.BAR_KEY, "date")


def test_written_rows_are_not_visible_until_published(spark, tmp_path):
    table = open_table(spark, tmp_path)
    staged_write = table.write(make_price_series(spark, A=[1]))
    assert not open_table(spark, tmp_path).exists
    assert len(table.unused_locations()) == 1
    table.publish(staged_write)
    assert open_table(spark, tmp_path).read().count() == 1
    assert table.unused_locations() == []


def test_reader_keeps_snapshot_after_overwrite(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(make_price_series(spark, OLD=[1]))
    snapshot = table.read()
    table.overwrite(make_price_series(spark, NEW=[1]))
    assert (
        collect_sorted_tuples(snapshot, "symbol"),
        collect_sorted_tuples(table.read(), "symbol"),
    ) == ([("OLD",)], [("NEW",)])


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    second_writer = open_table(spark, tmp_path)
    first_writer.append(make_price_series(spark, A=[1]))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(make_price_series(spark, A=[2]))


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(TypeError, match="close:decimal"):
        open_table(spark, tmp_path).append(make_df(spark, schemas.RAW_BARS, []))


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    february = [date(2024, 2, 1)]
    table.append(
        make_df(
            spark, schemas.BARS, [make_stored_bar("A", day(n), 1) for n in (1, 2, 40)]
        )
    )
    february_files = table.read(february).inputFiles()
    table.merge(make_price_series(spark, A=[5]))
    assert collect_sorted_tuples(table.read(), "date", "close") == [
        (day(1), 5),
        (day(2), 1),
        (day(40), 1),
    ]
    assert table.read(february).inputFiles() == february_files
    assert [Path(location).name for location in table.unused_locations()] == [
        "month=2024-01-01",
        "0000000001.json",
    ]


def test_small_batch_is_matched_without_shuffling_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1000)
    table = open_table(session, tmp_path)
    table.append(make_price_series(session, A=[1] * 100, B=[2] * 100))
    matched_df = table.read_matching(
        make_price_series(session, B=[3, 3], C=[3]), "close"
    )
    assert collect_sorted_tuples(matched_df, *matched_df.columns) == [
        (day(1), "B", 2),
        (day(2), "B", 2),
    ]
    assert len(matched_df.inputFiles()) == 1


def test_store_can_be_initialized_from_date_partitioned_table(
    spark, warehouse, odd_dir, tmp_path
):
    bronze = Inputs(spark, odd_dir).bronze().filter("date > '2024-12-26'")
    bronze.write.partitionBy("date").parquet(str(tmp_path / "existing"))
    assert_same_rows(
        warehouse.store()
        .copy_from(str(tmp_path / "existing"))
        .read()
        .select(*bronze.columns),
        bronze,
    )


@pytest.fixture
def fragmented(spark, warehouse, odd_dir):
    store = warehouse.store().copy_from(f"{odd_dir}/{BRONZE}.parquet")
    for n in (1, 2):
        append_strict(
            make_df(spark, schemas.RAW_BARS, [make_raw_bar("NEW", day(n))]), store
        )
    return store


def test_compaction_writes_one_file_per_month_and_preserves_data(
    fragmented, warehouse, odd_dir
):
    source = Path(odd_dir, f"{BRONZE}.parquet")
    original_bytes = source.read_bytes()
    assert (
        compact_store(warehouse).count()
        == len(warehouse.read(BRONZE).inputFiles())
        == 6
    )
    assert_same_rows(warehouse.read(BRONZE), fragmented.read())
    assert source.read_bytes() == original_bytes


def test_compaction_keeps_original_files_on_data_mismatch(
    fragmented, warehouse, monkeypatch
):
    original_write = Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df: original_write(table, df.withColumn("open", df.low)),
    )
    with pytest.raises(CompactionError):
        compact_store(warehouse)
    assert warehouse.store().folders == fragmented.folders


def test_scratch_dir_is_created_under_session_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, name, default=None: str(tmp_path)
    )
    assert Path(scratch.create_scratch_dir(spark, "rows")).parent == tmp_path


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    unscoped_dir = Path(scratch.create_scratch_dir(spark, "rows").removeprefix("file:"))
    with scratch.scratch_scope():
        scoped_dir = Path(
            scratch.create_scratch_dir(spark, "rows").removeprefix("file:")
        )
        assert scoped_dir.exists()
    assert (unscoped_dir.exists(), scoped_dir.exists()) == (True, False)


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.create_scratch_dir(spark, "rows")
