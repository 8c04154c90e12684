from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from random import Random

import pytest

from candlemill import schemas
from candlemill.operators.sectors import compute_sector_performance
from candlemill.operators.staging import stage_prices
from candlemill.plans.daily import daily_load, upsert_latest
from candlemill.plans.incremental import update_indicator_mart, update_sector_mart
from candlemill.plans.inserts import append_strict
from candlemill.plans.maintenance import check_warehouse
from candlemill.sources import nifty
from candlemill.storage.table import Table
from candlemill.storage.warehouse import (
    BAR_RETURNS,
    BRONZE,
    INDICATOR_MART,
    SECTOR_BOARD,
    SECTOR_MART,
)
from candlemill.streaming.boards import update_sector_board
from tests.builders import (
    day,
    to_decimals,
    make_df,
    make_price_series,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("interpreted")

LATE_DAY = day(100)


def load(warehouse, *bars: dict) -> None:
    append_strict(make_df(warehouse.spark, schemas.RAW_BARS, bars), warehouse.store())


def failed_checks(warehouse) -> list[tuple]:
    return collect_sorted_tuples(
        check_warehouse(warehouse).filter("NOT passed"), "rule", "violations"
    )


@contextmanager
def unreadable_before(month: str, *tables: Table) -> Iterator[None]:
    """Temporarily corrupt partitions before `month` and disable auto-broadcast so tables are treated as large."""
    partition_dirs = (
        Path(table.location(name))
        for table in tables
        for name, partition_month in table.folders.items()
        if partition_month < month
    )
    original_contents = {
        file: file.read_bytes()
        for partition_dir in partition_dirs
        for file in partition_dir.glob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    tables[0].spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield
    finally:
        tables[0].spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for file, content in original_contents.items():
            file.write_bytes(content)


@pytest.fixture
def sector_map(spark):
    return nifty.sector_map(spark, [("A", "Letters"), ("B", "Letters")])


def test_sector_board_update_prunes_unneeded_month_partitions(
    spark, warehouse, sector_map
):
    bars = make_price_series(spark, A=range(1, 203)).select(*schemas.BAR_KEY, "close")
    for batch_filter in ("close <= 200", "close = 201"):
        update_sector_board(bars.filter(batch_filter), sector_map, warehouse)
    with unreadable_before("2024-06", warehouse.table(BAR_RETURNS)):
        update_sector_board(bars.filter("close = 202"), sector_map, warehouse)
    assert collect_sorted_tuples(warehouse.read(SECTOR_BOARD), "date", "avg_return")[
        -1
    ] == (day(202), *to_decimals("0.4975"))


def test_incremental_mart_update_requires_initial_full_build(warehouse):
    with pytest.raises(ValueError, match="built in full"):
        update_indicator_mart(warehouse)
