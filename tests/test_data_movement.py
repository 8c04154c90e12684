"""Tests for how often jobs shuffle and write full rows. All stocks and prices are synthetic."""

import re
from dataclasses import dataclass, field
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from candlemill import schemas, session
from candlemill.operators import joins, restatements, risk
from candlemill.plans.inserts import append_strict
from candlemill.plans.maintenance import compact_store, compact_table
from candlemill.sources import nifty
from candlemill.storage.scratch import materialize
from candlemill.storage.warehouse import BRONZE, INDICATOR_MART, SECTOR_MART
from tests.builders import (
    day,
    make_df,
    make_raw_bar,
    make_price_series,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("interpreted")

MISSING_DAY = day(40)


@dataclass
class WritePlans:
    """Physical plan nodes captured from all DataFrame writes."""

    steps: list[str] = field(default_factory=list)

    def clear(self) -> None:
        self.steps.clear()

    def shuffles_of(self, column: str) -> list[str]:
        """Return the first partitioning key of each shuffle that includes the given column."""
        exchanges = (
            node
            for node in self.steps
            if ") Exchange" in node and re.search(rf"\b{column}#", node)
        )
        return [re.search(r"partitioning\((\w+)", node)[1] for node in exchanges]


@pytest.fixture(autouse=True)
def large_tables(monkeypatch) -> None:
    """Lower the target bytes per task so that the small test datasets span multiple tasks."""
    monkeypatch.setattr(session, "FILE_BYTES_PER_TASK", 100)


@pytest.fixture
def writes(monkeypatch, capsys) -> WritePlans:
    plans = WritePlans()
    original_save = DataFrameWriter.save

    def explain_and_save(writer, *args, **kwargs) -> None:
        conf = writer._df.sparkSession.conf
        limit_key = "spark.sql.maxPlanStringLength"
        original_limit = conf.get(limit_key)
        conf.unset(limit_key)
        writer._df.explain("formatted")
        conf.set(limit_key, original_limit)
        plans.steps += capsys.readouterr().out.split("\n\n")
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    return plans


def load(warehouse, *bars: dict) -> None:
    append_strict(make_df(warehouse.spark, schemas.RAW_BARS, bars), warehouse.store())


def load_two_months(warehouse) -> None:
    """Load 60 days of bars for three stocks in descending date order, omitting A's bar on MISSING_DAY."""
    rng = Random(0)
    bars = (
        make_raw_bar(symbol, day(n), rng.randint(50, 60))
        for n in range(60, 0, -1)
        for symbol in "CBA"
    )
    load(
        warehouse,
        *(bar for bar in bars if (bar["symbol"], bar["date"]) != ("A", MISSING_DAY)),
    )


def make_sector_map(warehouse):
    return nifty.sector_map(warehouse.spark, [("A", "Letters"), ("B", "Letters")])


def test_compacted_bars_are_sorted_and_delta_encoded(warehouse):
    load_two_months(warehouse)
    compact_store(warehouse)
    for file_uri in warehouse.read(BRONZE).inputFiles():
        parquet_file = pq.ParquetFile(Path(file_uri.removeprefix("file:")))
        keys = [(row["symbol"], row["date"]) for row in parquet_file.read().to_pylist()]
        assert keys == sorted(keys)
        assert (
            "DELTA_BINARY_PACKED"
            in parquet_file.metadata.row_group(0)
            .column(schemas.STORE.names.index("close"))
            .encodings
        )


def test_packed_keys_use_one_row_per_month_and_drop_only_matching_days(
    spark, warehouse
):
    table = warehouse.table(INDICATOR_MART)
    bars = make_price_series(spark, A=range(1, 61), B=[1])
    packed_keys = table.pack_keys(bars.filter("symbol = 'A' AND close NOT IN (30, 32)"))
    assert packed_keys.count() == 2
    assert collect_sorted_tuples(
        table.drop_keys(bars, packed_keys), "symbol", "date"
    ) == [("A", day(30)), ("A", day(32)), ("B", day(1))]


@pytest.mark.parametrize("how", ["left", "full"])
def test_join_by_stock_matches_standard_join_on_duplicate_and_null_keys(spark, how):
    def make_join_input(unmatched_symbol: str, value_column: str):
        keys = [
            ("A", day(1)),
            ("A", day(1)),
            ("A", day(2)),
            ("A", None),
            (None, day(1)),
            (unmatched_symbol, day(1)),
        ]
        bars = make_df(
            spark,
            schemas.RAW_BARS,
            (make_raw_bar(*key, price) for price, key in enumerate(keys)),
        )
        return bars.select(*schemas.BAR_KEY, value_column)

    left = make_join_input("LEFT", "open")
    right = make_join_input("RIGHT", "close")
    assert_same_rows(
        joins.join_by_stock(left, right, how), left.join(right, schemas.BAR_KEY, how)
    )


def test_repair_joins_bars_and_finds_anchors_in_one_shuffle(spark, writes):
    stored = make_price_series(spark, A=[10, 20])
    downloaded = make_price_series(spark, A=[0, 10, 11]).filter("close > 0")
    repaired = materialize(restatements.repair_bars(stored, downloaded), "repaired")
    assert writes.shuffles_of("symbol") == ["symbol"]
    assert collect_sorted_tuples(repaired, "close", "action") == [
        (5, "rescaled"),
        (10, "replaced"),
        (11, "inserted"),
    ]


def test_52_week_range_partition_size_does_not_grow_with_stock_count(
    spark, monkeypatch
):
    def get_max_partition_rows(num_stocks: int) -> int:
        bars = spark.range(num_stocks).selectExpr(
            "DATE '2024-01-01' AS date", "string(id) AS symbol", "10.0 AS close"
        )
        partition_ids = (
            risk.range_52_week(bars)
            .withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
        )
        return max(partition_ids.value_counts().field("counts").to_pylist())

    monkeypatch.setattr(session, "FILE_BYTES_PER_TASK", 8_000)
    num_stocks = 500 * spark.sparkContext.defaultParallelism
    assert get_max_partition_rows(4 * num_stocks) < 1.5 * get_max_partition_rows(
        num_stocks
    )
