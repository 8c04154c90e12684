"""Test each stream across multiple micro-batches, with replayed rows, a mid-batch failure and restarts."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pytest

from candlemill import schemas
from candlemill.operators.normalize import get_valid_quotes
from candlemill.queries.expected import expected_sql
from candlemill.sources.nifty import create_ticker_universe
from candlemill.sources.tables import DAILY_LIST, Inputs
from candlemill.storage import warehouse as tables
from candlemill.streaming import boards, ingest, monitors
from tests.builders import day, make_df, make_quote, collect_sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.odd_market import odd_market, write_rows, write_tables

pytestmark = pytest.mark.usefixtures("interpreted")


def listed_feed(inputs: Inputs) -> tuple:
    return inputs.quote_stream(files_per_batch=1), inputs.universe(DAILY_LIST)


def whole_feed(inputs: Inputs) -> tuple:
    return (inputs.quote_stream(files_per_batch=1),)


def stored_bars(inputs: Inputs) -> tuple:
    return inputs.bronze_stream(files_per_batch=1), inputs.sector_map()


@dataclass(frozen=True)
class StreamCase:
    start: Callable
    sources: Callable[[Inputs], tuple]
    table: str
    writes_per_batch: int
    needs_order: bool = False


CASES = {
    "ingest_stream": StreamCase(
        ingest.ingest_stream, listed_feed, tables.BRONZE, 2, needs_order=True
    ),
    "stream_indicators": StreamCase(
        ingest.stream_indicators,
        listed_feed,
        tables.INDICATOR_MART,
        4,
        needs_order=True,
    ),
    "stream_rsi_alerts": StreamCase(
        monitors.stream_rsi_alerts, listed_feed, tables.RSI_ALERTS, 2, needs_order=True
    ),
    "stream_latest_quotes": StreamCase(
        boards.stream_latest_quotes, listed_feed, tables.LATEST_QUOTES, 1
    ),
    "stream_weekly_bars": StreamCase(
        boards.stream_weekly_bars, listed_feed, tables.WEEKLY_BARS, 2
    ),
    "stream_quality_monitor": StreamCase(
        monitors.stream_quality_monitor, whole_feed, tables.FEED_QUALITY, 2
    ),
    "stream_sector_board": StreamCase(
        boards.stream_sector_board, stored_bars, tables.SECTOR_BOARD, 3
    ),
}


def write_input_batch(inputs: Inputs, table: str, rows: list[dict]) -> None:
    input_dir = Path(inputs.path(table))
    batch_number = len(list(input_dir.glob("*"))) + 1
    write_rows(input_dir / f"{batch_number}.parquet", table, rows)
    os.utime(input_dir / f"{batch_number}.parquet", (batch_number, batch_number))


def assert_table_holds(warehouse, table: str, query: str, data_dir: str) -> None:
    expected = run_sql(expected_sql(query), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(warehouse.read(table).select(*expected.schema.names), expected)


@pytest.fixture
def inputs(spark, tmp_path, warehouse, odd_dir) -> Inputs:
    warehouse.store().copy_from(Inputs(spark, odd_dir).path(tables.BRONZE))
    lookup_tables = {
        name: odd_market()[name] for name in ("ticker_universe", "sector_map")
    }
    return Inputs(spark, write_tables(tmp_path / "inputs", lookup_tables))


@pytest.mark.parametrize("name", CASES)
def test_stream_output_is_unaffected_by_batching_replays_and_restarts(
    inputs, warehouse, odd_dir, stopping_at, name
):
    case = CASES[name]
    source_table = tables.BRONZE if case.sources is stored_bars else "daily_quotes"
    rows = odd_market()[source_table]
    rows = rows if case.needs_order else Random(0).sample(rows, len(rows))
    first_split = len(rows) // 2
    second_split = len(rows) - 40

    def run_stream() -> None:
        case.start(*case.sources(inputs), warehouse)

    write_input_batch(inputs, source_table, rows[:first_split])
    run_stream()
    write_input_batch(
        inputs, source_table, rows[first_split:second_split] + rows[:first_split:7]
    )
    write_input_batch(
        inputs, source_table, rows[second_split:] + rows[second_split - 3 :]
    )
    with stopping_at(case.writes_per_batch - 1):
        run_stream()
    run_stream()
    assert_table_holds(warehouse, case.table, name, odd_dir)

    paths_before_rerun = sorted(Path(warehouse.root, case.table).rglob("*"))
    run_stream()
    assert sorted(Path(warehouse.root, case.table).rglob("*")) == paths_before_rerun


def test_out_of_order_quotes_are_reported(spark, warehouse, caplog):
    universe = create_ticker_universe(spark, ["A.NS"])
    for batch in ([(9, 1)], [(9, 1), (1, 1), (2, 2), (10, 1)]):
        quotes = make_df(
            spark,
            schemas.DAILY_QUOTES,
            (make_quote(quote_id, day(5), "A.NS", day(n)) for quote_id, n in batch),
        )
        ingest.ingest_batch(quotes, universe, warehouse)
        monitors.update_rsi_alerts(get_valid_quotes(quotes, universe), warehouse)
    assert collect_sorted_tuples(warehouse.read(tables.BRONZE), "origin_id") == [
        (2,),
        (9,),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.QUARANTINE), "quote_id", "reason"
    ) == [(1, "overtaken")]
    assert "2 quotes arrived after quote 9" in caplog.text
