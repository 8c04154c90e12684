import logging
import math

import pytest

from candlemill import schemas
from candlemill.plans.backfill import backfill
from candlemill.plans.daily import catch_up, daily_load, upsert_latest
from candlemill.plans.inserts import BatchRejectedError, append_strict, insert_if_absent
from candlemill.sources.nifty import create_ticker_universe
from candlemill.storage.warehouse import BRONZE, RUN_LOG
from tests.builders import (
    day,
    make_download_line,
    make_df,
    make_ohlcv,
    make_quote,
    make_raw_bar,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("interpreted")

INVALID_BARS = [
    make_raw_bar("A", None),
    make_raw_bar(None, day(3)),
    make_raw_bar("A" * 21, day(3)),
    make_raw_bar("A", day(3), high=1e8),
]


def make_batch(spark, *bars: dict):
    schema = schemas.build_schema(*schemas.RAW_BARS, arrival=schemas.LONG)
    return make_df(
        spark, schema, (bar | {"arrival": index} for index, bar in enumerate(bars))
    )


def read_closes(warehouse) -> list[tuple]:
    return collect_sorted_tuples(warehouse.read(BRONZE), "symbol", "date", "close")


@pytest.fixture
def universe(spark):
    return create_ticker_universe(spark, ["A.NS", "A.NS", "B.NS", "C.NS"])


@pytest.fixture
def store(spark, warehouse):
    store = warehouse.store()
    append_strict(make_batch(spark, make_raw_bar("A", day(1), 10)), store)
    return store


def test_insert_if_absent_keeps_first_row_per_key(spark, store, warehouse):
    bars = make_batch(
        spark,
        make_raw_bar("A", day(1), 99),
        make_raw_bar("A", day(2), 11),
        make_raw_bar("A", day(2), 12),
    )
    assert [
        insert_if_absent(bars, store, "arrival").rows.count() for _ in range(2)
    ] == [1, 0]
    assert read_closes(warehouse) == [("A", day(1), 10), ("A", day(2), 11)]


@pytest.mark.parametrize("fault", INVALID_BARS)
def test_insert_if_absent_rejects_batch_with_invalid_bar(
    spark, store, warehouse, fault
):
    with pytest.raises(BatchRejectedError):
        insert_if_absent(
            make_batch(spark, make_raw_bar("A", day(2)), fault), store, "arrival"
        )
    assert read_closes(warehouse) == [("A", day(1), 10)]


@pytest.mark.parametrize(
    "fault", [*INVALID_BARS, make_raw_bar("A", day(1)), make_raw_bar("A", day(2))]
)
def test_append_strict_rejects_invalid_bars_and_existing_or_duplicate_keys(
    spark, store, warehouse, fault
):
    with pytest.raises(BatchRejectedError):
        append_strict(make_batch(spark, make_raw_bar("A", day(2)), fault), store)
    assert read_closes(warehouse) == [("A", day(1), 10)]


def test_quality_gate_reports_all_violated_rules(spark, store):
    bars = make_batch(spark, make_raw_bar("A", day(2), high=-1))
    with pytest.raises(BatchRejectedError) as exc_info:
        append_strict(bars, store, gate=True)
    assert exc_info.value.violations == {"positive_prices": 1, "high_low": 1}
    assert append_strict(bars, store).rows.count() == 1


def test_backfill_rejects_downloads_conflicting_with_earlier_valid_ones_even_on_rerun(
    spark, universe, warehouse
):
    lines = [
        make_download_line(0, day(1), A=make_ohlcv(1, open=0)),
        make_download_line(1, day(1), A=make_ohlcv(2)),
        make_download_line(2, day(1), A=make_ohlcv(3), B=make_ohlcv(3)),
        make_download_line(3, day(1), B=make_ohlcv(4), C=make_ohlcv(4)),
    ]
    downloads = make_df(spark, schemas.HISTORY_QUOTES, lines)
    first, second = (
        backfill(downloads, universe, warehouse, as_of=day(2)) for _ in range(2)
    )
    assert (first.total_rows, first.failed_rules) == (
        1,
        {"positive_prices": 1, "contested_keys": 2},
    )
    assert (second.total_rows, second.failed_rules) == (
        1,
        first.failed_rules | {"stored_keys": 3},
    )
    assert read_closes(warehouse) == [("A", day(1), 2)]


@pytest.fixture
def feed(spark):
    quotes = [
        # The earlier run takes precedence even though its quote arrived later.
        make_quote(9, day(3), "A.NS", day(2), 11),
        make_quote(1, day(4), "A.NS", day(2), 12),
        make_quote(2, day(4), "B.NS", day(3), math.nan),
        make_quote(2, day(4), "B.NS", day(3), math.nan),
        make_quote(3, day(4), "UNLISTED.NS", day(3), math.inf),
        make_quote(4, day(5), "A.NS", day(4), 13),
        make_quote(5, day(5), "B.NS", day(4), math.inf),
        # On Monday, Friday's bar is three days old and falls outside the lookback window.
        make_quote(6, day(8), "A.NS", day(5), 14),
    ]
    return make_df(spark, schemas.DAILY_QUOTES, quotes)


def assert_feed_is_loaded(warehouse) -> None:
    assert read_closes(warehouse) == [
        ("A", day(1), 10),
        ("A", day(2), 11),
        ("B", day(3), None),
    ]
    assert collect_sorted_tuples(warehouse.read(RUN_LOG), *schemas.RUN_LOG.names) == [
        (day(3), "loaded", 1, 1, 1, 2, 0, True),
        (day(4), "loaded", 3, 2, 1, 3, 0, True),
        (day(5), "failed", 2, 2, 0, 3, 0, True),
        (day(8), "empty", 0, 0, 0, 3, 0, True),
    ]
    assert warehouse.read(BRONZE).selectExpr(
        "count(DISTINCT id)", "count(loaded_at)"
    ).first() == (3, 3)


def test_daily_load_processes_all_runs_in_one_call(
    feed, universe, store, warehouse, caplog
):
    with caplog.at_level(logging.WARNING):
        daily_load(feed, universe, warehouse)
    assert_feed_is_loaded(warehouse)
    assert f"failed runs, which stored nothing: {day(5)}" in caplog.text


def test_daily_load_processes_runs_incrementally(feed, universe, store, warehouse):
    for run_day in (3, 4, 4, 5, 8):
        assert daily_load(feed, universe, warehouse, [day(run_day)]).count() == 1
    assert_feed_is_loaded(warehouse)


@pytest.mark.parametrize("step", [0, 1])
def test_retry_after_failure_does_not_lose_or_duplicate_rows(
    feed, universe, store, warehouse, stopping_at, step
):
    with stopping_at(step):
        daily_load(feed, universe, warehouse)
    daily_load(feed, universe, warehouse)
    assert_feed_is_loaded(warehouse)


def test_day_without_quotes_logs_empty_run_and_creates_store(feed, universe, warehouse):
    assert daily_load(feed, universe, warehouse, [day(20)]).collect() == [
        (day(20), "empty", 0, 0, 0, 0, 0, True)
    ]
    assert warehouse.store().exists


def test_catch_up_inserts_missed_bars_idempotently(feed, universe, warehouse):
    daily_load(feed, universe, warehouse)
    inserted = collect_sorted_tuples(
        catch_up(feed, universe, warehouse), "date", "origin_id", "origin"
    )
    assert inserted == [(day(4), 4, "failed_run"), (day(5), 6, "outside_lookback")]
    assert catch_up(feed, universe, warehouse).isEmpty()


def test_upsert_preserves_id_and_updates_loaded_at(spark, universe, store, warehouse):
    append_strict(
        make_batch(
            spark, make_raw_bar("A", day(2), 11), make_raw_bar("A", day(40), 12)
        ),
        store,
    )
    corrections = [
        make_quote(1, day(9), "A.NS", day(1), 20),
        make_quote(2, day(9), "A.NS", day(1), 21, volume=None),
        make_quote(3, day(9), "A.NS", day(1), -1),
        make_quote(4, day(9), "A.NS", day(2), 11),
        make_quote(5, day(9), "B.NS", day(2)),
    ]
    quotes = make_df(spark, schemas.DAILY_QUOTES, corrections)
    before = store.read().orderBy("symbol", "date").collect()

    after = (
        upsert_latest(quotes, universe, warehouse).orderBy("symbol", "date").collect()
    )
    assert [row.action for row in after] == ["updated", "kept", "kept", "inserted"]
    assert (after[0].id, after[0].close, after[0].volume) == (before[0].id, 21, None)
    assert after[0].loaded_at > before[0].loaded_at
    assert [row[:-1] for row in after[1:3]] == before[1:]
    assert len({row.id for row in after}) == 4

    after_rerun = (
        upsert_latest(quotes, universe, warehouse).orderBy("symbol", "date").collect()
    )
    assert after_rerun == [(*row[:-1], "kept") for row in after]
