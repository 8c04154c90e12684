import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlemill import cli
from candlemill.queries.expected import expected_sql
from tests.comparison import assert_same_rows, run_sql
from tests.odd_market import odd_market

pytestmark = pytest.mark.usefixtures("interpreted")


@pytest.fixture
def run(spark, odd_dir, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(
        [*command.split(), "--inputs", odd_dir, "--warehouse", warehouse.root]
    )


def test_marts_are_stale_after_loads_until_updated(run, capsys):
    jobs = [
        "adopt",
        "end-of-day --as-of 2025-01-03",
        "load-files",
        "check",
        "update",
        "check",
    ]
    assert [run(job) for job in jobs] == [0, 0, 0, 1, 0, 0]
    for job, expected_text in [
        ("report top_gainers", "2025-01-03"),
        ("list-unused", "mart_sector_performance/data/"),
    ]:
        capsys.readouterr()
        assert run(job) == 0
        assert expected_text in capsys.readouterr().out


def test_trains_model_on_new_warehouse_and_reloads_it_to_forecast(
    run, tmp_path, capsys
):
    assert run("first-build --as-of 2025-01-02 --database from_command_line") == 0
    assert run(f"train volatility {tmp_path}/model") == 0
    assert run(f"forecast volatility {tmp_path}/model --as-of 2025-01-01") == 0
    assert "2025-01-01" in capsys.readouterr().out


def test_failed_run_returns_nonzero_exit_code(run):
    assert run("daily-load --run-days 2025-01-15") == 1


def test_stream_ingests_into_adopted_bronze_table(spark, run, odd_dir, tmp_path):
    for job in (
        "adopt",
        "stream ingest",
        "compact",
        "compact --table quarantined_quotes",
    ):
        assert run(job) == 0
    assert run(f"show bronze_stock_prices --output {tmp_path}/out") == 0
    expected = run_sql(expected_sql("ingest_stream"), odd_dir)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select(*expected.schema.names), expected
    )


def test_runs_query_by_name(run, capsys):
    assert run("query universe_drift") == 0
    assert "SILENT" in capsys.readouterr().out


def test_backfills_wide_frames_from_json_lines_and_parquet(spark, run, tmp_path):
    # The frames are synthetic test data.
    bar = {"Open": 1.0, "High": 2.0, "Low": 1.0, "Close": 2.0, "Volume": 9.0}
    universe = odd_market()["ticker_universe"]
    ticker_a, ticker_b, ticker_c, *_ = sorted(
        {row["ticker"] for row in universe if row["list_name"] == "backfill"}, key=len
    )
    records = {
        1: {"Date": "2024-12-30", ticker_a: bar, ticker_b: None},
        2: {"Date": None, ticker_c: bar},
    }
    for download_id, record in records.items():
        (tmp_path / f"frames/download_id={download_id}").mkdir(parents=True)
        (tmp_path / f"frames/download_id={download_id}/frame.json").write_text(
            json.dumps(record)
        )
    pq.write_table(
        pa.table({"Date": [date(2024, 12, 31)], ticker_b: [bar]}),
        tmp_path / "frame.parquet",
    )

    def run_backfill(frames_path: str) -> dict:
        assert (
            run(
                f"backfill-frames {tmp_path}/{frames_path} --as-of 2025-01-02 --output {tmp_path}/out/{frames_path}"
            )
            == 0
        )
        status_df = spark.read.parquet(f"{tmp_path}/out/{frames_path}").filter(
            "status != 'absent'"
        )
        return dict(status_df.select("ticker", "status").collect())

    assert run_backfill("frames") == {
        ticker_a: "loaded",
        ticker_b: "no_data",
        ticker_c: "refused",
    }
    assert run_backfill("frame.parquet") == {ticker_b: "loaded"}


def test_check_passes_after_daily_file_load_and_repair(run):
    assert [
        run(job)
        for job in ("adopt", "daily-files", "repair --as-of 2025-01-02", "check")
    ] == [0] * 4
