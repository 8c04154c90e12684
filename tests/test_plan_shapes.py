"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from candlemill.operators.sectors import compute_sector_performance
from candlemill.queries import dashboard, marts
from candlemill.queries.common import read_indicators
from candlemill.queries.directory import QUERIES
from candlemill.sources.tables import Inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "average_true_range",
        "band_breakouts",
        "daily_metrics",
        "ma_crossovers",
        "macd",
        "range_52_week",
        "risk_summary",
        "rsi_components",
        "signal_episodes",
        "smoothed_rsi",
        "stochastic_oscillator",
        "trend_period_sweep",
        "volume_flow",
    ],
)
def test_per_symbol_query_has_one_shuffle_and_no_joins_or_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert shuffle_keys(plan) == ["symbol"]
    assert not re.search("Python|Arrow|Pandas|Join|SinglePartition", plan)


def test_indicator_pipeline_has_one_shuffle_and_one_sort(spark, sample_dir, plan_of):
    plan = plan_of(read_indicators(spark, sample_dir))
    assert shuffle_keys(plan) == ["symbol"]
    assert len(re.findall(r"\(\d+\) Sort\b", plan)) == 1


def test_sector_mart_shuffles_full_rows_once_by_date_and_slice(
    spark, sample_dir, plan_of
):
    indicators = marts.technical_indicators(spark, sample_dir)
    plan = plan_of(
        compute_sector_performance(indicators, Inputs(spark, sample_dir).sector_map())
    )
    [full_row_exchange] = (
        node
        for node in plan.split("\n\n")
        if ") Exchange" in node and "bb_upper" in node
    )
    assert shuffle_keys(full_row_exchange)[0].startswith("date, slice, ")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.price_history(spark, sample_dir, symbol="ANY"))
    pushed_filters, read_schema = (
        re.search(f"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "EqualTo(symbol,ANY)" in pushed_filters
        and "GreaterThan(close,0" in pushed_filters
    )
    assert not re.search("open|volume|loaded_at", read_schema)


@pytest.mark.parametrize("name", ["filled_price_panel", "correlated_pairs"])
def test_query_avoids_cartesian_and_nested_loop_joins(spark, sample_dir, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan_of(QUERIES[name](spark, sample_dir))
    )


def test_top_gainers_avoids_full_sort(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(dashboard.top_gainers(spark, sample_dir))
