"""Tests for joins and ranking with skewed keys and tables too large to broadcast."""

import statistics
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.joins import join_lookup
from candlemill.operators.ranking import compute_lower_median, with_position, with_rank
from candlemill.queries.directory import QUERIES
from tests.builders import day, create_cluster_like_session
from tests.comparison import assert_same_rows


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame with 90% of rows in one group and 50% of all rows sharing one value."""
    value_expr = (
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 13 = 0 THEN NULL ELSE hash(id) % 700 END"
    )
    df = create_cluster_like_session(spark).range(0, 20_000, 1, 8)
    return df.selectExpr("id", "id % 10 = 3 AS side", f"{value_expr} AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_lookup_with_hot_keys_matches_standard_join(skewed, how):
    lookup_df = skewed.sparkSession.range(-50, 300).selectExpr(
        "CAST(id AS int) AS value", "id * 2 AS doubled"
    )
    expected_df = skewed.join(lookup_df, "value", how)
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["value"], how).select(*expected_df.columns),
        expected_df,
    )


def test_join_lookup_keeps_hot_key_distributed_across_partitions(skewed):
    joined_df = join_lookup(
        skewed, skewed.select("value").distinct(), ["value"], match_nulls=True
    )
    assert joined_df.count() == skewed.count()
    assert largest_task_share(joined_df) < 0.3


def test_ranks_are_exact_with_skewed_group_split_across_partitions(skewed):
    ranked_df = with_rank(skewed, ["side"], "value", "rank", spread_by="id")
    expected_rank = (
        F.rank()
        .over(Window.partitionBy("side").orderBy(F.desc_nulls_last("value")))
        .cast("long")
    )
    assert_same_rows(ranked_df, skewed.withColumn("rank", expected_rank))
    assert largest_task_share(ranked_df) < 0.4


def test_positions_are_exact(skewed):
    window = Window.partitionBy("side")
    expected_columns = {
        "group_rows": F.count("*").over(window),
        "position": F.row_number().over(window.orderBy("value", "id")).cast("long"),
    }
    assert_same_rows(
        with_position(skewed, ["side"], ["value", "id"]),
        skewed.withColumns(expected_columns),
    )


def test_medians_are_exact(skewed):
    rows = skewed.dropna().collect()
    expected = {
        side: statistics.median_low(row.value for row in rows if row.side == side)
        for side in (False, True)
    }
    assert dict(compute_lower_median(skewed, ["side"], "value").collect()) == expected
