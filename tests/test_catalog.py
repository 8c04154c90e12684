"""Tests for the tables and views registered in the Spark SQL catalog."""

import pytest

from candlemill import schemas
from candlemill.plans.incremental import update_indicator_mart
from candlemill.plans.inserts import append_strict
from candlemill.queries.expected import expected_sql
from candlemill.queries.marts import first_time_build
from candlemill.sources.tables import Inputs
from candlemill.storage import catalog
from candlemill.storage.catalog import METRICS_VIEW, STAGING_VIEW
from candlemill.storage.warehouse import BRONZE, INDICATOR_MART, Warehouse
from tests.builders import day, make_df, make_raw_bar
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("interpreted")


def load(warehouse: Warehouse, day_number: int) -> None:
    append_strict(
        make_df(
            warehouse.spark, schemas.RAW_BARS, [make_raw_bar("A", day(day_number))]
        ),
        warehouse.store(),
    )


@pytest.mark.parametrize(("tables", "order"), [("odd_dir", 1), ("sample_dir", -1)])
def test_persistent_views_match_reference_queries(
    spark, warehouse, request, tables, order
):
    data_dir = request.getfixturevalue(tables)
    steps = [
        lambda: warehouse.register("lasting"),
        lambda: warehouse.adopt(Inputs(spark, data_dir).path(BRONZE)),
    ]
    for step in steps[::order]:
        step()
    for view, query in (
        (STAGING_VIEW, "stage_prices"),
        (METRICS_VIEW, "daily_metrics"),
    ):
        assert_same_rows(
            spark.newSession().table(f"lasting.{view}"),
            run_sql(expected_sql(query), data_dir),
        )


def test_register_rejects_managed_table_conflict_and_invalid_database_name(
    spark, warehouse
):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable(f"taken.{BRONZE}")
    with pytest.raises(ValueError, match="isn't an external table"):
        warehouse.register("taken")
    assert spark.table(f"taken.{BRONZE}").count() == 3
    with pytest.raises(ValueError, match="only letters"):
        warehouse.register("../elsewhere")


def test_temporary_warehouse_does_not_leak_databases(spark, odd_dir):
    databases_before = spark.catalog.listDatabases()
    assert not first_time_build(spark, odd_dir).isEmpty()
    assert spark.catalog.listDatabases() == databases_before
