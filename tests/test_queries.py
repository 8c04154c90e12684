"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables.

The edge-case tables are read with broadcasting disabled, so each query takes its code path for large datasets.
"""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from candlemill.queries.directory import QUERIES
from candlemill.queries.expected import expected_sql, has_expected_sql
from tests.builders import create_cluster_like_session
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected tests' queries, run concurrently because jobs this small are mostly idle."""

    def submit_query(name: str, tables: str) -> Future:
        session = (
            create_cluster_like_session(spark)
            if tables == "odd_dir"
            else spark.newSession()
        )
        data_dir = request.getfixturevalue(tables)
        return pool.submit(lambda: QUERIES[name](session, data_dir).toArrow())

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): submit_query(**case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_reference_sql(results, request, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_sql(expected_sql(name), request.getfixturevalue(tables)),
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_expected_sql(name)]
)
def test_query_without_reference_sql_returns_only_finite_numbers(results, name, tables):
    for values in results[name, tables].result().columns:
        assert not pa.types.is_floating(values.type) or all(
            map(math.isfinite, values.drop_null().to_pylist())
        )
