import math
from datetime import date

import pytest

from candlemill.queries.expected import expected_sql
from candlemill.queries.market import approx_return_quantiles
from tests.comparison import run_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_returns_within_one_percent_rank_error(
    spark, data_dir
):
    groups = run_sql(expected_sql("sorted_monthly_returns"), data_dir).to_pylist()
    returns_by_group = {
        (group["sector"], group["month"]): group["returns"] for group in groups
    }
    estimates = approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(returns_by_group)
    for sector, month, count, *quantiles in estimates:
        returns = returns_by_group[sector, month]
        assert count == len(returns)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert value in returns[max(min_rank - 1, 0) : max_rank]
