"""Market factor estimation using the leading singular vector of the daily returns matrix."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions import matrices
from candlemill.functions.exact import TICKS_PER_UNIT
from candlemill.operators.comovement import build_return_vectors
from candlemill.operators.joins import join_calendar
from candlemill.session import create_literal_df
from candlemill.storage.scratch import materialize

BASIS_WIDTH = 512

_FACTOR_SCHEMA = schemas.build_schema(day=schemas.LONG, weight=schemas.DOUBLE)
_MAX_BASIS_CELLS = 2**22
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200


def compute_market_factor(
    returns: DataFrame, basis_width: int = BASIS_WIDTH
) -> DataFrame:
    """Compute each stock's factor loading and the share of its squared returns that the factor explains.

    Missing days count as 0 and returns are not centred. The factor has unit norm, and its sign is chosen so that the
    sum of the loadings is non-negative.
    """
    vectors = materialize(build_return_vectors(returns, least_days=1), "return-vectors")
    daily_returns = vectors.selectExpr(
        "symbol", "inline(arrays_zip(days, ticks)) AS (day, ticks)"
    ).selectExpr("symbol", "day", f"ticks / {TICKS_PER_UNIT} AS move")
    daily_totals = dict(sorted(daily_returns.groupBy("day").sum("move").collect()))
    weights = (
        _compute_leading_eigenvector(vectors, np.array(list(daily_totals)), basis_width)
        if daily_totals
        else np.empty(0)
    )
    weights = weights if weights @ list(daily_totals.values()) >= 0 else -weights

    factor = create_literal_df(
        returns.sparkSession, zip(daily_totals, weights), _FACTOR_SCHEMA
    )
    return (
        join_calendar(daily_returns, factor, "day")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS return_count"),
            F.expr("sum(move * weight) AS loading"),
            F.expr(
                "try_divide(pow(sum(move * weight), 2), sum(move * move)) AS explained_share"
            ),
        )
    )


def _compute_leading_eigenvector(
    vectors: DataFrame, days: np.ndarray, basis_width: int
) -> np.ndarray:
    """Run subspace iteration on the Gram matrix. With one basis column per day, a single iteration is exact."""
    width = min(len(days), basis_width, _MAX_BASIS_CELLS // len(days))
    product = np.random.default_rng(0).standard_normal((len(days), width))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = _gram_product(vectors, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        residual = (product - eigenvalues[-1] * basis) @ eigenvectors[:, -1]
        if np.linalg.norm(residual) <= _TOLERANCE * eigenvalues[-1]:
            return basis @ eigenvectors[:, -1]
    raise ArithmeticError(
        f"no factor stood out after {_MAX_ITERATIONS} passes; use a wider basis"
    )


def _gram_product(
    vectors: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `returns.T @ returns @ basis` on the executors, collecting only one row per day."""
    partial_products = vectors.select("days", "ticks").mapInArrow(
        lambda batches: matrices.partial_gram_product(batches, days, basis),
        "day bigint, product array<double>",
    )
    rows = (
        partial_products.groupBy("day")
        .agg(Summarizer.sum(array_to_vector(F.col("product"))))
        .collect()
    )
    return np.array(
        [product.toArray() for _, product in sorted(rows, key=lambda row: row.day)]
    )
