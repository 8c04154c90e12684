"""Helpers for comparing query results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.queries.expected import expected_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`, each a Parquet file or a directory of Parquet files."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats have a tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: {actual.take([row_idx]).to_pylist()} != {expected.take([row_idx]).to_pylist()}"
            )


def load_return_matrix(data_dir: str) -> pd.DataFrame:
    """Load returns as a symbol-by-date matrix, excluding outliers. Symbols are sorted by code point."""
    returns = (
        run_sql(expected_sql("bar_returns"), data_dir)
        .select(["symbol", "date", "move"])
        .to_pandas()
    )
    return (
        returns[returns.move.abs() <= 200_000].pivot(
            index="symbol", columns="date", values="move"
        )
        / 10_000
    )
