"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.session import create_literal_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "copies",
    "copy",
    "target",
    "digest",
    "content",
    "node",
    "class",
    "lines",
    "cut",
    "site",
    "score",
    "spans",
    "findings",
    "start",
    "host",
    "template",
    "segment",
    "position",
    "range",
    "group",
    "a.b",
    "rows",
)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(
        spark,
        "doc_id long, text string, source string",
        [(*row, "web")[:3] for row in rows],
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(row, *overwritten: str) -> None:
    assert [name for name in CONFLICTING_COLUMNS if row[name] != "mine"] == [
        name for name in CONFLICTING_COLUMNS if name in overwritten
    ]


def words(count: int, seed: int) -> list[str]:
    """Generate random words that are unlikely to contain duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8)))
        for _ in range(count)
    ]


def make_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
