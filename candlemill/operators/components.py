"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions import graphs
from candlemill.operators.joins import join_lookup
from candlemill.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in a two-column edge list with its connected `component`.

    Each step randomly partitions the edges into blocks of about `edges_per_task`. Every node is replaced by the first
    node, in a new random order, that it is connected to within any block, and self-loops are dropped. This shrinks any
    graph by a constant factor, so the number of steps is logarithmic. Each step is materialized to shared storage, so
    losing an executor costs at most one step.
    """
    edges = edges.toDF("a", "b")
    mappings, num_edges = [], edges.count()
    while num_edges or not mappings:
        mapping = materialize(
            _contract_edges(
                edges, math.ceil(num_edges / edges_per_task) or 1, len(mappings)
            ),
            "contraction",
        )
        mappings.append(mapping)
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).filter("a != b")
        edges = materialize(
            relabeled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "links",
        )
        num_edges = edges.count()

    # Compose the mappings in reverse order, because the later ones are smaller.
    components = mappings.pop()
    while mappings:
        components = materialize(
            _relabel_nodes(mappings.pop(), "component", components), "components"
        )
    return components


def _contract_edges(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Run one contraction step, mapping each `node` to the `component` that replaces it."""
    hashed = edges.withColumns(
        {f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    by_block = hashed.withColumn(
        "block", F.pmod(F.xxhash64("a_lot", "b_lot"), F.lit(num_blocks))
    ).groupBy("block")
    node_type = edges.schema["a"].dataType
    roots = by_block.applyInArrow(
        graphs.first_connected,
        schemas.build_schema(lot=schemas.LONG, name=node_type, node=node_type),
    )
    return roots.groupBy("node").agg(F.expr("min(struct(lot, name)).name AS component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component in `mapping`, leaving unmapped nodes unchanged."""
    joined = join_lookup(df, mapping.toDF(column, "replacement"), [column], "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).drop(
        "replacement"
    )
