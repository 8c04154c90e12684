"""Connecting the nodes of the links that one task holds."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Sent along with the tasks, this code needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Given the least row that each row is connected to, find the same after linking the rows `a` with the rows `b`."""
    roots = roots.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def first_connected(links: pa.Table) -> pa.Table:
    """For each `node` of links between `a` and `b`: the `lot` and `name` of the connected one whose lot comes first."""
    ends = pa.concat_tables(
        pa.table({"lot": links[f"{end}_lot"], "name": links[end]}) for end in "ab"
    )
    nodes = (
        ends.group_by(["lot", "name"])
        .aggregate([])
        .sort_by([("lot", "ascending"), ("name", "ascending")])
    )
    a, b = (pc.index_in(links[end], nodes["name"]).to_numpy() for end in "ab")
    return nodes.take(merge_components(np.arange(len(nodes)), a, b)).append_column(
        "node", nodes["name"]
    )
