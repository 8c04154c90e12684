from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from candlemill import schemas
from candlemill.functions import matrices
from candlemill.operators.comovement import (
    find_comovement_groups,
    correlated_pairs,
    find_similar_stocks,
)
from candlemill.operators.components import connected_components
from candlemill.queries.market import approx_similar_stocks
from candlemill.session import create_literal_df
from candlemill.sources.nifty import sector_map
from tests.builders import day, make_returns_df
from tests.comparison import load_return_matrix


def make_correlated_returns(num_stocks: int, group_size: int) -> pd.DataFrame:
    """Generate returns for groups of correlated stocks, with missing values, a constant series, a duplicate and a short history."""
    rng = np.random.default_rng(0)
    group_factors = rng.normal(size=(num_stocks // group_size, 90)).repeat(
        group_size, axis=0
    )
    values = (group_factors + 0.55 * rng.normal(size=group_factors.shape)).round(4)
    values[rng.random(values.shape) < 0.04] = np.nan
    values[0], values[2], values[3, 59:] = 0.1, values[1], np.nan
    return pd.DataFrame(
        values, [f"S{i:04}" for i in range(num_stocks)], [day(n) for n in range(90)]
    )


def assert_peers_found(
    actual: pd.DataFrame, matrix: pd.DataFrame, least_recall: float
) -> None:
    vectors = matrix[
        (matrix.count(axis=1) >= 60) & matrix.fillna(0).any(axis=1)
    ].fillna(0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = (unit_vectors @ unit_vectors.T).round(12)
    expected_pairs = {
        (a, b)
        for a, row in cosines.iterrows()
        for b in row[row >= 0.7].drop(a).nlargest(5).index
    }
    pairs = list(zip(actual.symbol, actual.peer))
    assert len(expected_pairs & set(pairs)) >= least_recall * len(expected_pairs) > 0
    assert list(actual.similarity) == pytest.approx(
        [cosines.at[pair] for pair in pairs], abs=1e-9
    )
    assert (
        actual.similarity.min() >= 0.7
        and len(set(pairs)) == len(pairs)
        and all(actual.symbol != actual.peer)
    )
    sorted_peers = actual.sort_values(
        ["symbol", "similarity", "peer"], ascending=[True, False, True]
    )
    assert (
        all(sorted_peers.position == sorted_peers.groupby("symbol").cumcount() + 1)
        and actual.position.max() <= 5
    )


@pytest.fixture
def small_pieces(monkeypatch) -> None:
    monkeypatch.setattr(matrices, "_PIECE", 3)


def test_blockwise_correlation_finds_each_correlated_pair_once(spark, small_pieces):
    matrix = make_correlated_returns(60, 6)
    sectors = sector_map(spark, [(symbol, "All") for symbol in matrix.index])
    actual = correlated_pairs(
        make_returns_df(spark, matrix), sectors, block_size=8
    ).collect()
    reference_corr = matrix.T.corr(min_periods=60)
    expected = {
        pair: reference_corr.at[pair]
        for pair in combinations(matrix.index, 2)
        if reference_corr.at[pair] >= 0.8
    }
    assert len(actual) == len(expected) > 10
    assert {
        (row.symbol_a, row.symbol_b): row.correlation for row in actual
    } == pytest.approx(expected, abs=1e-12)


def test_comovement_groups_are_connected_across_blocks(spark, small_pieces):
    matrix = make_correlated_returns(60, 20)
    sectors = sector_map(spark, [(symbol, "All") for symbol in matrix.index])
    actual = find_comovement_groups(
        make_returns_df(spark, matrix), sectors, block_size=8
    )
    adjacency = (matrix.T.corr(min_periods=60) >= 0.8).to_numpy() & ~np.eye(
        len(matrix), dtype=bool
    )
    reachability = np.linalg.matrix_power(
        adjacency | np.eye(len(matrix), dtype=bool), len(matrix)
    )
    assert sorted(actual.collect()) == [
        (symbol, matrix.index[group.argmax()], group.sum(), "All", peers.sum())
        for symbol, group, peers in zip(matrix.index, reachability, adjacency)
        if peers.any()
    ]


def test_similarity_ties_are_broken_by_ascending_symbol(spark):
    matrix = make_correlated_returns(40, 8)
    matrix.iloc[:] = matrix.iloc[1].to_numpy()
    actual = (
        find_similar_stocks(make_returns_df(spark, matrix), block_size=16)
        .toArrow()
        .to_pandas()
    )
    assert_peers_found(actual, matrix, least_recall=1)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_lsh_reaches_90_percent_recall_on_sample_data(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = approx_similar_stocks(spark, data_dir).toArrow().to_pandas()
    assert_peers_found(actual, load_return_matrix(data_dir), least_recall=0.9)


def test_lsh_reaches_95_percent_recall_on_small_groups(spark):
    matrix = make_correlated_returns(640, 8)
    actual = (
        find_similar_stocks(make_returns_df(spark, matrix), block_size=16)
        .toArrow()
        .to_pandas()
    )
    assert_peers_found(actual, matrix, least_recall=0.95)


def test_lsh_reaches_99_percent_recall_on_single_large_group(spark):
    matrix = make_correlated_returns(2000, 2000)
    actual = find_similar_stocks(make_returns_df(spark, matrix)).toArrow().to_pandas()
    assert_peers_found(actual, matrix, least_recall=0.99)


def test_lsh_with_one_long_hash_finds_only_duplicates_even_on_small_input(spark):
    actual = find_similar_stocks(
        make_returns_df(spark, make_correlated_returns(40, 8)), tables=1, bits=60
    )
    assert sorted(actual.select("symbol", "peer").collect()) == [
        ("S0001", "S0002"),
        ("S0002", "S0001"),
    ]


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_of_long_chain_star_and_pair(spark, links_per_task):
    chain = [f"C{i:03}" for i in range(100)]
    star = [f"S{i}" for i in range(30)]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        ("X", "Y"),
        ("Y", "X"),
    ]
    edges = create_literal_df(
        spark, edges, schemas.build_schema(a=schemas.STRING, b=schemas.STRING)
    )
    components = connected_components(edges, links_per_task)
    groups = components.toArrow().to_pandas().groupby("component").node.agg(sorted)
    assert sorted(groups) == [chain, sorted(star), ["X", "Y"]]
