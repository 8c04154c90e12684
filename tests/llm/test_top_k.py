"""Tests for block-max top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from candlemill.llm.block_max import LEAST_SCORE, Segment
from candlemill.llm.expected import TOP_NEIGHBOURS_SQL
from candlemill.llm.queries import top_neighbours
from candlemill.llm.top_k import build_index, quantize, search, estimate_segment_scores
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, weights array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in sorted(query_ids):
        scores = [
            (-math.sumprod(*zip((0, 0), *zip(vectors[query_id], vector))), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return hits


@pytest.mark.parametrize(
    "magnitude",
    [2, 10**5, 5 * 10**8],
    ids=["many_ties", "beyond_floats", "beyond_doubles"],
)
def test_search_is_exact_across_blocks_segments_and_batches(spark, magnitude):
    rng = np.random.default_rng(0)
    vectors = dict(
        zip(
            rng.permutation(300).tolist(),
            rng.integers(-magnitude, magnitude, (300, 4)).tolist(),
        )
    )
    vectors_df = table(spark, VECTOR_SCHEMA, vectors.items())
    hits_df = search(
        build_index(vectors_df, block_size=7, segment_blocks=10),
        vectors_df.filter("vec_id % 3 = 0"),
        k=5,
        batch_size=80,
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        vectors, range(0, 300, 3), 5
    )


def make_clustered_vectors(seed: int, shuffle: bool) -> np.ndarray:
    """Generate 1,000 vectors in 40 tight clusters."""
    rng = np.random.default_rng(seed)
    weights = np.repeat(rng.integers(-50, 50, (40, 16)), 25, axis=0) + rng.integers(
        -2, 3, (1000, 16)
    )
    return rng.permutation(weights) if shuffle else weights


@pytest.mark.parametrize(
    "shuffle", [False, True], ids=["ids_by_cluster", "ids_at_random"]
)
def test_most_blocks_are_pruned_for_clustered_vectors(spark, shuffle):
    weights = make_clustered_vectors(0, shuffle)
    vectors = dict(enumerate(weights.tolist()))
    segment = Segment.read(
        build_index(
            table(spark, VECTOR_SCHEMA, vectors.items()), block_size=25
        ).toArrow()
    )
    hits = segment.hits(
        np.arange(0, 1000, 20),
        weights[::20],
        np.full(50, LEAST_SCORE),
        k=10,
        skip_own=True,
    )
    assert hits["vec_id"].to_pylist() == [
        hit[2] for hit in brute_force_top_k(vectors, range(0, 1000, 20), 10)
    ]
    assert segment.blocks_scored < 0.1 * 50 * 40


def test_most_segments_can_be_pruned_for_clustered_vectors(spark):
    vectors = dict(enumerate(make_clustered_vectors(1, shuffle=True).tolist()))
    vectors_df = table(spark, VECTOR_SCHEMA, vectors.items())
    index_df = build_index(vectors_df, block_size=4, segment_blocks=3)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force_top_k(vectors, range(0, 1000, 20), 5)
    assert sorted(map(tuple, search(index_df, queries_df, k=5).collect())) == expected

    kth_scores = {query_id: score for query_id, rank, _, score in expected if rank == 5}
    estimates = estimate_segment_scores(
        index_df, queries_df.withColumnRenamed("vec_id", "query_id"), batch_size=20
    ).collect()
    assert len(estimates) == 50 * 84
    assert sum(row.bound >= kth_scores[row.query_id] for row in estimates) < 0.2 * len(
        estimates
    )


def test_breaks_ties_by_id_for_heavily_duplicated_vector(spark, as_at_scale):
    rng = np.random.default_rng(2)
    vectors = {
        vec_id: [9, 9, -9] if vec_id % 3 == 0 else rng.integers(-9, 9, 3).tolist()
        for vec_id in range(-60, 60)
    }
    vectors_df = table(spark, VECTOR_SCHEMA, vectors.items())
    hits_df = search(
        build_index(vectors_df, block_size=4, segment_blocks=3),
        vectors_df,
        k=6,
        batch_size=16,
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        vectors, vectors, 6
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, [1, None]),
        (3, [math.nan, 1]),
        (4, [-math.inf]),
        (None, [9, 9]),
        (5, []),
        (6, [-0.01]),
    ]
    rows += [(7, [1, 2]), (7, [1, 2]), (7, [3, 0]), (8, [0.5, 0.5, 0.5])]
    vectors_df = table(spark, "vec_id long, embedding array<float>", rows).withColumn(
        "weights", quantize("embedding")
    )
    vectors_df = with_conflicting_columns(vectors_df)
    valid_vectors = {5: [], 6: [-1], 7: [64, 128], 8: [32, 32, 32]}
    assert sorted(
        map(tuple, search(build_index(vectors_df), vectors_df).collect())
    ) == brute_force_top_k(valid_vectors, valid_vectors, 20)


def test_allows_self_match_and_clamps_scores_to_int64(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [2**60 + 1]), (2, [3])])
    hits_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), skip_own=False
    )
    assert sorted(hits_df.collect()) == [(1, 1, 1, 2**63 - 1), (1, 2, 2, 3 * 2**60 + 3)]


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        search(build_index(empty_df), vectors_df).collect()
        == search(build_index(vectors_df), empty_df).collect()
        == []
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        top_neighbours(spark, sample_dir), run_sql(TOP_NEIGHBOURS_SQL, sample_dir)
    )
