"""Tests for near-duplicate embedding detection, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from candlemill.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_num_passes,
)
from candlemill.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    find_connected_components,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(anchors: np.ndarray, cosines, rng) -> np.ndarray:
    """Sample a random vector with the given cosine similarity to each unit vector in `anchors`."""
    noise = rng.standard_normal(anchors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    return anchors * cosines + l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    ) * np.sqrt(1 - cosines**2)


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(labels))
    ]


def run(spark, vectors: np.ndarray, labels: np.ndarray, **kwargs) -> list[tuple]:
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
    )
    return sorted(map(tuple, find_near_duplicate_vectors(df, **kwargs).collect()))


def test_neighbor_counts_are_exact_for_clusters_larger_than_window(spark, as_at_scale):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.standard_normal((3, 16)))
    tight_cluster = sample_vectors_at_cosine(centroids[[0] * 150], 0.999, rng)
    loose_cluster = sample_vectors_at_cosine(
        centroids[[1] * 120], rng.uniform(0.95, 0.999, 120), rng
    )
    angles = np.arange(20) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    vectors = np.concatenate(
        [
            tight_cluster,
            loose_cluster,
            3 * centroids[[2] * 200],
            chain,
            rng.standard_normal((100, 16)),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    assert run(spark, vectors, labels, window=16, block_size=32) == brute_force_dedup(
        vectors, labels
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.standard_normal((1000, 64)))
    vectors = np.concatenate(
        [
            anchors,
            sample_vectors_at_cosine(anchors, [0.93001] * 500 + [0.92999] * 500, rng),
        ]
    )
    neighbor_counts = np.array(
        [
            row[1]
            for row in run(spark, vectors, np.zeros(2000, int), window=8, recall=0.95)
        ]
    )
    assert neighbor_counts[:500].mean() >= 0.95
    assert not neighbor_counts[500:1000].any()


def test_finds_pairs_in_large_label_group_of_anisotropic_vectors(spark, as_at_scale):
    rng = np.random.default_rng(2)
    direction = l2_normalize(rng.standard_normal((1, 64)))
    anchors = sample_vectors_at_cosine(direction[[0] * 3000], 0.92, rng)
    tight_cluster = sample_vectors_at_cosine(anchors[[0] * 300], 0.9999, rng)
    vectors = np.concatenate(
        [anchors, sample_vectors_at_cosine(anchors[:500], 0.935, rng), tight_cluster]
    )
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    neighbor_counts = np.array(
        [
            row[1]
            for row in run(
                spark, vectors, np.zeros(len(vectors), int), window=8, block_size=256
            )
        ]
    )
    assert (neighbor_counts == expected)[expected > 0].mean() >= 0.99
    assert (neighbor_counts <= expected).all()


def test_num_passes_grows_with_vector_count_at_fixed_recall():
    passes = [
        estimate_num_passes(num_vectors, 256, 0.93, 0.99)
        for num_vectors in (0, 10**4, 10**6, 10**9)
    ]
    assert passes == sorted(set(passes)) and passes[-1] < 100


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        (10 * copy + i, vector, 1)
        for copy in (1, 2)
        for i, vector in enumerate(invalid_vectors)
    ]
    rows += [
        (30, [1, 1], None),
        (31, [1, 1], None),
        (32, [1, 1], 2),
        (33, [1, 1, 0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1, 1], 1),
        (1, [1, 1], 1),
        (None, [1e200, 1e200], 1),
        (2, [1e-200, 1e-200], 1),
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    ).collect()
    expected_duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(
        expected_singletons + expected_duplicates, key=str
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, [])).collect() == []
    )
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, []), threshold=1.5)


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert sorted(
        map(tuple, embedding_duplicates(spark, sample_dir).collect())
    ) == brute_force_dedup(vectors, labels)
