"""Tests for Order MinHash, banded edit distance and near-duplicate clustering, checked against brute force."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from candlemill.llm.order_minhash import (
    OrderMinHash,
    banded_edit_distance,
    count_shared_shingles,
    hash_words,
)
from candlemill.llm.queries import near_duplicates
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    find_connected_components,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)

SEQUENCES = st.lists(st.integers(1, 4), max_size=40)


def edit_distance(a: list, b: list) -> int:
    row, b = np.arange(len(b) + 1), np.array(b)
    for symbol in a:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (b != symbol), row[1:] + 1))
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return row[-1]


def brute_force_duplicates(texts: dict[int, str]) -> dict[int, int]:
    shingles, inverted_index = {}, defaultdict(set)
    for doc_id, text in texts.items():
        tokens = re.findall(r"[^\W_]+", text.lower())
        shingles[doc_id] = [
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, 1))
        ]
        for shingle in shingles[doc_id]:
            inverted_index[shingle].add(doc_id)

    def are_near_duplicates(left_id: int, right_id: int) -> bool:
        a, b = sorted((shingles[left_id], shingles[right_id]), key=len)
        return 5 * sum(map(set(a).__contains__, b)) >= 4 * len(b) and 5 * edit_distance(
            a, b
        ) <= len(b)

    candidate_pairs = {
        pair
        for ids in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(ids), 2)
    }
    return find_connected_components(
        texts, (pair for pair in candidate_pairs if are_near_duplicates(*pair))
    )


def compute_shingles(
    tokens: list[str], minhash: OrderMinHash = OrderMinHash()
) -> np.ndarray:
    return minhash.shingles(*hash_words(pa.array([" ".join(tokens)])))


def apply_random_edits(tokens: list[str], num_edits: int, seed: int) -> list[str]:
    rng, tokens = random.Random(seed), list(tokens)
    for word in words(num_edits, -seed - 1_000_000):
        position = rng.randrange(len(tokens))
        tokens[position : position + 1] = rng.choice(
            [[], [word], [word, tokens[position]]]
        )
    return tokens


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 20))
def test_banded_distance_is_exact_within_band_and_exceeds_band_otherwise(a, b, slack):
    band = abs(len(a) - len(b)) + slack
    assert min(banded_edit_distance(a, b, band), band + 1) == min(
        edit_distance(a, b), band + 1
    )


def test_shared_shingle_count_uses_multiset_intersection():
    shingles = [compute_shingles(["la"] * count) for count in (6, 9, 30)] + [
        compute_shingles(words(9, 0))
    ]
    assert np.triu(count_shared_shingles(shingles), 1).tolist() == [
        [0, 2, 2, 0],
        [0, 0, 5, 0],
        [0] * 4,
        [0] * 4,
    ]


def test_similarity_threshold_is_inclusive():
    tokens, minhash = words(104, 0), OrderMinHash()
    assert minhash.are_near(compute_shingles(tokens), compute_shingles(tokens[:84]))
    assert not minhash.are_near(compute_shingles(tokens), compute_shingles(tokens[:83]))


def test_sketches_are_sensitive_to_shingle_order():
    tokens = words(1000, 0)
    minhash = OrderMinHash(sketches=2000)

    def compute_collision_rate(other_tokens: list[str]) -> float:
        return (
            minhash.sketch(compute_shingles(tokens))
            == minhash.sketch(compute_shingles(other_tokens))
        ).mean()

    assert compute_collision_rate(tokens[:800]) == pytest.approx(0.8**3, abs=0.04)
    # Swapping the halves preserves nearly all shingles, but three sampled ones stay in order only if they share a half.
    assert compute_collision_rate(tokens[500:] + tokens[:500]) == pytest.approx(
        2 * 0.5**3, abs=0.04
    )
    assert not minhash.are_near(
        compute_shingles(tokens), compute_shingles(tokens[500:] + tokens[:500])
    )


def test_clusters_match_brute_force_with_oversized_buckets(spark, as_at_scale):
    original = words(150, 1)
    shared_prefix = words(80, 2)
    edit_chain = [words(120, 3)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    prefixed_texts = [shared_prefix + words(40, 100 + i) for i in range(40)]
    texts = [original] * 80 + [
        apply_random_edits(original, 1 + i % 7, i) for i in range(60)
    ]
    texts += (
        edit_chain
        + prefixed_texts
        + [
            apply_random_edits(tokens, 2, i)
            for i, tokens in enumerate(prefixed_texts[:15])
        ]
    )
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))

    actual = cluster_near_duplicates(
        make_documents(spark, texts.items()), block_size=8
    ).collect()
    expected = brute_force_duplicates(texts)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert all(
        row.class_size == list(expected.values()).count(row.class_id) for row in actual
    )
    assert {row.doc_id for row in actual if row.kept} == set(expected.values())


def test_clusters_near_duplicates_when_neither_matches_bucket_leader(spark):
    minhash = OrderMinHash(sketches=1, picks=1)
    shared_prefix = words(100, 0)
    texts = [shared_prefix + words(60, 1 + i // 2) + [f"copy{i}"] for i in range(60)]
    buckets = [minhash.sketch(compute_shingles(tokens))[0] for tokens in texts]
    assert max(map(buckets.count, buckets)) > 20 and buckets[::2] == buckets[1::2]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, enumerate(map(" ".join, texts))), minhash, block_size=8
    )
    assert {row.doc_id: row.class_id for row in clusters_df.collect()} == {
        i: i // 2 * 2 for i in range(60)
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = make_text(150_000, 0)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two, WORDS!"),
        (None, "two words"),
    ]
    rows += [
        (None, "no id"),
        (7, "repeated"),
        (7, "repeated"),
        (8, long_text),
        (9, f"new {long_text[9:]} end"),
    ]
    deduped = (
        drop_near_duplicates(with_conflicting_columns(make_documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduped] == [None, 1, 3, 4, 5, 7, 8]
    assert deduped[0].text == "no id"
    assert_conflicting_columns_preserved(deduped[0])


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert {
        row.doc_id: row.class_id for row in near_duplicates(spark, sample_dir).collect()
    } == brute_force_duplicates(texts)
