"""Tests for the conditional random field (checked against brute-force enumeration) and its input tokenization."""

import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.crf import ChainCRF, fit_crf
from candlemill.llm.tokens import Tokens, iter_text_batches

NUM_LABELS = 3
CHAIN_BOUNDARIES = [0, 1, 5, 7, 12, 14]


def make_random_case(seed: int) -> tuple[ChainCRF, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    # Larger seeds bias the weights toward label 0, so more chains resolve to it without running the recursion.
    weights = rng.standard_normal((10, NUM_LABELS)) + [seed, 0, 0]
    model = ChainCRF(weights, rng.standard_normal((NUM_LABELS, NUM_LABELS)))
    return (
        model,
        rng.integers(10, size=(2, CHAIN_BOUNDARIES[-1])),
        np.isin(np.arange(CHAIN_BOUNDARIES[-1]), CHAIN_BOUNDARIES),
    )


def compute_sequence_probabilities(
    model: ChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    """Compute the probability of every possible label sequence for a single chain."""
    potentials = {
        labels: np.exp(
            model.weights[features, labels].sum()
            + sum(map(model.transitions.item, pairwise(labels)))
        )
        for labels in product(range(NUM_LABELS), repeat=features.shape[1])
    }
    total = sum(potentials.values())
    return {labels: potential / total for labels, potential in potentials.items()}


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_decoding_match_brute_force(seed):
    model, features, is_chain_start = make_random_case(seed)
    marginals = np.zeros((NUM_LABELS, len(is_chain_start)))
    best_labels = []
    for start, end in pairwise(CHAIN_BOUNDARIES):
        probabilities = compute_sequence_probabilities(model, features[:, start:end])
        best_labels += max(probabilities, key=probabilities.get)
        for labels, probability in probabilities.items():
            marginals[labels, range(start, end)] += probability
    np.testing.assert_allclose(model.marginals(features, is_chain_start), marginals)
    assert model.decode(features, is_chain_start).tolist() == best_labels


def test_transition_gradient_matches_finite_differences():
    model, features, is_chain_start = make_random_case(0)
    labels = np.arange(len(is_chain_start)) % NUM_LABELS

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = ChainCRF(model.weights, model.transitions + delta)
        return -sum(
            np.log(
                compute_sequence_probabilities(perturbed, features[:, a:b])[
                    tuple(labels[a:b])
                ]
            )
            for a, b in pairwise(CHAIN_BOUNDARIES)
        )

    numerical_grad = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(NUM_LABELS**2).reshape(-1, NUM_LABELS, NUM_LABELS)
    ]
    np.testing.assert_allclose(
        model.surplus(features, is_chain_start, labels)[1].ravel(),
        numerical_grad,
        atol=1e-6,
    )


def test_training_learns_label_transitions():
    # Labels alternate, and only the first token of each chain has a feature that identifies its label.
    start_labels = np.repeat(np.arange(200) % 2, 6)
    positions = np.tile(np.arange(6), 200)
    labels = (start_labels + positions) % 2
    features = np.where(positions == 0, 1 + start_labels, 0)[None]
    model = fit_crf(features, positions == 0, labels, (3, 2), epochs=2)
    assert model.decode(features, positions == 0).tolist() == labels.tolist()


def test_marginals_are_numerically_stable_on_long_chain():
    model, _, _ = make_random_case(4)
    marginals = model.marginals(np.zeros((2, 20_000), int), np.arange(20_000) == 0)
    np.testing.assert_allclose(marginals.sum(axis=0), 1)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé7 .\n\0-😀")))
def test_tokens_match_regex_and_hash_case_insensitively(texts):
    tokens = Tokens(texts, with_marks=True)
    text_indices = tokens.owners()
    text_offsets = tokens.origins[tokens.owners()]
    actual = [
        texts[i][a:b]
        for i, a, b in zip(
            text_indices, tokens.start - text_offsets, tokens.end - text_offsets
        )
    ]
    assert actual == [token for text in texts for token in re.findall(r"\w+|\S", text)]
    hashes = tokens.caseless_hasher()(tokens.start, tokens.end).tolist()
    lowercased = [token.lower() for token in actual]
    assert len(set(hashes)) == len(set(lowercased)) == len(set(zip(hashes, lowercased)))


def test_batches_cover_all_texts_in_order():
    texts = ["ab", None, "c" * 50, "", "d", "ef"]
    batches = [
        batch.to_pylist() for batch in iter_text_batches(pa.array(texts), size=8)
    ]
    assert len(batches) > 1 and sum(batches, []) == [text or "" for text in texts]
