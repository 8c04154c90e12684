"""Executor-side Order MinHash (Marçais et al., 2019) and banded alignment of texts as sequences of word shingles."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from candlemill.llm.tokens import Tokens, combine_hashes, iter_text_batches, mix64

_CELLS_PER_BATCH = 1 << 20


def hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, yield the case-insensitive 32-bit hashes of its alphanumeric words."""
    for batch in iter_text_batches(texts):
        words = Tokens(batch.to_pylist())
        yield from np.split(
            words.caseless_hasher()(words.start, words.end).astype(np.uint32),
            words.bounds[1:-1],
        )


def hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles within a text are distinct."""
    sorted_shingles = np.sort(shingles)
    is_first = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
    if is_first.all():
        return shingles
    positions = np.arange(len(shingles), dtype=np.uint64)
    occurrence_idx = np.empty_like(shingles)
    occurrence_idx[np.argsort(shingles, kind="stable")] = (
        positions - np.maximum.accumulate(positions * is_first)
    )
    return shingles + mix64(occurrence_idx * shingles)


def count_shared_shingles(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sequences, including repeats."""
    text_idx = np.repeat(np.arange(len(texts)), [len(shingles) for shingles in texts])
    hashes = np.concatenate([hash_with_occurrence(shingles) for shingles in texts])
    _, shingle_ids, doc_freq = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    text_idx = text_idx[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]

    shared_counts = np.zeros((len(texts), len(texts)))
    width = min(_CELLS_PER_BATCH // len(texts), (doc_freq > 1).sum()) + 1
    column_order = np.argsort(columns)
    for cells in np.split(
        column_order, np.flatnonzero(np.diff(columns[column_order] // width)) + 1
    ):
        incidence = np.zeros((len(texts), width), np.float32)
        incidence[text_idx[cells], columns[cells] % width] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts


def banded_edit_distance(a: list[int], b: list[int], band: int) -> int:
    """Return the edit distance of two sequences if it is at most `band`, or a value greater than `band` otherwise.

    The lengths must differ by at most `band`. Only the diagonals reachable within the band are computed. Each column is
    stored as two bit vectors marking the positive and negative deltas between rows (Myers, 1999; Hyyrö, 2003).
    """
    a, b = sorted((a, b), key=len)
    slack = (band - len(b) + len(a)) // 2
    width = len(b) - len(a) + 2 * slack + 1
    mask = (1 << width) - 1
    high_bit = 1 << (width - 1)

    # Bit i represents row `column + i - slack`. Rows above the first row mirror those below it.
    vert_neg = (1 << slack) - 1
    vert_pos = mask ^ vert_neg
    distance = len(b) - len(a)
    matches: dict[int, tuple[int, int]] = {}
    for row in range(len(b) + slack):
        if row < len(b):
            bits, last_row = matches.get(b[row], (0, row))
            matches[b[row]] = (bits >> (row - last_row) | high_bit, row)
        if 0 <= row - width and matches[b[row - width]][1] == row - width:
            del matches[b[row - width]]
        if (column := row - (width - 1 - slack)) >= 0:
            bits, last_row = matches.get(a[column], (0, row))
            match_bits = bits >> (row - last_row)
            diag_zero = (
                (((match_bits & vert_pos) + vert_pos) ^ vert_pos)
                | match_bits
                | vert_neg
            ) & mask
            distance += 1 - (diag_zero >> (width - 1 - slack) & 1)
            horiz_pos = vert_neg | mask ^ (diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            vert_pos = horiz_neg | mask ^ (diag_zero >> 1 | horiz_pos)
            vert_neg = diag_zero >> 1 & horiz_pos
    return distance


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters and operations for near-duplicate detection.

    A text is represented as a sequence of shingles of `shingle_words` words; a shorter text is a single shingle. Two
    texts are near-duplicates if 1 - edit distance / longer length is at least `threshold`. Each of a text's `sketches`
    selects the first `picks` shingles under a random permutation and lists them in text order. Texts that share a
    sketch are aligned. With the defaults, the false negative rate is one in a thousand for pairs exactly at the
    threshold, and one in ten million at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 20
    picks: int = 3
    seed: int = 0

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a text's shingle hashes in order. `words` must not be empty."""
        width = min(self.shingle_words, len(words))
        words = mix64(words.astype(np.uint64))
        return combine_hashes(
            words[offset : len(words) - width + 1 + offset] for offset in range(width)
        )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per sketch."""
        hashes = hash_with_occurrence(shingles)
        num_picks = min(self.picks, len(shingles))
        multipliers = (
            mix64(
                np.arange(1, self.sketches + 1, dtype=np.uint64)
                + np.uint64(self.seed << 32)
            )
            | 1
        )
        batch_size = max(1, _CELLS_PER_BATCH // len(shingles))
        positions = [
            np.sort(
                np.argpartition(
                    np.outer(multipliers[start : start + batch_size], hashes),
                    num_picks - 1,
                )[:, :num_picks]
            )
            for start in range(0, self.sketches, batch_size)
        ]
        return combine_hashes([multipliers, *shingles[np.concatenate(positions)].T])

    def allowed_edits(self, max_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance between near-duplicates, given the shingle count of the longer text."""
        return np.floor(max_length * (1 - self.threshold) + 1e-6).astype(np.int64)

    def are_near(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the threshold. The band starts narrow and widens only as needed."""
        max_length = max(len(a), len(b))
        max_edits = int(self.allowed_edits(max_length))
        num_unmatched = max_length - len(
            np.intersect1d(
                hash_with_occurrence(a), hash_with_occurrence(b), assume_unique=True
            )
        )
        if num_unmatched > max_edits:
            return False
        band = num_unmatched
        while True:
            band = min(2 * band + 16, max_edits)
            if (
                is_match := banded_edit_distance(a.tolist(), b.tolist(), band) <= band
            ) or band == max_edits:
                return is_match

    def link_classes(
        self, texts: Sequence[np.ndarray], clusters: np.ndarray, pair_mask: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return edges connecting all clusters that have near-duplicates among the text pairs selected by `pair_mask`.

        A pair is aligned only if it shares enough shingles and its clusters are not already connected.
        """
        lengths = np.array([len(shingles) for shingles in texts])
        max_lengths = np.maximum.outer(lengths, lengths)
        is_candidate = pair_mask & (
            max_lengths - count_shared_shingles(texts)
            <= self.allowed_edits(max_lengths)
        )
        clusters, edges = clusters.copy(), []
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (clusters != clusters[i])):
                if clusters[j] != clusters[i] and self.are_near(texts[i], texts[j]):
                    edges.append((clusters[i], clusters[j]))
                    clusters[clusters == clusters[j]] = clusters[i]
        return edges
