"""Vectorized tokenization and hashing of text batches with NumPy, without allocating a Python object per token."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_SENTENCE_ENDS = [ord(char) for char in ".!?"]


def iter_text_batches(texts: pa.Array, size: int = _BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive batches of about `size` bytes. Longer texts are not split, and nulls become empty strings."""
    texts = texts.fill_null("")
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise. The order of the arrays matters."""
    combined = 0
    for hashes in hash_arrays:
        combined = (hashes + combined) * np.uint64(_HASH_BASE)
    return mix64(combined)


class RollingHasher:
    """A polynomial rolling hash that uses prefix sums to hash any slice of a symbol array in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.full(len(symbols) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum((symbols + 1) * powers[:-1], out=self._sums[1:])
        self._powers = powers[::-1]
        self._undo = np.uint64(pow(_HASH_BASE, -len(powers), 1 << 64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[end] - self._sums[start]) * self._powers[start] * self._undo
        )


class Tokens:
    """A tokenized batch of texts. Tokens are alphanumeric runs and, if `with_marks`, each other non-space character.

    `points` holds the code points of the concatenated texts, each preceded by a newline. `start` and `end` are token
    offsets into `points`. Text i has the tokens from `bounds[i]` to `bounds[i + 1]`. `alphabet[p]` is the character for
    code point p.
    """

    def __init__(self, texts: Sequence[str], with_marks: bool = False):
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.alphabet = np.arange(self.points.max() + 1, dtype=np.uint32).view("U1")
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])

        in_word = np.strings.isalnum(self.alphabet).take(self.points)
        in_token = (
            ~np.strings.isspace(self.alphabet).take(self.points)
            if with_marks
            else in_word
        )
        is_boundary = ~(in_word[:-1] & in_word[1:])
        self.start = np.flatnonzero(is_boundary & in_token[1:]) + 1
        self.end = np.flatnonzero(is_boundary & in_token[:-1]) + 1
        self.bounds = np.searchsorted(self.start, self.origins)

    def __len__(self) -> int:
        return len(self.start)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def caseless_hasher(self) -> RollingHasher:
        """Return a case-insensitive hasher for slices of `points`."""
        return RollingHasher(
            np.strings.lower(self.alphabet)
            .astype("U1")
            .view(np.uint32)
            .take(self.points)
        )

    def opens_sentence(self) -> np.ndarray:
        """Return a mask of the tokens that start a line or follow `.`, `!` or `?` and a space."""
        is_sentence_end = np.isin(self.points[:-1], _SENTENCE_ENDS, kind="sort") & (
            self.points[1:] == ord(" ")
        )
        return self._follows(is_sentence_end | (self.points[:-1] == ord("\n")))

    def opens_line(self) -> np.ndarray:
        """Return a mask of the tokens that start a line."""
        return self._follows(self.points == ord("\n"))

    def _follows(self, is_break: np.ndarray) -> np.ndarray:
        follows_break = np.zeros(len(self) + 1, bool)
        follows_break[
            np.searchsorted(self.start, np.flatnonzero(is_break), side="right")
        ] = True
        return follows_break[:-1]

    def within(self, text_index: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap the code point range [`start`, `end`) of the given text."""
        start, end = np.clip(
            self.origins[text_index] + [start, end],
            self.origins[text_index],
            self.origins[text_index + 1],
        )
        return slice(
            np.searchsorted(self.end, start, side="right"),
            np.searchsorted(self.start, end),
        )

    def spans(
        self, in_span: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group consecutive `in_span` tokens into spans, splitting before each token where `is_start` is true.

        `is_start` must be true for the first token of every text. Returns arrays of each span's first token index, text
        index, and start and end code point offsets within that text.
        """
        continues_span = np.append(in_span & np.roll(in_span, 1) & ~is_start, False)
        first = np.flatnonzero(in_span & ~continues_span[:-1])
        last = np.flatnonzero(in_span & ~continues_span[1:])
        text_index = np.searchsorted(self.origins, self.start[first], side="right") - 1
        return (
            first,
            text_index,
            self.start[first] - self.origins[text_index],
            self.end[last] - self.origins[text_index],
        )
