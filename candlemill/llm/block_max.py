"""Block-max pruning (Mallia, Suel and Tonellotto, 2024) over one segment of an index, inside a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
LEAST_SCORE, GREATEST_SCORE = -(2**63), 2**63 - 1

_POWER_ITERATIONS = 6

# The fastest number types, each with a magnitude up to which it adds and multiplies integers exactly.
_EXACT_TYPES = (
    (np.float32, 2**24),
    (np.float64, 2**53),
    (np.int64, 2**62),
    (object, math.inf),
)


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as the rows of a matrix of at least one column, filled up with zeros."""
    lengths = pc.list_value_length(lists).to_numpy()
    rows = np.zeros((len(lists), lengths.max(initial=1)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return rows


def compute_block_order(weights: np.ndarray, block_size: int) -> np.ndarray:
    """An order of the rows in which those of a block are alike: they are halved along their widest spread, in turn."""
    if len(weights) <= block_size:
        return np.arange(len(weights))
    centred = weights - weights.mean(axis=0)
    along = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_POWER_ITERATIONS):
        along = centred @ (along / (np.abs(along).max() or 1) @ centred)
    halves = np.split(
        np.argsort(along, kind="stable"),
        [math.ceil(len(weights) / block_size / 2) * block_size],
    )
    return np.concatenate(
        [half[compute_block_order(weights[half], block_size)] for half in halves]
    )


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, LEAST_SCORE, GREATEST_SCORE)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


@dataclass
class Extremes:
    """The greatest and the least weight of each term in some blocks, as `maxima[block, term]` and `minima`."""

    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def read(cls, blocks: pa.Table) -> "Extremes":
        """Assemble rows of the index."""
        return cls(
            to_padded_matrix(blocks["maxima"]), to_padded_matrix(blocks["minima"])
        )

    def prepare(self, queries: np.ndarray) -> tuple[np.ndarray, int]:
        """The queries with these blocks' terms, in a type that keeps their scores exact, and a number below those."""
        terms = self.maxima.shape[1]
        queries = np.pad(queries, ((0, 0), (0, terms)))[:, :terms]
        largest = np.abs(np.concatenate([self.maxima, self.minima]), dtype=float).max(
            axis=0
        )
        no_score = -2 * int((np.abs(queries, dtype=float) @ (largest + 1)).max()) - 1
        return (
            queries.astype(
                next(exact for exact, reach in _EXACT_TYPES if -no_score < reach)
            ),
            no_score,
        )

    def bounds(self, prepared: np.ndarray) -> np.ndarray:
        """For each prepared query and each block, the sum of the most that every term can add to a score."""
        maxima = self.maxima.astype(prepared.dtype)
        minima = self.minima.astype(prepared.dtype)
        return np.maximum(prepared, 0) @ maxima.T + np.minimum(prepared, 0) @ minima.T

    def prospects(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query, the greatest bound of these blocks, and the greatest middle between a block's two bounds."""
        prepared, _ = self.prepare(queries)
        upper = self.bounds(prepared)
        lower = -self.bounds(-prepared)
        return (
            _clip_scores(upper.max(axis=1)),
            (upper + lower).max(axis=1).astype(float) / 2,
        )


@dataclass
class Segment:
    """Some blocks: the `ids` by block and document, the weights `forward[block, document, term]` and their extremes.

    The last block is padded beyond the `size` documents. `blocks_scored` counts the visits paid to blocks.
    """

    ids: np.ndarray
    size: int
    forward: np.ndarray
    extremes: Extremes
    blocks_scored: int = 0

    @classmethod
    def read(cls, blocks: pa.Table) -> "Segment":
        """Assemble rows of the index, with the narrowest integers that hold the weights."""
        blocks = blocks.sort_by("block")
        ids = to_padded_matrix(blocks["vec_ids"])
        extremes = Extremes.read(blocks)
        narrowest = np.min_scalar_type(
            min(extremes.minima.min(), -1 - extremes.maxima.max())
        )
        forward = (
            to_padded_matrix(blocks["forward"])
            .reshape(*ids.shape, -1)
            .astype(narrowest)
        )
        return cls(ids, len(pc.list_flatten(blocks["vec_ids"])), forward, extremes)

    def hits(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        k: int,
        skip_own: bool,
    ) -> pa.Table:
        """The `k` best documents of each query here, of those that reach its floor. `LEAST_SCORE` is no floor."""
        queries, no_score = self.extremes.prepare(queries)
        exact = queries.dtype
        block_size = self.ids.shape[1]
        floors = np.array(
            [no_score if floor == LEAST_SCORE else floor for floor in floors.tolist()],
            exact,
        )

        best = np.full((len(queries), k), no_score, exact)
        best_ids = np.zeros((len(queries), k), np.int64)
        for asking, block in self._visits(self.extremes.bounds(queries), floors, best):
            scores = (self.forward[block].astype(exact) @ queries[asking, :, None])[
                ..., 0
            ]
            ids = self.ids[block]
            is_padding = (
                block[:, None] * block_size + np.arange(block_size) >= self.size
            )
            is_own = skip_own & (ids == query_ids[asking, None])
            scores[is_padding | is_own | (scores < floors[asking, None])] = no_score

            highest = scores.max(axis=1)
            gains = (highest >= best[asking, -1]) & (highest > no_score)
            gaining = asking[gains]
            scores = np.hstack([best[gaining], scores[gains]])
            ids = np.hstack([best_ids[gaining], ids[gains]])
            top = np.lexsort((ids, -scores))[:, :k]
            best[gaining], best_ids[gaining] = np.take_along_axis(
                scores, top, 1
            ), np.take_along_axis(ids, top, 1)

        is_hit = best > no_score
        askers = np.repeat(query_ids, is_hit.sum(axis=1))
        return pa.table(
            [askers, best_ids[is_hit], _clip_scores(best[is_hit])], schema=HITS_SCHEMA
        )

    def _visits(
        self, bounds: np.ndarray, floors: np.ndarray, best: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Step by step, the queries whose next bound reaches their floor and their last `best` score, and its block."""
        asking = np.arange(len(bounds))
        for blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            asking = asking[
                bounds[asking, blocks[asking]]
                >= np.maximum(floors[asking], best[asking, -1])
            ]
            if not len(asking):
                return
            self.blocks_scored += len(asking)
            yield asking, blocks[asking]
