"""The matrix arithmetic that one task does on its share of the stocks.

The input is an Arrow table with one row per stock: its `symbol`, the `days` on which it has a return, and those
returns in `ticks`. Ticks are whole numbers, so sums of their products are exact in a double and don't depend on how
stocks were grouped.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from candlemill.functions.graphs import merge_components

# Sent along with the tasks, this code needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

StockBatch = pa.Table | pa.RecordBatch

_MAX_MATRIX_CELLS = 2**23

# The stocks of each block whose correlations are worked out at a time.
_PIECE = 1024

# A signature of this many bits tells the angle between two stocks to within about two degrees.
_SIGNATURE_BITS = 2048


def _to_sparse_entries(stocks: StockBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, the day and the value of every return."""
    rows = np.repeat(
        np.arange(len(stocks)), np.asarray(pc.list_value_length(stocks["days"]))
    )
    return (
        rows,
        np.asarray(pc.list_flatten(stocks["days"])),
        np.asarray(pc.list_flatten(stocks["ticks"]), float),
    )


def _build_return_matrix(stocks: StockBatch, days: np.ndarray) -> np.ndarray:
    """The returns with one column for each of the sorted `days`, and NaN where a stock has none."""
    rows, own_days, values = _to_sparse_entries(stocks)
    wanted = np.isin(own_days, days, kind="table")
    matrix = np.full((len(stocks), len(days)), np.nan)
    matrix[rows[wanted], np.searchsorted(days, own_days[wanted])] = values[wanted]
    return matrix


def _days_with_min_stocks(stocks: StockBatch, least_stocks: int = 1) -> np.ndarray:
    """The days, in order, on which enough of the stocks have a return."""
    days, counts = map(
        np.asarray, pc.value_counts(pc.list_flatten(stocks["days"])).flatten()
    )
    return np.sort(days[counts >= least_stocks])


def _split_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a matrix of `width` columns stays small."""
    rows = max(_MAX_MATRIX_CELLS // width, 1)
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _split_tile_rows(tile: pa.Table) -> list[np.ndarray]:
    """The rows of a tile's two blocks."""
    return [
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("left_block", "right_block")
    ]


def _is_diagonal(tile: pa.Table) -> bool:
    return tile["left_block"][0] == tile["right_block"][0]


def _iter_correlated_pairs(
    tile: pa.Table, least_days: int, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Piece by piece, a sorted tile's close pairs: their two rows, their common days and their Pearson correlation."""
    lefts, rights = (
        np.split(rows, range(_PIECE, len(rows), _PIECE))
        for rows in _split_tile_rows(tile)
    )
    for left, right in (
        combinations_with_replacement(lefts, 2)
        if _is_diagonal(tile)
        else product(lefts, rights)
    ):
        shared_days = _days_with_min_stocks(
            tile.take(np.union1d(left, right)), least_stocks=2
        )
        x = _build_return_matrix(tile.take(left), shared_days)
        y = _build_return_matrix(tile.take(right), shared_days)
        has_x = np.isfinite(x).astype(float)
        has_y = np.isfinite(y).astype(float).T
        x, y = np.nan_to_num(x), np.nan_to_num(y).T
        days = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        covariance = days * (x @ y) - sum_x * sum_y
        variances = (days * (x**2 @ has_y) - sum_x**2) * (
            days * (has_x @ y**2) - sum_y**2
        )
        is_close = (
            (days >= least_days)
            & (variances > 0)
            & (covariance >= threshold * np.sqrt(np.abs(variances)))
        )
        a, b = np.nonzero(np.triu(is_close, 1) if left is right else is_close)
        yield left[a], right[b], days[a, b].astype(np.int64), covariance[
            a, b
        ] / np.sqrt(variances[a, b])


def correlated_pairs(tile: pa.Table, least_days: int, threshold: float) -> pa.Table:
    """The tile's pairs whose correlation over their common days reaches the threshold, the lesser symbol first."""
    tile = tile.sort_by("symbol")
    *ends, days, correlation = map(
        np.concatenate, zip(*_iter_correlated_pairs(tile, least_days, threshold))
    )
    a, b = np.sort(ends, axis=0)
    columns = [
        tile["symbol"].take(a),
        tile["symbol"].take(b),
        tile["sector"].take(a),
        days,
        correlation,
    ]
    return pa.table(
        columns, names=["symbol_a", "symbol_b", "sector", "common_days", "correlation"]
    )


def linked_stocks(tile: pa.Table, least_days: int, threshold: float) -> pa.Table:
    """`correlated_pairs` as one row per stock: its number of links, and the least symbol that they lead to."""
    tile = tile.sort_by("symbol")
    roots = np.arange(len(tile))
    links = np.zeros(len(tile), np.int64)
    for a, b, *_ in _iter_correlated_pairs(tile, least_days, threshold):
        roots = merge_components(roots, a, b)
        links += np.bincount(np.concatenate([a, b]), minlength=len(tile))
    stocks = np.flatnonzero(links)
    symbols = tile["symbol"]
    columns = [
        symbols.take(stocks),
        symbols.take(roots[stocks]),
        tile["sector"].take(stocks),
        links[stocks],
    ]
    return pa.table(columns, names=["symbol", "root", "sector", "links"])


def _compute_lsh_buckets(sides: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Each stock's bucket in the first `tables` hash tables."""
    return sides[:, : tables * bits].reshape(len(sides), tables, bits) @ (
        1 << np.arange(bits)
    )


def signatures(
    batches: Iterable[pa.RecordBatch], tables: int, bits: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Each stock's `signature`, its sides of random hyperplanes, and `bits` of them as its `buckets` in each table."""
    planes = max(tables * bits, _SIGNATURE_BITS)

    @cache
    def planes_on(day: int) -> np.ndarray:
        # Seeding by day gives every task the same planes, whichever days it sees.
        return np.random.default_rng([seed, day + 2**31]).standard_normal(planes)

    for stocks in _split_batches(batches, planes):
        days = _days_with_min_stocks(stocks)
        sides = (
            np.nan_to_num(_build_return_matrix(stocks, days))
            @ np.array([planes_on(day) for day in days.tolist()])
            > 0
        )
        packed = [row.tobytes() for row in np.packbits(sides, axis=1)]
        buckets = _compute_lsh_buckets(sides, tables, bits)
        yield pa.record_batch(
            {"symbol": stocks["symbol"], "signature": packed, "buckets": list(buckets)}
        )


def filter_peer_candidates(tile: pa.Table, bits: int, threshold: float) -> pa.Table:
    """The rows, less their signature, of the stocks that may reach the threshold with one on the tile's other side.

    A pair doesn't count if its share of agreeing bits is over five standard errors short of that at the threshold, or
    if it has already met in a hash table before the tile's own, which is number `no`.
    """
    packed = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    sides, (left, right) = np.unpackbits(packed, axis=1), _split_tile_rows(tile)
    signs = sides[:, :_SIGNATURE_BITS].astype(np.float32) - 0.5
    agreement = 0.5 + 2 * (signs[left] @ signs[right].T) / _SIGNATURE_BITS
    is_due = agreement >= 1 - np.arccos(threshold) / np.pi - 5 * 0.5 / np.sqrt(
        _SIGNATURE_BITS
    )
    if _is_diagonal(tile):
        np.fill_diagonal(is_due, False)
    for earlier in _compute_lsh_buckets(sides, tile["no"][0].as_py(), bits).T:
        if not is_due.any():
            break
        is_due &= earlier[left, None] != earlier[right]
    return tile.drop_columns("signature").take(
        np.union1d(left[is_due.any(axis=1)], right[is_due.any(axis=0)])
    )


def find_top_k_peers(tile: pa.Table, count: int, threshold: float) -> pa.Table:
    """For each stock of the tile, the `count` on the other side with the best exact cosine, ties to lesser symbols."""
    tile = tile.sort_by("symbol")
    returns, (left, right) = np.nan_to_num(
        _build_return_matrix(tile, _days_with_min_stocks(tile))
    ), _split_tile_rows(tile)
    norms = np.sqrt(np.vecdot(returns, returns))
    found = []
    for side, other in (
        [(left, right)] if _is_diagonal(tile) else [(left, right), (right, left)]
    ):
        for own in np.split(side, range(_PIECE, len(side), _PIECE)):
            cosines = (
                returns[own] @ returns[other].T / np.outer(norms[own], norms[other])
            )
            cosines[own[:, None] == other] = -np.inf
            peers = np.argsort(-cosines, axis=1, kind="stable")[:, :count]
            cosines = np.take_along_axis(cosines, peers, axis=1)
            kept = np.nonzero(cosines >= threshold)
            columns = [
                tile["symbol"].take(own[kept[0]]),
                tile["symbol"].take(other[peers[kept]]),
                cosines[kept],
            ]
            found.append(pa.table(columns, names=["symbol", "peer", "similarity"]))
    return pa.concat_tables(found)


def partial_gram_product(
    batches: Iterable[pa.RecordBatch], days: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """One task's share of `returns.T @ returns @ basis`, with a row for each of `days`. Missing returns count as 0."""
    total = np.zeros_like(basis)
    for stocks in _split_batches(batches, len(days)):
        returns = np.nan_to_num(_build_return_matrix(stocks, days))
        total += returns.T @ (returns @ basis)
    yield pa.record_batch(
        {"day": days, "product": pa.array(list(total), pa.list_(pa.float64()))}
    )
