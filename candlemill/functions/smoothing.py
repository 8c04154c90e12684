"""Exponential smoothing implemented as window sums, so that recursive indicators run inside the JVM.

The recurrence `y[t] = decay * y[t - 1] + x[t]` unrolls to `decay^t * sum(x[i] / decay^i)`, a running sum. Its weights
would overflow a double on a long history, so they are reset for each block of bars, and each block adds the decayed
carry-over from the previous one. Blocks are long enough for any older contributions to be negligible.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Orders of magnitude by which a value must decay to be negligible next to newer values, and to underflow to zero.
# The underflow cutoff matters when one sum is divided by another.
PRECISION_CUTOFF_DIGITS = 40
UNDERFLOW_CUTOFF_DIGITS = 340

# The weights within a block may span this many orders of magnitude, half on either side of 1.
_MAX_DIGITS = 500
_DEFAULT_BLOCK_LENGTH = 2048


def _block_length(decay: float, cutoff_digits: int) -> int:
    """Return the number of bars per block. Common periods all get the same length, so they share one sort."""
    digits_per_bar = -math.log10(decay)
    return min(
        max(_DEFAULT_BLOCK_LENGTH, math.ceil(cutoff_digits / digits_per_bar)),
        int(_MAX_DIGITS / digits_per_bar),
    )


def with_decayed_sums(
    df: DataFrame,
    cutoff_digits: int = PRECISION_CUTOFF_DIGITS,
    **series: tuple[str, float],
) -> DataFrame:
    """For each `name=(x, decay)`, add the column `y[t] = decay * y[t - 1] + x[t]`, computed per stock.

    `bar_no` must number each stock's rows consecutively from 1, and `decay` must be strictly between 0 and 1. The
    block index columns are kept in the output so that a second call needs no additional sort.
    """
    blocks = {}
    weights = {}
    block_sums = {}
    decayed_sums = {}
    for name, (value, decay) in series.items():
        if not 0 < decay < 1:
            raise ValueError(
                f"the decay of {name} must lie between 0 and 1, not {decay}"
            )
        length = _block_length(decay, cutoff_digits)
        block_col = f"block_of_{length}"
        weight_col = f"{name}_weight"
        log_decay = f"{math.log(decay)!r}D"
        position = f"(bar_no - {block_col} * {length})"
        if block_col not in df.columns:
            blocks[block_col] = F.expr(f"(bar_no - 1) div {length}")
        weights[weight_col] = F.expr(f"exp({log_decay} * ({position} - {length // 2}))")

        block_window = (
            f"PARTITION BY symbol, {block_col} ORDER BY bar_no ROWS UNBOUNDED PRECEDING"
        )
        block_sums[name] = F.expr(
            f"{weight_col} * sum(({value}) / {weight_col}) OVER ({block_window})"
        )

        preceding = f"PARTITION BY symbol ORDER BY {block_col}, bar_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        carry_over = (
            f"last(if({position} = {length}, {name}, NULL), true) OVER ({preceding})"
        )
        decayed_sums[name] = F.expr(
            f"{name} + coalesce({carry_over} * exp({log_decay} * {position}), 0)"
        )
    return (
        df.withColumns(blocks)
        .withColumns(weights)
        .withColumns(block_sums)
        .withColumns(decayed_sums)
        .drop(*weights)
    )
