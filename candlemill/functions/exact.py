"""Exact fixed-point arithmetic, rounded half away from zero.

Spark's decimal division has limited scale and its `stddev` uses doubles, so both can round the wrong way near a
tie; decimals of more than 18 digits are also slow. This module represents a price as an integer number of *ticks*
(ten-thousandths) and rounds by integer division. A stored price is below 10^12 ticks, which keeps the products in
this module within the bigint range. Arguments are column names or SQL expressions.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from candlemill.schemas import PRICE, RETURN, VOLUME_SUM

TICKS_PER_UNIT = 10_000

# Sums that could overflow a bigint are computed in high and low parts: a price in ticks splits into two 20-bit parts,
# a volume into two 32-bit parts. These templates define the terms to sum; {0} is the price or the volume.
_PRICE_BASE = 2**20
_HIGH_DIGIT = "shiftright({0}, 20)"
_LOW_DIGIT = f"({{0}} & {_PRICE_BASE - 1})"
SQUARE_TERMS = (
    f"{_HIGH_DIGIT} * {_HIGH_DIGIT}",
    f"2 * {_HIGH_DIGIT} * {_LOW_DIGIT}",
    f"{_LOW_DIGIT} * {_LOW_DIGIT}",
)

_VOLUME_BASE = 2**32
VOLUME_TERMS = ("shiftright({0}, 32)", f"({{0}} & {_VOLUME_BASE - 1})")


def _to_ticks_sql(value: str) -> str:
    return f"CAST({value} * {TICKS_PER_UNIT} AS bigint)"


def _rounded_divide_sql(dividend: str, divisor: str) -> str:
    rounding_offset = f"if({dividend} < 0, -1, 1) * ({divisor})"
    return f"(2 * ({dividend}) + {rounding_offset}) div if({divisor} > 0, 2 * ({divisor}), NULL)"


def to_ticks(value: str) -> Column:
    """Convert a decimal with a scale of at most four to integer ticks."""
    return F.expr(_to_ticks_sql(value))


def from_unscaled(value: str, dtype: DecimalType) -> Column:
    """Convert an unscaled integer to a decimal of type `dtype`, equal to `value * 10^-scale`."""
    return F.expr(
        f"CAST(CAST({value} AS decimal(19,0)) * {Decimal(1).scaleb(-dtype.scale)} AS {dtype.simpleString()})"
    )


def rounded_divide(dividend: str, divisor: str) -> Column:
    """Divide two integers and round to a bigint. Return null unless the divisor is positive."""
    return F.expr(_rounded_divide_sql(dividend, divisor))


def decimal_divide(dividend: str, divisor: str, dtype: DecimalType) -> Column:
    """Divide as in `rounded_divide` and interpret the result as the unscaled value of a `dtype` decimal."""
    return from_unscaled(_rounded_divide_sql(dividend, divisor), dtype)


def percent_change(
    old_ticks: str, new_ticks: str, dtype: DecimalType = RETURN
) -> Column:
    """Return the percent change between two prices in ticks, or null if the old price isn't positive."""
    return decimal_divide(
        f"({new_ticks} - {old_ticks}) * {100 * 10**dtype.scale}", old_ticks, dtype
    )


def price_percent_change(
    old_price: str, new_price: str, dtype: DecimalType = RETURN
) -> Column:
    """Return the percent change between two decimal prices, or null if the old price isn't positive."""
    return percent_change(_to_ticks_sql(old_price), _to_ticks_sql(new_price), dtype)


def rescale_price(price: str, new_ticks: str, old_ticks: str) -> Column:
    """Multiply a price by the ratio of two positive prices in ticks. Return null if it overflows the stored type."""
    product = f"CAST({_to_ticks_sql(price)} AS decimal(13,0)) * {new_ticks}"
    in_range = f"2 * abs({product}) + {old_ticks} < CAST({old_ticks} AS decimal(13,0)) * {2 * 10**PRICE.precision}"
    return F.when(F.expr(in_range), decimal_divide(product, old_ticks, PRICE))


def mean_from_sum(total: str, count: str) -> Column:
    """Compute the mean return from a sum and a count, to four decimal places. Return null if the count is zero."""
    return decimal_divide(
        f"CAST(CAST({total} AS decimal(32,4)) * {TICKS_PER_UNIT} AS decimal(34,0))",
        count,
        RETURN,
    )


def mean_return(return_col: str = "daily_return_pct") -> Column:
    """Aggregate the non-null returns to their mean. Unlike `round(avg(...))`, this rounds only once."""
    return mean_from_sum(f"sum({return_col})", f"count({return_col})")


def total_volume() -> Column:
    """Sum the non-null volumes as decimals, since the total may overflow a bigint."""
    return F.expr(f"sum(CAST(volume AS {VOLUME_SUM.simpleString()}))")


def mean_volume(count: str, high_sum: str, low_sum: str) -> Column:
    """Compute the mean of `count` volumes from the sums of their `VOLUME_TERMS`, rounded to an integer."""
    bigint_mean = _rounded_divide_sql(f"{high_sum} * {_VOLUME_BASE} + {low_sum}", count)
    decimal_mean = _rounded_divide_sql(
        f"CAST({high_sum} AS decimal(19,0)) * {_VOLUME_BASE} + {low_sum}", count
    )
    return F.expr(
        f"if(abs({high_sum}) < {2**61 // _VOLUME_BASE}, {bigint_mean}, {decimal_mean})"
    )


def sample_stddev(count: str, total: str, *square_sums: str) -> Column:
    """Compute the sample standard deviation of `count` prices from the sums of their ticks and `SQUARE_TERMS`.

    The double-precision square root is accurate to a thousandth of a tick, so decimal arithmetic is only needed to
    decide the rounding direction near a tie. The result is null for a single price.
    """
    high, middle, low = (
        f"({count} * {sum_} - {term.format(total)})"
        for sum_, term in zip(square_sums, SQUARE_TERMS)
    )

    def scaled_variance(sql_type: str) -> str:
        return f"((CAST({high} AS {sql_type}) * {_PRICE_BASE} + {middle}) * {_PRICE_BASE} + {low})"

    denominator = f"if({count} > 1, {count} * ({count} - 1), NULL)"
    stddev = f"sqrt({scaled_variance('double')} / {denominator})"
    twice_midpoint = f"CAST(2 * floor({stddev}) + 1 AS decimal(13,0))"
    reaches_midpoint = f"4 * {scaled_variance('decimal(19,0)')} >= {twice_midpoint} * {twice_midpoint} * {denominator}"
    midpoint_offset = f"{stddev} - floor({stddev}) - 0.5D"
    rounds_up = f"if(abs({midpoint_offset}) < 0.001D, {reaches_midpoint}, {midpoint_offset} > 0)"
    return from_unscaled(f"floor({stddev}) + CAST({rounds_up} AS int)", PRICE)
