"""Conversions from raw vendor data to the bronze schema, and validation rules for bars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.exact import TICKS_PER_UNIT, from_unscaled
from candlemill.schemas import PRICE, PRICE_COLUMNS

TICKER_SUFFIX = ".NS"
MAX_SYMBOL_LENGTH = 20

# Exclusive upper bounds: the smallest price that rounds to 10^8, and the smallest volume that overflows a bigint.
_PRICE_LIMIT = 99_999_999.99995
_VOLUME_LIMIT = 2.0**63


def _price_in_range_sql(column: str) -> str:
    return f"abs({column}) < {_PRICE_LIMIT!r}D"


def _volume_in_range_sql(column: str) -> str:
    return f"{column} >= -{_VOLUME_LIMIT!r}D AND {column} < {_VOLUME_LIMIT!r}D"


def _has_overflow_sql(prefix: str) -> str:
    checks = [
        *(_price_in_range_sql(prefix + name) for name in PRICE_COLUMNS),
        _volume_in_range_sql(f"{prefix}volume"),
    ]
    return f"NOT coalesce({' AND '.join(checks)}, true)"


def _raw_price_to_ticks_sql(column: str) -> str:
    # A double's shortest decimal representation reaches a rounding midpoint if and only if the double is at least the
    # double nearest to that midpoint. Comparing the two avoids the per-value string conversion of a cast.
    floor_ticks = f"floor(abs({column}) * {TICKS_PER_UNIT})"
    abs_ticks = f"{floor_ticks} + CAST(abs({column}) >= ({floor_ticks} + 0.5D) / {TICKS_PER_UNIT} AS int)"
    return f"if({_price_in_range_sql(column)}, if({column} < 0, -1, 1) * ({abs_ticks}), NULL)"


def ticker_to_symbol(ticker_col: str = "ticker") -> Column:
    """Remove every literal occurrence of the exchange suffix from a ticker, preserving case and whitespace."""
    return F.replace(ticker_col, F.lit(TICKER_SUFFIX))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Apply this before any comparison, since Spark orders NaN above every number."""
    return F.expr(f"nanvl({column}, NULL)")


def is_price_in_range(column: str) -> Column:
    """Check whether a raw price fits the stored type after rounding. Return null for a null price."""
    return F.expr(_price_in_range_sql(column))


def to_stored_price(column: str) -> Column:
    """Round a raw price to four places, based on its shortest decimal representation. Return null on overflow."""
    return from_unscaled(_raw_price_to_ticks_sql(column), PRICE)


def to_stored_volume() -> Column:
    """Truncate the raw volume toward zero. Return null on overflow."""
    return F.expr(f"CAST(if({_volume_in_range_sql('volume')}, volume, NULL) AS bigint)")


def has_overflow() -> Column:
    """Check whether any raw OHLCV value overflows its stored type. NaN must already be replaced with null."""
    return F.expr(_has_overflow_sql(""))


def any_overflow(bars_col: str) -> Column:
    """Check whether `has_overflow` holds for any element of an array of raw bars."""
    return F.expr(f"exists({bars_col}, bar -> {_has_overflow_sql('bar.')})")


def has_long_symbol() -> Column:
    """Check whether the symbol is longer than `MAX_SYMBOL_LENGTH`."""
    return F.expr(f"length(symbol) > {MAX_SYMBOL_LENGTH}")


def is_storable() -> Column:
    """Check whether a raw bar meets the bronze table's constraints. See `storage_rejection_reason` for failures."""
    return F.isnotnull("date") & ~has_long_symbol() & ~has_overflow()


def storage_rejection_reason() -> Column:
    """Return the reason a raw bar can't be stored, or null if it can."""
    return (
        F.when(F.isnull("date"), "no_date")
        .when(F.isnull("symbol"), "no_symbol")
        .when(has_long_symbol(), "long_symbol")
        .when(has_overflow(), "overflow")
    )


def has_nonpositive_price() -> Column:
    """Quality gate rule: check whether any price is zero or negative, ignoring nulls."""
    return F.expr("coalesce(least(open, high, low, close) <= 0, false)")


def has_high_below_low() -> Column:
    """Quality gate rule: check whether `high` is below `low`."""
    return F.expr("coalesce(high < low, false)")


def has_critical_null() -> Column:
    """Quality gate rule: check whether `date`, `symbol` or `close` is null."""
    return F.expr("date IS NULL OR symbol IS NULL OR close IS NULL")


def fails_quality_gate() -> Column:
    """Check whether a bar violates any quality gate rule."""
    return has_nonpositive_price() | has_high_below_low() | has_critical_null()


def is_valid_bar() -> Column:
    """Check whether a bar is valid for the model layers.

    Unlike the quality gate, this ignores `open` but requires non-null `high` and `low`.
    """
    return F.expr(
        "close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL"
    )


def is_valid_after_rounding() -> Column:
    """Check whether a raw bar can be stored and would pass `is_valid_bar` after its prices are rounded."""
    has_valid_range = f"high >= low OR {_raw_price_to_ticks_sql('high')} = {_raw_price_to_ticks_sql('low')}"
    return is_storable() & F.expr(
        f"close >= {0.5 / TICKS_PER_UNIT!r}D AND ({has_valid_range})"
    )
