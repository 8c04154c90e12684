"""Date expressions that are independent of the session time zone and the system clock."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXCHANGE_ZONE = "Asia/Kolkata"

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def to_local_date(ts_col: str, time_zone: str = EXCHANGE_ZONE) -> Column:
    """Convert a timestamp to a date in the given time zone (the exchange's by default)."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(ts_col, time_zone))
    return F.date_from_unix_date(F.floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def truncate_to_utc_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({ts_col}) - pmod(unix_seconds({ts_col}), {_SECONDS_PER_HOUR}))"
    )


def week_start(date_col: str = "date") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def day_of_month_bitmask(date_col: str = "date") -> Column:
    """Return a bigint with only the bit for the day of the month set. A null date sets bit 0."""
    return F.expr(f"shiftleft(1L, coalesce(dayofmonth({date_col}), 0))")


def distinct_month_starts(dates: Collection[date]) -> set[date]:
    """Return the first day of each month that occurs in `dates`."""
    return {day.replace(day=1) for day in dates}


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal without a time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Check whether a date is in `dates`. Unlike `isin`, this avoids one JVM call per value."""
    literals = ", ".join(f"DATE '{value.isoformat()}'" for value in dates)
    return F.expr(f"{date_col} IN ({literals})" if dates else "false")


def in_lookback(as_of: Column | date, days_back: int) -> Column:
    """Check whether `date` is in the `days_back` calendar days before `as_of`, which is excluded as incomplete."""
    return F.col("date").between(
        F.date_sub(F.lit(as_of), days_back), F.date_sub(F.lit(as_of), 1)
    )


def latest_date(df: DataFrame) -> Column:
    """Return the maximum `date` as a scalar subquery, so that filters on it can be pushed down to the scan."""
    return df.selectExpr("max(date) AS latest_date").scalar()


def distinct_dates(df: DataFrame, date_col: Column | str = "date") -> list[date]:
    """Collect the sorted, distinct non-null dates. Safe for large inputs: there are at most 366 values per year."""
    return sorted(
        value
        for (value,) in df.select(date_col).distinct().collect()
        if value is not None
    )
