"""Per-stock returns and rolling statistics.

Window frames count bars, not days, so a return spans holidays and dropped rows. There is no warm-up period: a partial
window uses the available bars. The input must have one row per (date, symbol), with a positive close.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions import exact
from candlemill.functions.rolling import (
    bar_number,
    stock_window_desc,
    lag_bars,
    rolling_sum,
)

FAST_BARS = 20
SLOW_MA_PERIOD = 50

# The statistical analyses treat a larger daily move, in percent, as a stock split or a data error.
MAX_ABS_RETURN_PCT = 20

# A metric is a pair of (intermediate window columns, output columns derived from them). The window columns of several
# metrics are evaluated together, in two passes over the sorted bars.
MetricSpec = tuple[dict[str, Column], dict[str, Column]]


def _daily_return_metric() -> MetricSpec:
    return {"prev_ticks": lag_bars("ticks")}, {
        "daily_return_pct": exact.percent_change("prev_ticks", "ticks")
    }


def _rolling_close_sum(bars: int) -> dict[str, Column]:
    return {"bar_no": bar_number(), f"ticks_{bars}": rolling_sum("ticks", bars)}


def _close_ma_metric(bars: int) -> MetricSpec:
    mean = exact.decimal_divide(
        f"ticks_{bars}", f"least(bar_no, {bars}) * 100", schemas.MEAN_PRICE
    )
    return _rolling_close_sum(bars), {f"ma_{bars}": mean}


def _volume_ma_metric(bars: int) -> MetricSpec:
    terms = ("CAST({0} IS NOT NULL AS int)", *exact.VOLUME_TERMS)
    sums = {
        f"volume_{bars}_{index}": rolling_sum("volume", bars, term)
        for index, term in enumerate(terms)
    }
    return sums, {f"vol_ma_{bars}": exact.mean_volume(*sums)}


def _stddev_metric(bars: int) -> MetricSpec:
    terms = enumerate(exact.SQUARE_TERMS)
    square_sums = {
        f"squares_{bars}_{index}": rolling_sum("ticks", bars, term)
        for index, term in terms
    }
    stddev = exact.sample_stddev(
        f"least(bar_no, {bars})", f"ticks_{bars}", *square_sums
    )
    return _rolling_close_sum(bars) | square_sums, {f"stddev_{bars}": stddev}


def _with_metrics(bars: DataFrame, *specs: MetricSpec) -> DataFrame:
    window_cols = {name: expr for inputs, _ in specs for name, expr in inputs.items()}
    output_cols = {name: expr for _, outputs in specs for name, expr in outputs.items()}
    windowed = bars.withColumn("ticks", exact.to_ticks("close")).withColumns(
        window_cols
    )
    return windowed.withColumns(output_cols).drop("ticks", *window_cols)


def previous_close(bars: DataFrame) -> DataFrame:
    """Add `prev_close`, null on a stock's first bar."""
    return bars.withColumn("prev_close", lag_bars("close"))


def daily_return(bars: DataFrame) -> DataFrame:
    """Add `daily_return_pct`, the percent change in close from the previous bar, to four decimal places."""
    return _with_metrics(bars, _daily_return_metric())


def moving_averages(bars: DataFrame, *lengths: int) -> DataFrame:
    """Add `ma_<n>`, the mean close to two decimal places, for each length. Defaults to `ma_20` and `ma_50`."""
    return _with_metrics(
        bars, *map(_close_ma_metric, lengths or (FAST_BARS, SLOW_MA_PERIOD))
    )


def volume_average(bars: DataFrame, length: int = FAST_BARS) -> DataFrame:
    """Add `vol_ma_<n>`, the moving average of non-null volumes, rounded to a whole number."""
    return _with_metrics(bars, _volume_ma_metric(length))


def rolling_stddev(bars: DataFrame, length: int = FAST_BARS) -> DataFrame:
    """Add `stddev_<n>`, the sample standard deviation of the close to four decimal places."""
    return _with_metrics(bars, _stddev_metric(length))


def daily_metrics(staged: DataFrame) -> DataFrame:
    """Compute the daily metrics layer: each bar's return, close and volume moving averages, and standard deviation."""
    return _with_metrics(
        staged,
        _daily_return_metric(),
        _close_ma_metric(FAST_BARS),
        _close_ma_metric(SLOW_MA_PERIOD),
        _volume_ma_metric(FAST_BARS),
        _stddev_metric(FAST_BARS),
    )


def filter_return_outliers(
    returns: DataFrame, max_abs_pct: int = MAX_ABS_RETURN_PCT
) -> DataFrame:
    """Keep the rows whose absolute `daily_return_pct` is at most `max_abs_pct`."""
    return returns.filter(f"abs(daily_return_pct) <= {max_abs_pct}")


def get_latest_bars(bars: DataFrame, num_bars: int) -> DataFrame:
    """Return the latest `num_bars` bars for each stock. Spark pushes the limit down before the shuffle."""
    return (
        bars.withColumn("age", F.row_number().over(stock_window_desc()))
        .filter(f"age <= {num_bars}")
        .drop("age")
    )


def compute_returns_for_date(bars: DataFrame, target_date: Column) -> DataFrame:
    """Compute one date's closes and returns. Unlike `daily_return`, shuffles one row per stock and needs no sort."""
    by_symbol = bars.withColumn("day", target_date).groupBy("symbol")
    closes = by_symbol.agg(
        F.expr("max(day) AS date"),
        F.expr("max(close) FILTER (WHERE date = day) AS close"),
        F.expr("max_by(close, date) FILTER (WHERE date < day) AS prev_close"),
    )
    return_pct = exact.price_percent_change("prev_close", "close").alias(
        "daily_return_pct"
    )
    return closes.filter("close IS NOT NULL").select(
        "date", "symbol", "close", return_pct
    )
