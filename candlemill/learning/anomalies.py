"""Anomaly scoring for vendor errors that pass the quality gate, such as a misplaced decimal point or a close above the high.

Each bar is described by a few ratios, normalized by per-stock baselines. The model consists of the median and tail
quantiles of each ratio over the stored bars, so it is robust to the few errors already in the store.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.feed import fails_quality_gate
from candlemill.functions.rolling import preceding_frame, stock_window, lag_bars
from candlemill.operators.joins import join_lookup
from candlemill.operators.keys import last_bar_per_key
from candlemill.operators.normalize import normalize_quotes
from candlemill.schemas import BAR_KEY, NUMERIC_COLUMNS
from candlemill.storage.scratch import materialize

# Fraction of the stored bars in each tail. A ratio at a tail quantile scores 1.
TAIL_FRACTION = 0.005
ANOMALY_SCORE_THRESHOLD = 3.0

# Prior for a stock's baseline move: this many pseudo-observations of this relative change.
_PRIOR_DAYS = 5
_PRIOR_MOVE = 0.01

# Minimum distance between the median and a tail quantile, for ratios that are normally constant.
_MIN_SPREAD = 0.01

# Sentinel quote id that gives stored bars precedence over incoming quotes.
_STORED_BAR_SENTINEL = 2**63 - 1

# A price jump is the smallest of these changes, to avoid flagging reported splits or the bar after a bad one.
_CLOSE_RATIOS = (
    "close / prev_close",
    "close / earlier_close",
    "close * split / prev_close",
)
_ABS_LOG_RETURNS_SQL = ", ".join(f"abs(ln({ratio}))" for ratio in _CLOSE_RATIOS)
_RATIOS = {
    "price_jump": f"least({_ABS_LOG_RETURNS_SQL}) / usual_move",
    "open_gap": "ln(open / close) / usual_move",
    "day_range": "ln(high / low) / usual_move",
    "outside_range": "greatest(ln(greatest(open, close) / high), ln(low / least(open, close)), 0) / usual_move",
    "volume_level": "ln(volume) - usual_volume",
}


@dataclass(frozen=True)
class NormalRange:
    """The median and tail quantiles of one ratio."""

    low: float
    median: float
    high: float

    def score(self, ratio_col: str) -> Column:
        """Return the ratio's distance from the median, divided by the quantile spread on that side."""
        lower_spread, upper_spread = (
            max(abs(bound - self.median), _MIN_SPREAD)
            for bound in (self.low, self.high)
        )
        return F.greatest(
            (self.median - F.col(ratio_col)) / lower_spread,
            (F.col(ratio_col) - self.median) / upper_spread,
        )


def _sanitize_for_log(bars: DataFrame) -> DataFrame:
    """Cast the numeric columns to double, replacing non-positive and non-finite values with null."""
    return bars.withColumns(
        {
            name: F.expr(
                f"CAST(if({name} > 0 AND {name} < double('inf'), {name}, NULL) AS double)"
            )
            for name in NUMERIC_COLUMNS
        }
    )


def _with_ratios(bars: DataFrame) -> DataFrame:
    return bars.withColumns({name: F.expr(expr) for name, expr in _RATIOS.items()})


def with_baselines(bars: DataFrame) -> DataFrame:
    """Add baselines from each stock's preceding bars: the last two closes, the typical move and the mean log volume."""
    history_window = preceding_frame(stock_window())
    # The baseline move is a geometric mean, which is robust to a few outliers. Unchanged prices are excluded.
    log_move = F.ln("change")
    log_move_sum = F.coalesce(
        F.sum(log_move).over(history_window), F.lit(0)
    ) + _PRIOR_DAYS * math.log(_PRIOR_MOVE)
    baselines = {
        "earlier_close": lag_bars("prev_close"),
        "usual_move": F.exp(
            log_move_sum / (F.count(log_move).over(history_window) + _PRIOR_DAYS)
        ),
        "usual_volume": F.avg(F.ln("volume")).over(history_window),
    }
    with_prev_close = bars.withColumn(
        "prev_close", F.last("close", ignorenulls=True).over(history_window)
    )
    return (
        with_prev_close.withColumn("change", F.expr("abs(ln(close / prev_close))"))
        .withColumns(baselines)
        .drop("change")
    )


def fit_normal_ranges(bars: DataFrame) -> dict[str, NormalRange]:
    """Fit the normal range of each ratio on the output of `with_baselines`, omitting ratios with no values."""
    ratios = _with_ratios(bars.withColumn("split", F.lit(1)))
    quantiles = ratios.approxQuantile(
        list(_RATIOS), [TAIL_FRACTION, 0.5, 1 - TAIL_FRACTION], TAIL_FRACTION / 5
    )
    return {
        name: NormalRange(*values) for name, values in zip(_RATIOS, quantiles) if values
    }


def score_anomalies(
    quotes: DataFrame,
    stored_bars: DataFrame,
    threshold: float = ANOMALY_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each distinct quote by its most anomalous ratio, and report that ratio in `reason`.

    A quote with no date, a missing, infinite or negative value, or a price of 0 is flagged as suspect with the
    reason 'unusable', regardless of its score. `passes_gate` distinguishes the quotes that only this model flags
    from those the quality gate would also reject.
    """
    is_finite = "open + high + low + close + volume < double('inf')"
    checks = {
        "passes_gate": ~fails_quality_gate(),
        "is_usable": F.expr(
            f"date IS NOT NULL AND least(open, high, low, close) > 0 AND volume >= 0 AND {is_finite}"
        ),
        "split": F.expr(
            "if(stock_splits > 0 AND stock_splits < double('inf'), stock_splits, 1)"
        ),
    }
    incoming = _sanitize_for_log(normalize_quotes(quotes).withColumns(checks))

    # A stock's history is its stored bars plus the latest quote for each date that isn't stored.
    stored = _sanitize_for_log(stored_bars).withColumn(
        "quote_id", F.lit(_STORED_BAR_SENTINEL)
    )
    history = stored.unionByName(
        incoming.filter("date IS NOT NULL").selectExpr(*stored.columns)
    )
    baselines = materialize(
        with_baselines(last_bar_per_key(history, ["quote_id"])), "expectations"
    )
    ranges = fit_normal_ranges(
        baselines.filter(F.col("quote_id") == _STORED_BAR_SENTINEL)
    )

    scores = {"none": F.lit(0.0)} | {
        name: normal_range.score(name) for name, normal_range in ranges.items()
    }
    top_reason = F.coalesce(
        *(F.expr(f"if({name} = score, '{name}', NULL)") for name in scores)
    )
    return (
        _with_ratios(
            join_lookup(
                incoming, baselines.drop("quote_id", *NUMERIC_COLUMNS), BAR_KEY, "left"
            )
        )
        .withColumns(scores)
        .withColumns(
            {
                "score": F.greatest(F.lit(0.0), *scores),
                "is_unusable": F.expr("is_usable IS NOT TRUE"),
            }
        )
        .withColumn(
            "reason", F.when(F.col("is_unusable"), "unusable").otherwise(top_reason)
        )
        .select("quote_id", *BAR_KEY, "score", "reason", "is_unusable", "passes_gate")
        .distinct()
        .withColumn("is_suspect", F.col("is_unusable") | (F.col("score") > threshold))
    )
