"""Forecasting models for a stock's next-close direction and future volatility.

To avoid look-ahead bias, features use only the current and preceding bars, and training uses only outcomes dated before
the cutoff. Models are saved in the standard MLlib format, so later days can be scored without retraining.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.exact import TICKS_PER_UNIT, to_ticks
from candlemill.functions.rolling import (
    bar_number,
    lead_bars,
    cumulative_agg,
    rolling_sum,
)
from candlemill.schemas import BAR_KEY

TRAILING_BARS = 20
FORECAST_BARS = 5

# Returns are squashed or clipped, because data errors and splits produce extreme outliers.
_DIRECTION_FEATURES = {
    "last_move": "tanh(coalesce(daily_return_pct, 0) / 4D)",
    "is_flat": "CAST(daily_return_pct <=> 0 AS double)",
    "strength": "(rsi_14 - 50D) / 50",
    "stretch": "tanh(coalesce(pct_from_ma50, 0) / 20D)",
}

# Window sizes, in bars, for the volatilities that are compared with the stock's long-run level.
_VOLATILITY_WINDOWS = (FORECAST_BARS, TRAILING_BARS, 60)
_VOLATILITY_FEATURES = (
    "trailing_vol",
    "long_run_vol",
    *(f"vol_{num_bars}" for num_bars in _VOLATILITY_WINDOWS),
)


def _with_features(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*feature_cols)))


def _build_training_set(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    cutoff: date,
    *priors: float,
) -> DataFrame:
    """Return the examples with an outcome before the cutoff, plus a row of all-zero features per label in `priors`.

    These synthetic rows keep the fit well defined when the training data is empty or has only one label value.
    """
    labelled = examples.filter(F.col("outcome_date") < cutoff).selectExpr(
        f"CAST({label} AS double) AS label", *feature_cols
    )
    priors_sql = ", ".join(f"{prior}D" for prior in priors)
    prior_rows = examples.sparkSession.sql(
        f"SELECT explode(array({priors_sql})), {', '.join('0D' for _ in feature_cols)}"
    )
    return _with_features(labelled.union(prior_rows), feature_cols)


def direction_examples(indicators: DataFrame) -> DataFrame:
    """Build features for each indicator mart row, with the `went_up` label and the `outcome_date` it became known."""
    labelled = indicators.withColumns(
        {"next_close": lead_bars("close"), "outcome_date": lead_bars("date")}
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _DIRECTION_FEATURES.items())
    return labelled.selectExpr(
        *BAR_KEY, "outcome_date", "next_close > close AS went_up", *feature_exprs
    )


def train_direction(
    examples: DataFrame, cutoff: date, model_path: str
) -> LogisticRegressionModel:
    """Fit a classifier for whether the next close is higher and save it to `model_path`, which must not exist."""
    training_set = _build_training_set(
        examples, list(_DIRECTION_FEATURES), "went_up", cutoff, 0, 1
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_set)
    model.save(model_path)
    return model


def predict_direction(
    examples: DataFrame, model: LogisticRegressionModel | str
) -> DataFrame:
    """Predict the probability of a higher next close, given a fitted model or the path to a saved one."""
    model = LogisticRegressionModel.load(model) if isinstance(model, str) else model
    scored = model.transform(_with_features(examples, list(_DIRECTION_FEATURES)))
    return scored.select(
        *BAR_KEY,
        "went_up",
        vector_to_array(F.col("probability"))[1].alias("up_probability"),
    )


def _stddev(num_bars: int) -> Column:
    variance = f"({num_bars} * squares_{num_bars} - total_{num_bars} * total_{num_bars}) / {num_bars * (num_bars - 1)}"
    return F.expr(f"sqrt({variance}) / {TICKS_PER_UNIT}")


def build_volatility_examples(returns: DataFrame) -> DataFrame:
    """Build features from each stock's 20th ordinary return onward, labelled with the `actual_vol` of the next five."""
    window_aggs = {
        "bar_no": bar_number(),
        "squares": cumulative_agg("sum(move * move)"),
        **{
            f"total_{num_bars}": rolling_sum("move", num_bars)
            for num_bars in (FORECAST_BARS, TRAILING_BARS)
        },
        **{
            f"squares_{num_bars}": rolling_sum("move", num_bars, "{0} * {0}")
            for num_bars in _VOLATILITY_WINDOWS
        },
    }
    volatility_cols = {
        "trailing_vol": _stddev(TRAILING_BARS),
        "realised_vol": _stddev(FORECAST_BARS),
        "long_run_vol": F.expr(f"sqrt(squares / bar_no) / {TICKS_PER_UNIT}"),
        **{
            f"vol_{num_bars}": F.expr(
                f"sqrt(squares_{num_bars} / least(bar_no, {num_bars})) / {TICKS_PER_UNIT}"
            )
            for num_bars in _VOLATILITY_WINDOWS
        },
    }
    outcome_cols = {
        "actual_vol": lead_bars("realised_vol", FORECAST_BARS),
        "outcome_date": lead_bars("date", FORECAST_BARS),
    }
    examples = (
        returns.withColumn("move", to_ticks("daily_return_pct"))
        .withColumns(window_aggs)
        .withColumns(volatility_cols)
    )
    labelled = examples.withColumns(outcome_cols).filter(f"bar_no >= {TRAILING_BARS}")
    return labelled.selectExpr(*BAR_KEY, *outcome_cols, *_VOLATILITY_FEATURES)


def train_volatility(
    examples: DataFrame, cutoff: date, model_path: str
) -> LinearRegressionModel:
    """Fit a regression for future minus trailing volatility and save it to `model_path`, which must not exist."""
    training_set = _build_training_set(
        examples, _VOLATILITY_FEATURES, "actual_vol - trailing_vol", cutoff, 0
    )
    model = LinearRegression(regParam=1e-3, solver="normal").fit(training_set)
    model.save(model_path)
    return model


def predict_volatility(
    examples: DataFrame, model: LinearRegressionModel | str
) -> DataFrame:
    """Predict future volatility, given a fitted model or the path to a saved one."""
    model = LinearRegressionModel.load(model) if isinstance(model, str) else model
    return model.transform(_with_features(examples, _VOLATILITY_FEATURES)).selectExpr(
        *BAR_KEY,
        "trailing_vol",
        "actual_vol",
        "greatest(trailing_vol + prediction, 0) AS predicted_vol",
    )
