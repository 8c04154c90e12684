"""Queries that train a model on the bars and return its output. Forecast models are saved to `model_path`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.learning import anomalies, factor, forecasts, segments
from candlemill.operators.metrics import filter_return_outliers
from candlemill.queries.common import (
    FORECAST_FROM,
    read_bars,
    read_indicators,
    read_returns,
)
from candlemill.sources.tables import Inputs
from candlemill.storage.scratch import materialize, create_scratch_dir


def next_day_direction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each stock's next close is higher, from `cutoff` on, training on earlier dates."""
    examples = materialize(
        forecasts.direction_examples(read_indicators(spark, data_dir)), "examples"
    )
    model = forecasts.train_direction(
        examples,
        cutoff,
        model_path or f"{create_scratch_dir(spark, 'models')}/direction",
    )
    return forecasts.predict_direction(examples.filter(F.col("date") >= cutoff), model)


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast each stock's volatility over its next five bars, from `cutoff` on, training on earlier dates."""
    examples = materialize(
        forecasts.build_volatility_examples(
            filter_return_outliers(read_returns(spark, data_dir))
        ),
        "examples",
    )
    model = forecasts.train_volatility(
        examples,
        cutoff,
        model_path or f"{create_scratch_dir(spark, 'models')}/volatility",
    )
    return forecasts.predict_volatility(examples.filter(F.col("date") >= cutoff), model)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's exposure to the common market factor in daily returns."""
    return factor.compute_market_factor(
        filter_return_outliers(read_returns(spark, data_dir))
    )


def infer_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each stock's sector from the co-movement of its returns with those of stocks in the sector map."""
    return segments.infer_sectors(
        filter_return_outliers(read_returns(spark, data_dir)),
        Inputs(spark, data_dir).sector_map(),
    )


def stock_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into five clusters by mean return, volatility and time spent in a bullish trend."""
    return segments.cluster_stocks(
        filter_return_outliers(read_indicators(spark, data_dir))
    )


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's anomaly score relative to the stored bars, with the reason for the score."""
    return anomalies.score_anomalies(
        Inputs(spark, data_dir).quotes(), read_bars(spark, data_dir)
    )
