"""Tests that validate the models against held-out labels, reference linear algebra and injected anomalies."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.learning import anomalies, forecasts
from candlemill.learning.factor import compute_market_factor
from candlemill.learning.segments import infer_sectors, cluster_stocks
from candlemill.operators.indicators import compute_indicators_from_bars
from candlemill.operators.metrics import filter_return_outliers
from candlemill.queries import models
from candlemill.queries.common import read_bars, read_returns
from candlemill.sources.nifty import sector_map
from tests.builders import (
    day,
    make_df,
    make_quote,
    make_returns_df,
    make_stored_bar,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, load_return_matrix


def to_pandas_by_symbol(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("symbol").sort_index()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_direction_holdout_auc_is_comparable_to_last_return_baseline(spark, data_dir):
    scored = models.next_day_direction(spark, data_dir).join(
        read_returns(spark, data_dir), schemas.BAR_KEY
    )
    predictions = to_pandas_by_symbol(scored.where("went_up IS NOT NULL"))
    baseline_auc = area_under_curve(
        predictions.daily_return_pct.astype(float).fillna(0), predictions.went_up
    )
    assert (
        area_under_curve(predictions.up_probability, predictions.went_up)
        >= baseline_auc - 0.02
    )
    assert ((predictions.up_probability - predictions.went_up) ** 2).mean() <= 0.26


def test_volatility_forecast_beats_trailing_volatility_baseline(spark, data_dir):
    predictions = to_pandas_by_symbol(models.volatility_forecast(spark, data_dir))
    model_mse, baseline_mse = (
        ((predictions[name] - predictions.actual_vol) ** 2).mean()
        for name in ("predicted_vol", "trailing_vol")
    )
    assert model_mse <= 0.95 * baseline_mse

    stock = predictions.loc[predictions.index[0]].set_index("date").sort_index()
    returns = load_return_matrix(data_dir).loc[predictions.index[0]].dropna()
    np.testing.assert_allclose(
        stock.trailing_vol, returns.rolling(20).std()[stock.index], atol=1e-6
    )
    np.testing.assert_allclose(
        stock.actual_vol, returns.rolling(5).std().shift(-5)[stock.index], atol=1e-6
    )


def volatility_examples(indicators: DataFrame) -> DataFrame:
    return forecasts.build_volatility_examples(filter_return_outliers(indicators))


@pytest.mark.parametrize(
    ("examples_of", "train", "predict"),
    [
        (
            forecasts.direction_examples,
            forecasts.train_direction,
            forecasts.predict_direction,
        ),
        (volatility_examples, forecasts.train_volatility, forecasts.predict_volatility),
    ],
)
def test_saved_forecast_model_has_no_lookahead_bias(
    spark, odd_dir, tmp_path, examples_of, train, predict
):
    cutoff = date(2024, 12, 2)
    bars = read_bars(spark, odd_dir)
    with_future, without_future = (
        examples_of(compute_indicators_from_bars(df))
        for df in (bars, bars.where(F.col("date") <= cutoff))
    )
    model = train(with_future, cutoff, str(tmp_path / "with_future"))
    train(without_future, cutoff, str(tmp_path / "without"))
    expected = (
        predict(with_future, model)
        .where(F.col("date") == cutoff)
        .drop("went_up", "actual_vol")
    )
    actual = (
        predict(without_future, str(tmp_path / "without"))
        .where(F.col("date") == cutoff)
        .drop("went_up", "actual_vol")
    )
    assert not expected.isEmpty()
    assert_same_rows(actual, expected)


def test_forecasts_fall_back_to_baseline_without_training_data(spark, odd_dir):
    cutoff = date(2000, 1, 1)
    assert models.next_day_direction(spark, odd_dir, cutoff).select(
        "up_probability"
    ).distinct().collect() == [(0.5,)]
    assert (
        models.volatility_forecast(spark, odd_dir, cutoff)
        .where("NOT predicted_vol <=> trailing_vol")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("tables", "basis_width"),
    [("odd_dir", 512), ("sample_dir", 512), ("sample_dir", 40)],
)
def test_market_factor_matches_leading_singular_vector(
    spark, request, tables, basis_width
):
    data_dir = request.getfixturevalue(tables)
    matrix = load_return_matrix(data_dir)
    loadings = (
        matrix.fillna(0) @ np.linalg.svd(matrix.fillna(0), full_matrices=False).Vh[0]
    )
    actual = to_pandas_by_symbol(
        compute_market_factor(
            filter_return_outliers(read_returns(spark, data_dir)), basis_width
        )
    )
    assert list(actual.return_count) == list(matrix.count(axis=1))
    np.testing.assert_allclose(
        actual.loading, loadings * np.sign(loadings.sum()), atol=1e-7
    )
    np.testing.assert_allclose(
        actual.explained_share, loadings**2 / (matrix**2).sum(axis=1), atol=1e-7
    )


def test_market_factor_loading_is_zero_when_all_returns_are_zero(spark):
    returns = make_returns_df(spark, pd.DataFrame(0.0, ["A"], [day(1), day(2)]))
    assert compute_market_factor(returns).collect() == [("A", 2, 0, None)]


def test_sector_inference_reaches_70_percent_holdout_accuracy(spark, large_sample_dir):
    stocks = to_pandas_by_symbol(models.infer_sectors(spark, large_sample_dir))
    mapped = stocks[stocks.known_sector.notna()]
    assert list(mapped.role) == [
        "train" if (position + 1) % 5 else "test" for position in range(len(mapped))
    ]
    assert set(stocks.drop(mapped.index).role) == {"unmapped"}
    held_out = mapped[mapped.role == "test"]
    assert (
        len(held_out) >= 100
        and (held_out.predicted_sector == held_out.known_sector).mean() >= 0.7
    )


def test_holdout_sector_labels_do_not_leak_into_training(spark):
    matrix = pd.DataFrame(
        np.random.default_rng(0).normal(size=(5, 60)),
        list("ABCDE"),
        map(day, range(60)),
    )
    sectors = sector_map(
        spark, [*((symbol, "Seen") for symbol in "ABCD"), ("E", "Unseen")]
    )
    returns = make_returns_df(spark, matrix)
    assert set(
        collect_sorted_tuples(infer_sectors(returns, sectors), "predicted_sector")
    ) == {("Seen",)}
    assert set(
        collect_sorted_tuples(
            infer_sectors(returns, sectors.limit(0)), "role", "predicted_sector"
        )
    ) == {("unmapped", None)}


def test_clusters_are_compact_and_numbered_by_min_symbol(spark, data_dir):
    stocks = to_pandas_by_symbol(models.stock_clusters(spark, data_dir))
    features = stocks.drop(columns="cluster").apply(
        lambda values: (values - values.mean()) / values.std()
    )
    centroids = features.groupby(stocks.cluster).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(stocks.cluster.unique()) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == stocks.cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(stocks)), stocks.cluster - 1].sum()
        <= 0.55 * (features**2).to_numpy().sum()
    )


def test_identical_stocks_share_cluster_even_if_fewer_than_five_clusters_result(spark):
    low_vol, high_vol = [0.1, -0.1] * 30, [5, -4] * 30
    matrix = pd.DataFrame(
        [high_vol, low_vol, high_vol, low_vol, [np.nan, *low_vol[1:]]],
        [*"ABCD", "SHORT"],
        map(day, range(60)),
    )
    clusters = cluster_stocks(
        make_returns_df(spark, matrix).withColumn("trend_signal", F.lit("Neutral"))
    )
    assert collect_sorted_tuples(clusters, "symbol", "cluster") == [
        ("A", 1),
        ("B", 2),
        ("C", 1),
        ("D", 2),
    ]
    assert clusters.where("symbol = 'A'").first()[1:4] == pytest.approx(
        (0.5, np.std(high_vol, ddof=1), 0)
    )


def test_flags_anomalies_that_pass_quality_gate_without_false_positives(spark):
    rng = Random(0)

    def make_typical_ohlcv() -> dict:
        open_price = rng.randint(980, 1020)
        close = rng.randint(980, 1020)
        high = max(open_price, close) + rng.randint(0, 9)
        low = min(open_price, close) - rng.randint(0, 9)
        return {
            "open": open_price,
            "high": high,
            "low": low,
            "close": close,
            "volume": rng.randint(500, 2000),
        }

    # Synthetic anomalies: quote ID -> (expected reason, field overrides).
    injected_anomalies = {
        205: ("price_jump", dict.fromkeys(schemas.PRICE_COLUMNS, 10_000)),
        210: ("outside_range", {"open": 1000, "high": 1001, "low": 990, "close": 1010}),
        215: ("volume_level", {"volume": 10**7}),
        220: ("day_range", {"high": 10_000}),
        225: ("unusable", {"volume": -1}),
        230: ("outside_range", {"open": 10_000}),
        235: ("outside_range", {"open": 100_000}),
    }
    stored_bars = make_df(
        spark,
        schemas.BARS,
        (make_stored_bar("A", day(n), 1, **make_typical_ohlcv()) for n in range(200)),
    )
    quotes = [
        make_quote(
            n, day(n) + timedelta(days=1), "A.NS", day(n), **make_typical_ohlcv()
        )
        for n in range(200, 240)
    ]
    quotes = [
        row | injected_anomalies.get(row["quote_id"], ("", {}))[1] for row in quotes
    ]
    quotes.append(
        make_quote(
            240,
            day(241),
            "A.NS",
            day(240),
            500,
            high=505,
            low=495,
            volume=1500,
            stock_splits=2,
        )
    )

    scores = anomalies.score_anomalies(
        make_df(spark, schemas.DAILY_QUOTES, quotes + quotes[:9]), stored_bars
    )
    assert scores.count() == len(quotes)
    flagged = collect_sorted_tuples(
        scores.where("is_suspect"), "quote_id", "reason", "passes_gate"
    )
    assert flagged == [
        (quote_id, reason, True) for quote_id, (reason, _) in injected_anomalies.items()
    ]
    top_anomalies = scores.orderBy(F.desc("score")).take(2)
    assert [row.quote_id for row in top_anomalies] == [235, 230] and top_anomalies[
        0
    ].score > top_anomalies[1].score > 1000
    assert collect_sorted_tuples(scores.where("is_unusable"), "quote_id") == [(225,)]
