"""Stock segmentation: sector inference and clustering by return, risk and trend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.comovement import MIN_DAYS
from candlemill.operators.indicators import BULLISH
from candlemill.operators.joins import join_lookup
from candlemill.operators.market import with_market_return
from candlemill.operators.ranking import with_position
from candlemill.operators.sectors import attach_sector
from candlemill.schemas import BAR_KEY
from candlemill.storage.scratch import materialize, materialize_if_large

NUM_CLUSTERS = 5
HOLDOUT_INTERVAL = 5

_CLUSTER_FEATURES = {
    "mean_return": "CAST(sum(daily_return_pct) AS double) / count(*)",
    "volatility": "stddev_samp(daily_return_pct)",
    "bullish_share": f"count_if(trend_signal = '{BULLISH}') / count(*)",
}


def infer_sectors(
    returns: DataFrame,
    sector_map: DataFrame,
    min_days: int = MIN_DAYS,
    holdout_interval: int = HOLDOUT_INTERVAL,
) -> DataFrame:
    """Assign each stock to the sector whose centroid is most similar to its market-residual returns.

    Centroids use training stocks only. Every `holdout_interval`th mapped stock, in symbol order, is held out with
    the role 'test', so that the accuracy of the predictions for unmapped stocks can be estimated.
    """
    returns = materialize(returns.selectExpr(*BAR_KEY, "daily_return_pct"), "returns")
    stocks = (
        returns.groupBy("symbol")
        .count()
        .filter(f"count >= {min_days}")
        .select("symbol")
    )
    stock_sectors = materialize(
        attach_sector(stocks, sector_map).withColumn(
            "is_mapped", F.isnotnull("sector")
        ),
        "stocks",
    )
    role_sql = f"CASE WHEN NOT is_mapped THEN 'unmapped' WHEN position % {holdout_interval} = 0 THEN 'test' ELSE 'train' END"
    roles = with_position(stock_sectors, ["is_mapped"], ["symbol"]).selectExpr(
        "symbol", f"{role_sql} AS role", "sector"
    )

    residuals = materialize(_compute_residual_returns(returns), "own-moves")
    training_set = residuals.join(roles.filter("role = 'train'"), "symbol")
    sector_totals = training_set.groupBy("sector", "date").agg(
        F.expr("sum(move) AS total")
    )
    l2_norm = F.sqrt(F.expr("sum(total * total)").over(Window.partitionBy("sector")))
    centroids = sector_totals.withColumn("sector_move", F.try_divide("total", l2_norm))
    # The model holds one value per sector and day, so its size is independent of the number of stocks.
    centroids_by_date = centroids.groupBy("date").agg(
        F.expr("collect_list(struct(sector, sector_move)) AS sectors")
    )

    best_matches = (
        join_lookup(residuals, materialize_if_large(centroids_by_date), ["date"])
        .selectExpr("symbol", "move", "inline(sectors)")
        .groupBy("symbol", "sector")
        .agg(F.expr("sum(move * sector_move) AS fit"))
        .groupBy("symbol")
        .agg(F.expr("max(struct(fit, sector)).sector AS best_sector"))
    )
    # Fall back to the most common training sector for stocks with no dates in common with the training set.
    predicted = F.coalesce(
        "best_sector",
        roles.filter("role = 'train'").selectExpr("mode(sector, true)").scalar(),
    )
    return roles.join(best_matches, "symbol", "left").select(
        "symbol",
        "role",
        F.expr("sector AS known_sector"),
        predicted.alias("predicted_sector"),
    )


def _compute_residual_returns(returns: DataFrame) -> DataFrame:
    """Regress each stock's returns on the market and return the residuals, scaled to weight all stocks equally."""
    paired_returns = with_market_return(returns).selectExpr(
        *BAR_KEY,
        "CAST(daily_return_pct AS double) AS y",
        "CAST(market_return AS double) AS x",
    )
    moments = paired_returns.selectExpr(
        "*",
        *(
            f"avg({a} * {b}) OVER (PARTITION BY symbol) AS {a}{b}"
            for a, b in ("xx", "xy", "yy")
        ),
    ).withColumn("beta", F.expr("coalesce(try_divide(xy, xx), 0)"))
    return moments.selectExpr(
        *BAR_KEY, "(y - beta * x) / sqrt(greatest(yy - beta * xy, 1e-8)) AS move"
    )


def cluster_stocks(
    indicators: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    min_days: int = MIN_DAYS,
    seed: int = 0,
) -> DataFrame:
    """Cluster stocks by k-means on their standardised mean return, volatility and share of bullish bars.

    Clusters are numbered from 1, ordered by their minimum symbol.
    """
    feature_aggs = (
        F.expr(f"{expr} AS {name}") for name, expr in _CLUSTER_FEATURES.items()
    )
    stocks = (
        indicators.groupBy("symbol")
        .agg(F.expr("count(*) AS days"), *feature_aggs)
        .filter(f"days >= {min_days}")
    )
    stocks = materialize(stocks.drop("days"), "behaviour")
    if stocks.isEmpty():
        return stocks.withColumn("cluster", F.lit(1))

    vectors = stocks.withColumn("point", array_to_vector(F.array(*_CLUSTER_FEATURES)))
    scaled = (
        StandardScaler(withMean=True, inputCol="point", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    assignments = (
        KMeans(k=num_clusters, maxIter=100, tol=0.01, seed=seed)
        .fit(scaled)
        .transform(scaled)
    )
    # One row per cluster, so the unpartitioned window and the broadcast are cheap.
    cluster_ids = assignments.groupBy("prediction").agg(
        F.expr("row_number() OVER (ORDER BY min(symbol)) AS cluster")
    )
    return assignments.join(F.broadcast(cluster_ids), "prediction").select(
        *stocks.columns, "cluster"
    )
