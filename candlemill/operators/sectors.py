"""Sector average returns, market-wide daily ranks and sector time series analysis.

Every stock appears on each date and one sector may contain most of them, so no window partition here holds a full
day of stocks. Averages are partial aggregates that are joined back, and ranks come from `with_rank`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.dates import month_start
from candlemill.functions.exact import mean_return
from candlemill.functions.rolling import cumulative_return_index
from candlemill.operators.joins import join_lookup
from candlemill.operators.ranking import (
    rank_slices,
    slice_stats_exprs,
    with_rank,
    with_quantile_slice,
)
from candlemill.storage.scratch import materialize, materialize_if_large

SECTOR_DAY_KEY = ["date", "sector"]

# Returns below this magnitude have at most 15 significant digits.
_DOUBLE_PRECISION_LIMIT = 10**11

# Columns that the sector mart inherits from the indicator mart.
INDICATOR_COLUMNS = [
    name for name in schemas.SECTOR_MART.names if name in schemas.INDICATOR_MART.names
]


def deduplicate_sector_map(sector_map: DataFrame) -> DataFrame:
    """Keep the first sector in sort order for each symbol, since the manually maintained map may list several."""
    return sector_map.groupBy("symbol").agg(F.expr("min(sector) AS sector"))


def attach_sector(df: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Add `sector`, which is null for unmapped stocks. Duplicate map entries never cause join fan-out."""
    return df.join(deduplicate_sector_map(sector_map), "symbol", "left").selectExpr(
        *df.columns, "sector"
    )


def aggregate_daily_sector_returns(df: DataFrame) -> DataFrame:
    """Compute each sector's daily bar count and equal-weight average return. Unmapped stocks form one null sector."""
    return df.groupBy(*SECTOR_DAY_KEY).agg(
        F.expr("count(*) AS stock_count"), mean_return().alias("sector_avg_return")
    )


def sector_avg_return(df: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Add the average return for each row's sector and date, computed over `population` (`df` by default)."""
    sector_averages = aggregate_daily_sector_returns(
        df if population is None else population
    ).drop("stock_count")
    return join_lookup(
        df, materialize_if_large(sector_averages), SECTOR_DAY_KEY, match_nulls=True
    )


def daily_return_rank(df: DataFrame) -> DataFrame:
    """Add each stock's market-wide daily rank by descending return. Ties leave gaps and null returns rank last."""
    return with_rank(
        df, ["date"], "daily_return_pct", "daily_return_rank", spread_by="symbol"
    )


def with_sector_avg_and_rank(
    df: DataFrame, sector_map: DataFrame | None = None
) -> DataFrame:
    """Add `sector_avg_return` and `daily_return_rank`, plus `sector` if a `sector_map` is given.

    Both metrics share one aggregation. The input is still scanned three times, so it should be materialized.
    """

    def maybe_attach_sector(bars: DataFrame) -> DataFrame:
        return bars if sector_map is None else attach_sector(bars, sector_map)

    sliced = with_quantile_slice(df, "daily_return_pct")
    grouped = maybe_attach_sector(sliced).groupingSets(
        [["date", "slice"], SECTOR_DAY_KEY], *SECTOR_DAY_KEY, "slice"
    )
    totals = grouped.agg(
        *slice_stats_exprs("daily_return_pct"), mean_return().alias("sector_avg_return")
    )
    totals = materialize(totals, "day-totals")
    slice_stats = totals.filter("slice IS NOT NULL")
    sector_averages = totals.filter("slice IS NULL")
    ranked = rank_slices(
        sliced,
        slice_stats,
        ["date"],
        "daily_return_pct",
        "daily_return_rank",
        spread_by="symbol",
    )
    return join_lookup(
        maybe_attach_sector(ranked),
        sector_averages.select(*SECTOR_DAY_KEY, "sector_avg_return"),
        SECTOR_DAY_KEY,
        match_nulls=True,
    )


def compute_sector_performance(
    indicators: DataFrame, sector_map: DataFrame
) -> DataFrame:
    """Build the sector mart from the stored indicator mart."""
    return with_sector_avg_and_rank(indicators, sector_map).selectExpr(
        *schemas.SECTOR_MART.names
    )


def sector_index(returns: DataFrame) -> DataFrame:
    """Compound each sector's daily average return into an index with a base value of 100."""
    level = cumulative_return_index("sector_avg_return", series="sector")
    return aggregate_daily_sector_returns(returns).select(
        "sector", "date", "stock_count", "sector_avg_return", level.alias("index_level")
    )


def sector_rotation(returns: DataFrame) -> DataFrame:
    """Rank non-null sectors each month by the sum of their daily average returns, and add the prior month's rank."""
    monthly_returns = (
        aggregate_daily_sector_returns(returns)
        .filter("sector IS NOT NULL AND sector_avg_return IS NOT NULL")
        .groupBy(month_start().alias("month_start"), "sector")
        .agg(
            F.expr("count(*) AS session_count"),
            F.expr("sum(sector_avg_return) AS return_sum"),
        )
    )
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("return_sum"))
    sector_window = Window.partitionBy("sector").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(sector_window) == F.add_months(
        "month_start", -1
    )
    ranked = monthly_returns.withColumn(
        "month_rank", F.rank().over(rank_window).cast("long")
    )
    return ranked.withColumn(
        "previous_rank",
        F.when(is_consecutive_month, F.lag("month_rank").over(sector_window)),
    )


def sector_leaders(returns: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` stocks per sector and date, including ties, with their excess return over the sector average.

    Each task emits only its `top_n` returns per group. A join then finds all stocks matching the group's top returns,
    so even a sector-wide tie is never concentrated in a single task.
    """
    non_null_returns = returns.selectExpr(
        "date", "symbol", "sector", "daily_return_pct"
    ).filter("daily_return_pct IS NOT NULL")
    non_null_returns = materialize(non_null_returns, "sector-returns")
    rank_window = Window.partitionBy(*SECTOR_DAY_KEY).orderBy(
        F.desc("daily_return_pct")
    )
    top_returns = (
        non_null_returns.withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .groupBy(*SECTOR_DAY_KEY, "daily_return_pct")
        .agg(F.expr("CAST(min(place) AS bigint) AS sector_rank"))
    )
    leaders = join_lookup(
        non_null_returns,
        materialize_if_large(top_returns),
        [*SECTOR_DAY_KEY, "daily_return_pct"],
        match_nulls=True,
    )
    return sector_avg_return(leaders, non_null_returns).selectExpr(
        "date",
        "symbol",
        "sector",
        "sector_rank",
        "daily_return_pct",
        "daily_return_pct - sector_avg_return AS excess_return",
    )


def sector_board(returns: DataFrame) -> DataFrame:
    """Compute each sector's daily return count, average return and top stock. Ties are broken by ascending symbol."""
    return (
        returns.filter("daily_return_pct IS NOT NULL")
        .groupBy(*SECTOR_DAY_KEY)
        .agg(
            F.expr("count(*) AS return_count"),
            mean_return().alias("avg_return"),
            F.expr(
                "min(struct(-daily_return_pct AS shortfall, symbol)).symbol AS best_symbol"
            ),
            F.expr("max(daily_return_pct) AS best_return"),
        )
    )


def estimate_return_quantiles(
    returns: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily returns per sector and month, using a mergeable sketch.

    The sketch stores doubles, so estimates large enough to lose precision are joined back to their exact returns.
    """
    group_cols = ["sector", "month_start"]
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    observations = returns.select(
        "sector",
        month_start().alias("month_start"),
        F.col("daily_return_pct").alias("exact"),
    )
    observations = observations.filter("exact IS NOT NULL").withColumn(
        "estimate", F.col("exact").cast("double")
    )
    percentile_expr = F.percentile_approx(
        "estimate", list(percentiles.values()), round(1 / rank_error)
    )
    monthly_stats = observations.groupBy(*group_cols).agg(
        F.expr("count(*) AS return_count"), percentile_expr.alias("estimates")
    )
    estimates = monthly_stats.selectExpr(
        *group_cols, "return_count", "posexplode(estimates) AS (place, estimate)"
    )

    large_returns = observations.filter(F.abs("exact") >= _DOUBLE_PRECISION_LIMIT)
    exact_lookup = large_returns.groupBy(*group_cols, "estimate").agg(
        F.expr("min(exact) AS exact")
    )
    joined = join_lookup(
        estimates,
        materialize_if_large(exact_lookup),
        [*group_cols, "estimate"],
        "left",
        match_nulls=True,
    )
    value = F.coalesce("exact", F.col("estimate").try_cast(schemas.RETURN))
    pivot_exprs = (
        F.max(F.when(F.col("place") == i, value)).alias(name)
        for i, name in enumerate(percentiles)
    )
    return joined.groupBy(*group_cols, "return_count").agg(*pivot_exprs)
