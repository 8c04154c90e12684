"""Cross-sectional queries: market-wide metrics, sector metrics and stock co-movement."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import comovement, market, sectors, signals
from candlemill.operators.metrics import filter_return_outliers
from candlemill.operators.restatements import with_split_adjusted_returns
from candlemill.queries.audits import split_adjusted_prices
from candlemill.queries.common import read_indicators, read_returns, read_sector_returns
from candlemill.sources.tables import Inputs


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advances, declines, signal counts and the advance-decline line."""
    return market.market_breadth(read_indicators(spark, data_dir))


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns by decile of distance from the 50-bar moving average."""
    return market.momentum_deciles(read_indicators(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns for each combination of RSI and trend signal."""
    return signals.signal_forward_returns(read_indicators(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding bullish or oversold stocks against the market, returning daily returns and equity curves."""
    indicators = with_split_adjusted_returns(
        read_indicators(spark, data_dir), split_adjusted_prices(spark, data_dir)
    )
    return signals.signal_backtest(indicators)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index for each sector."""
    return sectors.sector_index(read_sector_returns(spark, data_dir))


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's monthly rank alongside its rank in the previous month."""
    return sectors.sector_rotation(read_sector_returns(spark, data_dir))


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stocks per sector and day, with their excess return over the sector average."""
    return sectors.sector_leaders(read_sector_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily returns per sector and month."""
    return sectors.estimate_return_quantiles(read_sector_returns(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all same-sector stock pairs with highly correlated daily returns."""
    returns = filter_return_outliers(read_returns(spark, data_dir))
    return comovement.correlated_pairs(returns, Inputs(spark, data_dir).sector_map())


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of highly correlated stocks."""
    returns = filter_return_outliers(read_returns(spark, data_dir))
    return comovement.find_comovement_groups(
        returns, Inputs(spark, data_dir).sector_map()
    )


def approx_similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's approximate nearest neighbours by daily returns, across the whole market."""
    return comovement.find_similar_stocks(
        filter_return_outliers(read_returns(spark, data_dir))
    )
