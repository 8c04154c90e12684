"""Per-stock time series queries."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import calendar, indicators, oscillators, risk, signals
from candlemill.operators.metrics import moving_averages, filter_return_outliers
from candlemill.queries.common import read_bars, read_indicators, read_returns


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram for each bar."""
    return oscillators.compute_macd(read_bars(spark, data_dir))


def rsi_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI inputs: previous close, gain, loss, and the 14-bar average gain and loss."""
    return indicators.rsi_components(read_bars(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's smoothed RSI, for comparison with the mart's simple-average RSI."""
    return oscillators.smoothed_rsi(read_bars(spark, data_dir))


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and ATR, a volatility measure that covers price gaps and the intraday range."""
    return oscillators.average_true_range(read_bars(spark, data_dir))


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position of each close within its recent range, as a complement to the RSI."""
    return oscillators.stochastic_oscillator(read_bars(spark, data_dir))


def volume_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume confirmation indicators: on-balance volume, volume-weighted price and money flow index."""
    return oscillators.volume_flow(read_bars(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a stock's 20-bar moving average crosses its 50-bar moving average."""
    return signals.ma_crossovers(moving_averages(read_bars(spark, data_dir)))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that break out of the Bollinger Bands, with their relative volume and duration."""
    return signals.band_breakouts(read_indicators(spark, data_dir))


def signal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs of the same RSI or trend signal into episodes, with their length, price change and next signal."""
    return signals.signal_episodes(read_indicators(spark, data_dir))


def trend_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trend signal for each stock over a grid of moving average periods."""
    return signals.trend_period_sweep(read_bars(spark, data_dir))


def range_52_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 52-week high and low and its distance from them."""
    return risk.range_52_week(read_bars(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualised volatility, historical value at risk and maximum drawdown."""
    return risk.risk_summary(read_returns(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling 50-bar beta and correlation to the equal-weight market."""
    return risk.rolling_beta(filter_return_outliers(read_returns(spark, data_dir)))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return calendar.resample_bars(read_bars(spark, data_dir))


def filled_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all stocks to one trading calendar, forward-filling the close on missing days."""
    return calendar.filled_price_panel(read_bars(spark, data_dir))
