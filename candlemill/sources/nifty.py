"""Built-in ticker universe and sector map of large-cap NSE stocks, for warehouses without their own reference data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.functions.feed import TICKER_SUFFIX
from candlemill.session import create_literal_df
from candlemill.sources.tables import BACKFILL_LIST, DAILY_LIST, Inputs

# The Nifty 50 stocks that are loaded every day, by sector.
SYMBOLS_BY_SECTOR = {
    "Auto": ("BAJAJ-AUTO", "EICHERMOT", "HEROMOTOCO", "M&M", "MARUTI"),
    "Banking": ("AXISBANK", "HDFCBANK", "ICICIBANK", "INDUSINDBK", "KOTAKBANK", "SBIN"),
    "Cement": ("GRASIM", "ULTRACEMCO"),
    "Chemicals": ("UPL",),
    "Consumer": ("ASIANPAINT", "TITAN"),
    "Energy": ("BPCL", "COALINDIA", "NTPC", "ONGC", "POWERGRID", "RELIANCE"),
    "Finance": ("BAJAJFINSV", "BAJFINANCE", "SHRIRAMFIN"),
    "FMCG": ("BRITANNIA", "HINDUNILVR", "ITC", "NESTLEIND", "TATACONSUM"),
    "Infrastructure": ("ADANIENT", "ADANIPORTS", "LT"),
    "Insurance": ("HDFCLIFE", "SBILIFE"),
    "IT": ("HCLTECH", "INFY", "TCS", "TECHM", "WIPRO"),
    "Metals": ("HINDALCO", "JSWSTEEL", "TATASTEEL", "VEDL"),
    "Pharma": ("CIPLA", "DIVISLAB", "DRREDDY", "SUNPHARMA"),
    "Telecom": ("BHARTIARTL",),
}
# Stocks that are backfilled but have no sector mapping and no daily load.
BACKFILL_ONLY = ("TATAMOTORS",)

SECTORS = tuple(
    (symbol, sector)
    for sector, symbols in SYMBOLS_BY_SECTOR.items()
    for symbol in symbols
)
DAILY_TICKERS = tuple(symbol + TICKER_SUFFIX for symbol, _ in SECTORS)
BACKFILL_TICKERS = DAILY_TICKERS + tuple(
    symbol + TICKER_SUFFIX for symbol in BACKFILL_ONLY
)


def create_ticker_universe(
    spark: SparkSession,
    tickers: Iterable[str] = DAILY_TICKERS,
    list_name: str = DAILY_LIST,
) -> DataFrame:
    """Create a DataFrame of the given tickers, each tagged with `list_name`."""
    return create_literal_df(
        spark, [(ticker, list_name) for ticker in tickers], schemas.TICKER_UNIVERSE
    )


def sector_map(
    spark: SparkSession, pairs: Iterable[tuple[str, str]] = SECTORS
) -> DataFrame:
    """Create a sector lookup DataFrame from (symbol, sector) pairs."""
    return create_literal_df(spark, pairs, schemas.SECTOR_MAP)


class NiftyInputs(Inputs):
    """Input tables that use the built-in ticker lists and sector map."""

    def ticker_lists(self) -> DataFrame:
        return create_ticker_universe(self.spark).unionByName(
            create_ticker_universe(self.spark, BACKFILL_TICKERS, BACKFILL_LIST)
        )

    def sector_map(self) -> DataFrame:
        return sector_map(self.spark)
