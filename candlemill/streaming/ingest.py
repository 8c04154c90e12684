"""Streaming ingestion into the bronze store, with incremental updates to the indicator mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill import schemas
from candlemill.functions.feed import is_storable
from candlemill.operators.normalize import get_listed_quotes, get_quarantined_quotes
from candlemill.plans.incremental import update_indicator_mart
from candlemill.plans.inserts import find_missing_bars, with_origin
from candlemill.plans.marts import rebuild_indicator_mart
from candlemill.storage.bronze import STREAM_ORIGIN, BronzeStore
from candlemill.storage.scratch import cached
from candlemill.storage.warehouse import INDICATOR_MART, QUARANTINE, Warehouse
from candlemill.streaming.runner import run_stream


def ingest_batch(quotes: DataFrame, universe: DataFrame, warehouse: Warehouse) -> None:
    """Insert the first quote for each new key, regardless of age, and quarantine quotes that can't be stored.

    Batches should arrive in id order. A quote is quarantined as 'overtaken' if one with a higher id holds its key.
    """
    store = warehouse.store()
    with cached(get_listed_quotes(quotes, universe)) as listed_quotes:
        storable, rejected = listed_quotes.filter(
            is_storable()
        ), get_quarantined_quotes(listed_quotes)
        if store.last_streamed_id is not None:
            rejected = rejected.unionByName(_find_out_of_order_quotes(storable, store))
        warehouse.table(QUARANTINE).append_missing(rejected)
        store.insert(
            with_origin(
                find_missing_bars(storable, store, ["quote_id"]),
                STREAM_ORIGIN,
                "quote_id",
            )
        )


def _find_out_of_order_quotes(storable: DataFrame, store: BronzeStore) -> DataFrame:
    late_quotes = storable.filter(F.col("quote_id") < store.last_streamed_id).distinct()
    matched = late_quotes.join(
        store.read_matching(late_quotes, "origin", "origin_id"), schemas.BAR_KEY
    )
    out_of_order = matched.filter(
        (F.col("origin") == STREAM_ORIGIN) & (F.col("origin_id") > F.col("quote_id"))
    )
    return out_of_order.withColumn("reason", F.lit("overtaken")).select(
        *schemas.QUARANTINE.names
    )


def ingest_stream(
    quotes: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Stream quotes into the store. Unlike the scheduled load, this has no lookback limit and so leaves no gaps."""
    warehouse.store().create()
    return run_stream(
        quotes,
        lambda batch_df: ingest_batch(batch_df, universe, warehouse),
        warehouse,
        "ingest",
        every,
    )


def stream_indicators(
    quotes: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest quotes and update the indicator mart, recomputing the rows that follow a late bar.

    Updates are driven by the store's load timestamps, not the batch, so a failure between the writes is recoverable.
    """

    def process_batch(batch_df: DataFrame) -> None:
        ingest_batch(batch_df, universe, warehouse)
        update_indicator_mart(warehouse)

    warehouse.store().create()
    if not warehouse.table(INDICATOR_MART).exists:
        rebuild_indicator_mart(warehouse)
    return run_stream(quotes, process_batch, warehouse, "indicators", every)
