"""Run a streaming query that applies its micro-batches to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.storage.scratch import scratch_scope
from candlemill.storage.warehouse import Warehouse


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `apply_batch` on each micro-batch of `stream_df`, resuming from the warehouse checkpoint for `name`.

    With a `trigger_interval` such as '5 minutes', the query keeps running in the background. Without one, the call
    blocks until all currently available data has been processed.
    """

    def apply_batch_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            apply_batch(batch_df)

    checkpoint = warehouse.checkpoint_path(name)
    writer = stream_df.writeStream.foreachBatch(apply_batch_with_cleanup).option(
        "checkpointLocation", checkpoint
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
