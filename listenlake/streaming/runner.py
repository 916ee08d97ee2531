"""Helper for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handle`` with each micro-batch and its batch ID.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all available data and terminates. The last batch is replayed after a
    failure, so handlers must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
