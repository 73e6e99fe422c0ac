"""Structured Streaming jobs.

Each job returns its writer with the checkpoint set, so the caller chooses the trigger: ``run_available_now`` for a
scheduled catch-up, or ``start`` to run continuously. Batches are idempotent, so replaying one after a restart is safe.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nimbostar.sources.files import batched_listing
from nimbostar.sources.scratch import scratch_scope


def for_each_batch(
    stream: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that passes each batch's new or updated rows to ``handler``, then clears its scratch files."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, batch_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    with batched_listing(spark):
        writer.trigger(availableNow=True).start().awaitTermination()
