"""Helpers for applying batch transformations to each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallymap.staging import stage, staging_scope


def for_each_batch(
    stream: DataFrame,
    out: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Return a writer that passes each batch and its ID to ``process_batch`` and checkpoints to ``<out>/checkpoint``.

    Each batch is transformed by ``condense``, if given, and then staged. Staging computes it once no matter how
    often ``process_batch`` reads it, and allows adaptive query execution, which may be disabled in the streaming
    session. Staged data is cleaned up when the batch ends.
    """
    spark = stream.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(spark):
            process_batch(
                stage(condense(batch_df) if condense else batch_df, reader=spark),
                batch_id,
            )

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{out}/checkpoint"
    )
    return writer.foreachBatch(run_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
