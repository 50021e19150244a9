"""Streaming sinks with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threatloom.sources.table import Batch


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval` (such as "30 seconds"), the query processes all available input and stops.
    """

    folder: str
    interval: str | None = None


def _build_stream_writer(stream: DataFrame, config: Progress) -> DataStreamWriter:
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return stream.writeStream.option("checkpointLocation", config.folder).trigger(
        **trigger
    )


def append_to_folder(
    stream: DataFrame, output_dir: str, config: Progress
) -> StreamingQuery:
    """Append to Parquet. Spark readers use the sink's metadata log to see only committed batches."""
    return _build_stream_writer(stream, config).format("parquet").start(output_dir)


def for_each_batch(
    stream: DataFrame,
    write_fn: Callable[[DataFrame, Batch], None],
    config: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_fn` for each micro-batch, with a `Batch` key that is stable across replays.

    Tables commit the key together with the rows, so a batch written just before a crash is not
    written again. The key includes the query id that Spark stores in the checkpoint directory.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, Batch(f"stream-{query_id}", batch_id))

    return (
        _build_stream_writer(stream, config)
        .outputMode(output_mode)
        .foreachBatch(write_batch)
        .start()
    )
