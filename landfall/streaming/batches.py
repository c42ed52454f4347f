"""Helpers for running batch logic on a stream with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall import storage
from landfall.storage import OwnedFolder


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. If ``is_retry`` is true, an earlier attempt may have written some or all of its output."""

    rows: DataFrame
    id: int
    is_retry: bool


def start(
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``batch_handler``.

    A marker in the checkpoint folder records that a batch has started. Only retries, whose marker already exists, need
    to check the target for previously written rows, so the cost of a normal batch is independent of the target's size.
    """
    spark = stream.sparkSession
    owned_markers: list[OwnedFolder] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits the previous batch before starting this one, so the previous marker is safe to delete.
        while owned_markers:
            owned_markers.pop().remove()
        marker_path = f"{checkpoint}/begun/{batch_id}"
        is_retry = storage.exists(spark, marker_path)
        if not is_retry:
            owned_markers.append(OwnedFolder(spark, marker_path))
        batch_handler(MicroBatch(batch_df, batch_id, is_retry))

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse and unpersist it on exit. Blocks lost to an executor failure are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
