"""Exactly-once streaming ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from landfall.jobs.archive import append_raw_messages
from landfall.jobs.ingest import validate_spec, land
from landfall.session import concurrently
from landfall.sinks import Table
from landfall.spec import JobSpec
from landfall.streaming.batches import MicroBatch, cached, start


def of_topic(messages: DataFrame, spec: JobSpec) -> DataFrame:
    """Filter messages to the spec's topic."""
    return messages.filter(col("topic") == spec.topic)


def ingest_incremental(
    stream: DataFrame,
    spec: JobSpec | str,
    table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each micro-batch of the spec's topic as one run, with per-batch deduplication and no late-data cutoff.

    The spec is applied within each batch and is not part of the checkpoint. To evolve the schema, stop the job and
    restart it with the extended spec; the new columns are added to the table.
    """
    spec = validate_spec(stream.sparkSession, spec)

    def process_batch(batch: MicroBatch) -> None:
        land(batch.rows, spec, table, guarded=batch.is_retry)

    return start(of_topic(stream, spec), process_batch, checkpoint, every)


def fan_out_topics(
    stream: DataFrame,
    routes: Sequence[tuple[JobSpec, Table]],
    unrouted_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Route a multi-topic stream to one table per spec, writing messages from other topics to ``unrouted_table``.

    Each batch is read once and written to the tables concurrently. If the job stops between writes, the retry appends
    only the rows missing from each table.
    """
    topics = [spec.topic for spec, _ in routes]

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as messages:
            # Materialize the cache first, or concurrent writers would each populate it on different executors.
            messages.select("topic").write.format("noop").mode("append").save()

            def write_route(route: tuple[JobSpec | None, Table]) -> None:
                spec, table = route
                if spec is None:
                    append_raw_messages(
                        messages.filter(~col("topic").isin(topics)),
                        table,
                        guarded=batch.is_retry,
                    )
                else:
                    land(of_topic(messages, spec), spec, table, guarded=batch.is_retry)

            concurrently(
                messages.sparkSession, write_route, [*routes, (None, unrouted_table)]
            )

    return start(stream, process_batch, checkpoint, every)
