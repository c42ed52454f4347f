"""Apply change data capture (CDC) events from a keyed topic to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_validate_utf8
from pyspark.sql.streaming import StreamingQuery

from landfall.jobs.state import KeyedState
from landfall.operators.decode import decode_json
from landfall.sinks import Table
from landfall.spec import LINEAGE_COLUMNS, JobSpec
from landfall.streaming.batches import MicroBatch, start
from landfall.streaming.ingest import of_topic


def apply_changes(
    stream: DataFrame,
    spec: JobSpec,
    table: Table,
    key_column: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each message key's latest payload into the unpartitioned ``table``, and delete the key on a tombstone.

    Messages without a valid UTF-8 key or with a malformed payload are ignored. Each micro-batch writes one row per
    changed key (see ``KeyedState``). Keys are soft-deleted with ``is_deleted`` so that an older, out-of-order message
    cannot restore them. Use ``get_live_rows`` to read the table.
    """
    key = try_validate_utf8(col("msg_key").cast("string"))
    is_deleted = col("msg_value").isNull()
    changes_df = (
        decode_json(of_topic(stream, spec).filter(key.isNotNull()), spec.fields)
        .filter(is_deleted | col("payload").isNotNull())
        .select(
            key.alias(key_column),
            "payload.*",
            *LINEAGE_COLUMNS,
            is_deleted.alias("is_deleted"),
        )
    )
    table.prepare(changes_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        KeyedState(table, [key_column]).append(batch.rows)

    return start(changes_df, process_batch, checkpoint, every)


def get_live_rows(table: Table, key_column: str) -> DataFrame:
    """Return the latest row for each key in a CDC table, excluding deleted keys."""
    return (
        KeyedState(table, [key_column])
        .read()
        .filter(~col("is_deleted"))
        .drop("is_deleted")
    )
