"""Insert-only merges and upserts against a table's existing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.jobs.ingest import RunReport, land
from landfall.operators.dedup import keep_latest
from landfall.sinks import Table
from landfall.spec import LINEAGE_COLUMNS, JobSpec


def merge_new_events(
    messages: DataFrame, spec: JobSpec, table: Table, *, processed_at: int | None = None
) -> RunReport:
    """Insert only events whose dedup key is not in any partition of the table; the rest are counted as skipped.

    Only the table's key columns are read, and existing rows are not modified. The merge is idempotent.
    """
    existing_df = table.read() if table.exists() else None
    return land(
        messages, spec, table, processed_at=processed_at, skip_keys_of=existing_df
    )


def upsert_partitions(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LINEAGE_COLUMNS,
) -> None:
    """Upsert ``changes`` by rewriting the affected partitions, keeping the latest row per key by ``order``.

    Use this when the key determines the partition and changes affect few partitions, such as counts per time window.
    The resulting table needs no deduplication on read. For changes spread across many partitions, use ``KeyedState``.
    """
    if table.prepare(changes.schema):
        table.append(keep_latest(changes, keys, order))
        return
    affected_partitions = table.partitions_of(changes)
    versions = changes.unionByName(
        table.read().filter(table.in_partitions(affected_partitions)),
        allowMissingColumns=True,
    )
    table.replace_partitions(keep_latest(versions, keys, order), affected_partitions)
