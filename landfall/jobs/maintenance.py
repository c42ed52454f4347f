"""Nightly table maintenance: compact small files and clean up expired ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.jobs.compact import plan_merges, rewrite_files
from landfall.plans.orphans import find_unreferenced_files
from landfall.scratch import write_and_read
from landfall.session import concurrently
from landfall.sinks import TARGET_FILE_BYTES, ParquetTable
from landfall.sinks.iceberg import ORPHAN_GRACE_MS, SNAPSHOT_MAX_AGE_MS


@dataclass(frozen=True)
class MaintenancePlan:
    """Output of one table's maintenance run: the initial file listing, the compaction plan and the files to remove."""

    files: DataFrame
    plan: DataFrame
    orphans: DataFrame


def run_nightly_maintenance(
    tables: Sequence[ParquetTable],
    output_dir: str,
    now_ms: int,
    target_bytes: int = TARGET_FILE_BYTES,
    retention_ms: int = SNAPSHOT_MAX_AGE_MS,
    grace_ms: int = ORPHAN_GRACE_MS,
) -> dict[str, MaintenancePlan]:
    """For each table, write a compaction plan to a new ``output_dir``, execute exactly that plan, then ``clean_up``.

    Partitions with uncommitted files are skipped until those are resolved, since compaction would commit their rows.
    Each partition is replaced atomically; after an interruption, rerun with a different ``output_dir`` to finish.
    """

    def maintain_table(table: ParquetTable) -> MaintenancePlan:
        def write_output(name: str, df: DataFrame) -> DataFrame:
            return write_and_read(df, f"{output_dir}/{table.name}/{name}")

        files = write_output("files", table.files())
        skipped_partitions = table.partitions_of(table.ledger().uncommitted(files))
        eligible_files = files.filter(
            ~table.in_partitions(skipped_partitions).eqNullSafe(True)
        )
        plan = write_output("plan", plan_merges(table, eligible_files, target_bytes))
        rewrite_files(table, plan, at_ms=now_ms)
        return MaintenancePlan(
            files,
            plan,
            write_output("orphans", clean_up(table, now_ms, retention_ms, grace_ms)),
        )

    results = concurrently(tables[0].spark, maintain_table, tables) if tables else []
    return {table.name: result for table, result in zip(tables, results)}


def clean_up(
    table: ParquetTable,
    now_ms: int,
    retention_ms: int = SNAPSHOT_MAX_AGE_MS,
    grace_ms: int = ORPHAN_GRACE_MS,
) -> DataFrame:
    """Delete expired replaced files written by this table instance, and list all other files eligible for deletion."""
    table.delete_replaced(until_ms=now_ms - retention_ms)
    return find_unreferenced_files(table, now_ms, grace_ms, retention_ms)
