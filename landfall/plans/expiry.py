"""Find snapshots past their retention period and the files that only those snapshots reference."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, struct, xxhash64

from landfall.functions.times import timestamp_literal
from landfall.scratch import broadcast_if_small, write_and_read
from landfall.session import concurrently
from landfall.sinks.iceberg import SNAPSHOT_MAX_AGE_MS
from landfall.sources.lake import Lake


@dataclass(frozen=True)
class ExpiryPlan:
    """A plan to expire ``snapshots``, given as ``table_id``, ``snapshot_id`` and ``committed_at``."""

    lake: Lake
    snapshots: DataFrame

    def _listings(self) -> DataFrame:
        """Return ``snapshot_files`` with ``committed_at``, which is null for retained or unknown snapshots."""
        return self.lake.snapshot_files.join(self.snapshots, "snapshot_id", "left")

    def freed_files(self) -> DataFrame:
        """Return files referenced only by expired snapshots, each with its latest snapshot and its size if known."""
        latest_snapshot = F.max(struct("committed_at", "snapshot_id", "table_id"))
        return (
            self._listings()
            .groupBy(xxhash64("file_path"), "file_path")
            .agg(
                latest_snapshot.alias("last"),
                every(col("committed_at").isNotNull()).alias("is_freed"),
            )
            .filter("is_freed")
            .join(
                self.lake.data_files.select("file_path", "size_bytes"),
                "file_path",
                "left",
            )
            .select(
                "last.table_id",
                "last.snapshot_id",
                "last.committed_at",
                "file_path",
                "size_bytes",
            )
        )

    def freed_by_table(self, freed_files: DataFrame) -> DataFrame:
        """Return one row per freed file and table whose expired snapshots reference it."""
        expired_references = (
            self._listings().dropna().select("table_id", "file_path").distinct()
        )
        return expired_references.join(
            freed_files.select("file_path", "size_bytes"), "file_path"
        )


def plan_expiry(
    lake: Lake, now_ms: int, max_age_ms: int = SNAPSHOT_MAX_AGE_MS
) -> ExpiryPlan:
    """Plan the expiry of snapshots older than ``max_age_ms``, excluding any table's current snapshot."""
    old_snapshots = lake.table_snapshots.filter(
        col("committed_at") < timestamp_literal(now_ms - max_age_ms)
    )
    expired_snapshots = old_snapshots.join(
        lake.current_snapshot_ids(), "snapshot_id", "left_anti"
    )
    return ExpiryPlan(
        lake,
        broadcast_if_small(
            expired_snapshots.select("table_id", "snapshot_id", "committed_at")
        ),
    )


def write_remaining_inventories(
    lake: Lake, expired_snapshots: DataFrame, freed_files: DataFrame, folder: str
) -> Lake:
    """Write the snapshot and file inventories that remain after an expiry to ``folder``; the inputs stay unchanged."""
    inventories = {
        "table_snapshots": lake.table_snapshots.join(
            expired_snapshots, "snapshot_id", "left_anti"
        ),
        "snapshot_files": lake.snapshot_files.join(
            expired_snapshots, "snapshot_id", "left_anti"
        ),
        "data_files": lake.data_files.join(freed_files, "file_path", "left_anti"),
    }
    written_dfs = concurrently(
        freed_files.sparkSession,
        lambda name: write_and_read(inventories[name], f"{folder}/{name}.parquet"),
        inventories,
    )
    return replace(lake, **dict(zip(inventories, written_dfs)))


def expire_snapshots(
    lake: Lake, now_ms: int, folder: str, max_age_ms: int = SNAPSHOT_MAX_AGE_MS
) -> DataFrame:
    """Plan an expiry, and write the freed files and the remaining inventories to ``folder``.

    Returns one row per freed file, plus a row with a null ``file_path`` for each expired snapshot that frees none.
    """
    plan = plan_expiry(lake, now_ms, max_age_ms)
    freed_files = write_and_read(plan.freed_files(), f"{folder}/freed_files.parquet")
    write_remaining_inventories(lake, plan.snapshots, freed_files, folder)
    snapshots_without_freed_files = plan.snapshots.join(
        freed_files.select("snapshot_id").distinct(), "snapshot_id", "left_anti"
    )
    return freed_files.unionByName(
        snapshots_without_freed_files, allowMissingColumns=True
    )
