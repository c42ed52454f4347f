"""Plan nightly maintenance for a whole lake: compaction, snapshot expiry and orphan file removal."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.paths import plain_path
from landfall.plans.compaction import find_compaction_candidates
from landfall.plans.expiry import plan_expiry, write_remaining_inventories
from landfall.plans.orphans import find_orphan_files
from landfall.scratch import write_and_read
from landfall.session import concurrently
from landfall.sinks import TARGET_FILE_BYTES
from landfall.sinks.iceberg import ORPHAN_GRACE_MS, SNAPSHOT_MAX_AGE_MS
from landfall.sources.lake import Lake


@dataclass(frozen=True)
class MaintenancePlan:
    """Four DataFrames written to storage, each with a ``table_id`` and computed from the unmodified inventories."""

    files_to_compact: DataFrame
    snapshots_to_expire: DataFrame
    freed_files: DataFrame
    orphans: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> MaintenancePlan:
        """Load the plan that ``plan_maintenance`` wrote to ``folder``."""
        return cls(
            *(spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls))
        )

    def summary(self, lake: Lake) -> DataFrame:
        """Return one row per table with the counts and byte totals for each part of the plan."""
        freed_with_size = self.freed_files.filter("size_bytes IS NOT NULL")
        metric_dfs = [
            self.files_to_compact.selectExpr(
                "table_id", "1 AS n_compact_files", "size_bytes AS compact_bytes"
            ),
            self.snapshots_to_expire.selectExpr("table_id", "1 AS n_expired_snapshots"),
            freed_with_size.selectExpr(
                "table_id", "1 AS n_freed_files", "size_bytes AS freed_bytes"
            ),
            self.orphans.selectExpr(
                "table_id", "1 AS n_orphans", "size_bytes AS orphan_bytes"
            ),
        ]
        metrics = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        )
        totals = metrics.groupBy("table_id").agg(
            *(F.sum(name).alias(name) for name in metrics.columns[1:])
        )
        return (
            lake.lake_tables.select("table_id")
            .join(totals, "table_id", "left")
            .fillna(0)
        )


def plan_maintenance(
    lake: Lake,
    folder: str,
    now_ms: int,
    target_bytes: int = TARGET_FILE_BYTES,
    max_age_ms: int = SNAPSHOT_MAX_AGE_MS,
    grace_ms: int = ORPHAN_GRACE_MS,
) -> MaintenancePlan:
    """Plan the three maintenance tasks concurrently and write the results to a new ``folder``. Nothing is deleted."""

    def write_outputs(**outputs: DataFrame) -> dict[str, DataFrame]:
        return {
            name: write_and_read(df, f"{folder}/{name}") for name, df in outputs.items()
        }

    def write_compaction_plan() -> dict[str, DataFrame]:
        return write_outputs(
            files_to_compact=find_compaction_candidates(lake, target_bytes)
        )

    def write_expiry_plan() -> dict[str, DataFrame]:
        plan = plan_expiry(lake, now_ms, max_age_ms)
        return write_outputs(
            snapshots_to_expire=plan.snapshots,
            freed_files=plan.freed_by_table(plan.freed_files()),
        )

    def write_orphan_plan() -> dict[str, DataFrame]:
        return write_outputs(orphans=find_orphan_files(lake, now_ms, grace_ms))

    results = concurrently(
        lake.lake_tables.sparkSession,
        lambda task: task(),
        [write_compaction_plan, write_expiry_plan, write_orphan_plan],
    )
    return MaintenancePlan(
        **{name: df for result in results for name, df in result.items()}
    )


def apply_cleanup(
    lake: Lake, plan: MaintenancePlan, folder: str
) -> tuple[Lake, DataFrame]:
    """Apply a plan's snapshot expiry to the inventories and write a manifest of objects that are safe to delete.

    The plan may be stale, so it is revalidated against ``lake``: snapshots that have become current are retained, as
    are objects that a remaining snapshot references under any URI scheme. The manifest has one ``plain_path`` per row
    and is the input for the object store's bulk delete.
    """
    expired_snapshots = plan.snapshots_to_expire.join(
        lake.current_snapshot_ids(), "snapshot_id", "left_anti"
    )
    referenced_files = (
        lake.snapshot_files.join(expired_snapshots, "snapshot_id", "left_anti")
        .select("file_path")
        .distinct()
    )
    updated_lake = write_remaining_inventories(
        lake,
        expired_snapshots,
        plan.freed_files.join(referenced_files, "file_path", "left_anti"),
        folder,
    )
    schemeless_path = plain_path("file_path").alias("plain_path")
    deletion_candidates = plan.freed_files.select(schemeless_path).union(
        plan.orphans.select("plain_path")
    )
    return updated_lake, write_and_read(
        deletion_candidates.subtract(
            updated_lake.snapshot_files.select(schemeless_path)
        ),
        f"{folder}/deletions",
    )
