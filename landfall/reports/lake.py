"""Audits of a lake's snapshots and files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    when,
    xxhash64,
)

from landfall.functions.paths import plain_path
from landfall.functions.times import DAY_MS, timestamp_literal
from landfall.scratch import broadcast_if_small
from landfall.sinks import TARGET_FILE_BYTES
from landfall.sources.lake import Lake, dedup_storage_listing


def missing_files(lake: Lake) -> DataFrame:
    """Find snapshot files that are absent from storage ('missing') or have a size mismatch ('size_differs').

    Few files are affected, so they are identified first and snapshot references are counted only for those files.
    """
    expected_sizes = lake.data_files.select(
        "file_path", col("size_bytes").alias("expected_bytes")
    )
    stored_sizes = dedup_storage_listing(lake.storage_listing).select(
        "plain_path", col("size_bytes").alias("stored_bytes")
    )
    stored_bytes = col("stored_bytes")
    problem = when(stored_bytes.isNull(), "missing").when(
        stored_bytes != col("expected_bytes"), "size_differs"
    )
    problem_files = broadcast_if_small(
        lake.snapshot_files.select("file_path")
        .distinct()
        .join(expected_sizes, "file_path", "left")
        .withColumn("plain_path", plain_path("file_path"))
        .join(stored_sizes, "plain_path", "left")
        .select("file_path", problem.alias("problem"), "expected_bytes", "stored_bytes")
        .filter("problem IS NOT NULL")
    )
    return (
        lake.snapshot_files.join(problem_files, "file_path")
        .join(broadcast_if_small(lake.current_snapshot_ids()), "snapshot_id", "left")
        .groupBy(*problem_files.columns)
        .agg(
            count_distinct("snapshot_id").alias("n_snapshots"),
            (count("is_current") > 0).alias("is_current"),
        )
    )


def compute_snapshot_changes(lake: Lake) -> DataFrame:
    """Compute each commit's added and removed file counts and net record change, or nulls if its parent is missing.

    Only files shared by a snapshot and its parent are matched; the changes are derived from the two snapshots' totals.
    This avoids a join fan-out of the parent's files, regardless of how many children it has.
    """
    snapshots = lake.table_snapshots
    # Apply the joins' inferred not-null filters up front so all three uses of the file list share one scan and shuffle.
    file_refs = lake.snapshot_files.filter(
        "snapshot_id IS NOT NULL AND file_path IS NOT NULL"
    )
    # Paths share long prefixes, so using a hash as the first join key makes the join's sort much cheaper.
    file_refs = file_refs.select(
        xxhash64("file_path").alias("path_hash"), "snapshot_id", "file_path"
    ).distinct()
    totals = (
        file_refs.join(
            lake.data_files.select("file_path", "record_count"), "file_path", "left"
        )
        .groupBy("snapshot_id")
        .agg(count("*").alias("n_files"), F.sum("record_count").alias("n_records"))
    )
    parent_file_refs = file_refs.withColumnRenamed("snapshot_id", "parent_id")
    shared_counts = (
        file_refs.join(
            broadcast_if_small(snapshots.select("snapshot_id", "parent_id")),
            "snapshot_id",
        )
        .join(parent_file_refs, ["path_hash", "parent_id", "file_path"], "left_semi")
        .groupBy("snapshot_id")
        .agg(count("*").alias("n_shared"))
    )
    snapshot_stats = snapshots.join(totals, "snapshot_id", "left").fillna(
        0, ["n_files", "n_records"]
    )
    parent_stats = snapshot_stats.selectExpr(
        "snapshot_id AS parent_id",
        "n_files AS parent_files",
        "n_records AS parent_records",
    )
    is_root = col("parent_id").isNull()
    n_parent_files, n_parent_records = (
        when(is_root, 0).otherwise(col(name)) for name in parent_stats.columns[1:]
    )
    n_shared = when(n_parent_files.isNotNull(), coalesce("n_shared", lit(0)))
    return (
        snapshot_stats.join(shared_counts, "snapshot_id", "left")
        .join(parent_stats, "parent_id", "left")
        .select(
            "snapshot_id",
            "table_id",
            "commit_kind",
            "n_files",
            (col("n_files") - n_shared).alias("n_added"),
            (n_parent_files - n_shared).alias("n_removed"),
            (col("n_records") - n_parent_records).alias("record_change"),
        )
    )


def compare_retention_periods(
    lake: Lake, now_ms: int, retention_days: Sequence[int] = (0, 1, 3, 7, 14)
) -> DataFrame:
    """Count the snapshots, files and bytes that each table would keep under each retention period.

    Each snapshot and file is counted once, under the shortest period that retains it. Totals for longer periods
    are cumulative sums of those counts.
    """
    periods = sorted(set(retention_days))
    is_current = col("snapshot_id") == col("current_snapshot_id")
    min_retention_days = coalesce(
        *(
            when(
                is_current
                | (col("committed_at") >= timestamp_literal(now_ms - days * DAY_MS)),
                days,
            )
            for days in periods
        )
    )
    retained_snapshots = (
        lake.table_snapshots.join(
            lake.lake_tables.select("table_id", "current_snapshot_id"), "table_id"
        )
        .select("table_id", "snapshot_id", min_retention_days.alias("shortest"))
        .dropna()
    )
    retained_files = (
        lake.snapshot_files.join(broadcast_if_small(retained_snapshots), "snapshot_id")
        .groupBy("table_id", "file_path")
        .agg(F.min("shortest").alias("shortest"))
        .join(lake.data_files.select("file_path", "size_bytes"), "file_path", "left")
    )
    period_col = explode(lit(periods)).alias("retention_days")
    metrics = {
        "n_snapshots": count("snapshot_id"),
        "n_files": count("file_path"),
        "kept_bytes": F.sum("size_bytes"),
    }
    totals = (
        retained_snapshots.unionByName(retained_files, allowMissingColumns=True)
        .groupBy("table_id", "shortest")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("*", period_col)
        .filter("shortest <= retention_days")
        .groupBy("table_id", "retention_days")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return (
        lake.lake_tables.select("table_id", period_col)
        .join(totals, ["table_id", "retention_days"], "left")
        .fillna(0)
    )


def fit_file_size(
    data_files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Fit a linear regression of file size on record count per table, and estimate the records per target-size file."""
    has_variance = F.min("record_count") < F.max("record_count")
    overhead = col("overhead_bytes")
    slope = col("bytes_per_record")
    return (
        data_files.groupBy("table_id")
        .agg(
            count("*").alias("n_files"),
            when(has_variance, regr_intercept("size_bytes", "record_count")).alias(
                "overhead_bytes"
            ),
            when(has_variance, regr_slope("size_bytes", "record_count")).alias(
                "bytes_per_record"
            ),
        )
        .withColumn(
            "records_per_file", when(slope > 0, (target_bytes - overhead) / slope)
        )
    )
