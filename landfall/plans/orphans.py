"""Find orphan files left by failed jobs: uncommitted files that are too old to belong to an in-progress write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, regexp_replace, sequence

from landfall.files import list_folder
from landfall.functions.paths import (
    path_depth,
    parent_folder,
    normalize_folder,
    plain_path,
)
from landfall.functions.times import timestamp_literal
from landfall.scratch import broadcast_if_small_with_metrics
from landfall.sinks import ParquetTable
from landfall.sinks.iceberg import ORPHAN_GRACE_MS
from landfall.sinks.ledger import LEDGER_FOLDER
from landfall.sources.lake import Lake, dedup_storage_listing


def find_orphan_files(
    lake: Lake, now_ms: int, grace_ms: int = ORPHAN_GRACE_MS
) -> DataFrame:
    """Return the objects under each table's location that no snapshot references and that are past the grace period.

    Locations may be nested or shared. Objects are matched on their path prefixes across the range of table location
    depths, which allows an equi-join instead of a prefix check against every table.
    """
    locations = lake.lake_tables.select(
        "table_id", normalize_folder("data_location").alias("folder")
    )
    locations, metrics = broadcast_if_small_with_metrics(
        locations, least=F.min(path_depth("folder")), most=F.max(path_depth("folder"))
    )
    depths = sequence(lit(metrics["least"] or 1), lit(metrics["most"] or 1))
    referenced_paths = (
        lake.snapshot_files.select("file_path")
        .distinct()
        .select(plain_path("file_path").alias("plain_path"))
    )
    return (
        dedup_storage_listing(lake.storage_listing)
        .filter(col("modified_at") < timestamp_literal(now_ms - grace_ms))
        .join(referenced_paths, "plain_path", "left_anti")
        .withColumn("folder_depth", explode(depths))
        .filter(col("folder_depth") < path_depth("plain_path"))
        .withColumn("folder", expr("substring_index(plain_path, '/', folder_depth)"))
        .join(locations, "folder")
        .select("table_id", "plain_path", "size_bytes", "modified_at")
    )


def find_unreferenced_files(
    table: ParquetTable,
    now_ms: int,
    grace_ms: int = ORPHAN_GRACE_MS,
    retention_ms: int = 0,
) -> DataFrame:
    """Return the deletion candidates in a table's storage folder that are older than the grace period.

    The listing includes hidden and empty files. Candidates are files the table doesn't read, except those replaced
    less than ``retention_ms`` ago, and uncommitted files that it does read (``is_stray``).

    An uncommitted file usually contains duplicate rows. However, another program may have added it on purpose, or an
    idempotent retry may have relied on it, so repeat the affected run after deleting one. This is always a dry run:
    deletion is left to the storage owner.
    """
    ledger = table.ledger()
    live_files = table.files().select("file_path")
    uncommitted_files = ledger.uncommitted(live_files)
    matches_data_file = _resolve_data_file_path("object_path") == plain_path(
        "file_path"
    )
    is_retained = plain_path(parent_folder("object_path")) == plain_path("folder")
    listing = list_folder(
        table.spark, table.root(), spread_levels=len(table.partition_by)
    )
    return (
        listing.filter(col("modified_at") < timestamp_literal(now_ms - grace_ms))
        .filter(
            ~col("object_path").rlike(
                rf"/{LEDGER_FOLDER}/[^/]+/[^/]+$|/\.?_SUCCESS(\.crc)?$"
            )
        )
        .join(live_files.subtract(uncommitted_files), matches_data_file, "left_anti")
        .join(ledger.replaced_since(now_ms - retention_ms), is_retained, "left_anti")
        .join(uncommitted_files, matches_data_file, "left")
        .select(*listing.columns, col("file_path").isNotNull().alias("is_stray"))
    )


def _resolve_data_file_path(path_col: str) -> Column:
    """Strip the URI scheme from a path and map Hadoop ``.name.crc`` checksum files to their data files."""
    return regexp_replace(plain_path(path_col), r"/\.([^/]+)\.crc$", "/$1")
