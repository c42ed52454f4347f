"""Data lake inventories: table, snapshot and file metadata, plus a listing of the objects actually in storage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall.functions.paths import plain_path
from landfall.operators.dedup import keep_latest

INVENTORY_SCHEMAS = {
    "lake_tables": "table_id bigint, table_name string, data_location string, current_snapshot_id bigint",
    "table_snapshots": (
        "snapshot_id bigint, table_id bigint, parent_id bigint, committed_at timestamp, commit_kind string"
    ),
    "snapshot_files": "snapshot_id bigint, file_path string",
    "data_files": "file_path string, table_id bigint, event_date date, size_bytes bigint, record_count bigint",
    "storage_listing": "object_path string, size_bytes bigint, modified_at timestamp",
}


@dataclass(frozen=True)
class Lake:
    """The five inventories defined in ``INVENTORY_SCHEMAS``.

    IDs and paths may be dangling references, and the two path listings may contain duplicate rows.
    """

    lake_tables: DataFrame
    table_snapshots: DataFrame
    snapshot_files: DataFrame
    data_files: DataFrame
    storage_listing: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Lake:
        """Read each inventory from ``<folder>/<name>.parquet``."""
        inventories = {
            name: spark.read.schema(ddl).parquet(f"{folder}/{name}.parquet")
            for name, ddl in INVENTORY_SCHEMAS.items()
        }
        return cls(**inventories)

    def current_snapshot_ids(self) -> DataFrame:
        """Return each distinct ``snapshot_id`` that is current for a table, with ``is_current`` set to true."""
        current_ids = (
            self.lake_tables.select(col("current_snapshot_id").alias("snapshot_id"))
            .dropna()
            .distinct()
        )
        return current_ids.withColumn("is_current", lit(True))


def dedup_storage_listing(listing: DataFrame) -> DataFrame:
    """Deduplicate a storage listing by ``plain_path``, keeping the latest ``size_bytes`` and ``modified_at``."""
    objects = listing.select(
        plain_path("object_path").alias("plain_path"), "size_bytes", "modified_at"
    )
    return keep_latest(objects, ["plain_path"], order=["modified_at", "size_bytes"])
