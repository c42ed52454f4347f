"""Iceberg tables, accessed through the session's configured catalog and runtime."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from landfall.functions.names import quoted, sql_literal
from landfall.functions.times import DAY_MS
from landfall.sinks.catalog import CatalogTable
from landfall.sinks.table import format_properties

SNAPSHOT_MAX_AGE_MS = 7 * DAY_MS
ORPHAN_GRACE_MS = 3 * DAY_MS


def build_catalog_config(catalog: str, metastore_uri: str) -> dict[str, str]:
    """Return config for a new session that registers ``catalog`` as an Iceberg catalog backed by a Hive metastore."""
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": "hive",
        f"spark.sql.catalog.{catalog}.uri": metastore_uri,
    }


class IcebergTable(CatalogTable):
    """An Iceberg table named ``catalog.namespace.table``. Each append or overwrite commits one atomic snapshot."""

    def _format_clause(self) -> str:
        # Write Snappy-compressed Parquet files of the target size and retain snapshots for a week.
        properties = {
            "write.format.default": "parquet",
            "write.parquet.compression-codec": "snappy",
            "write.target-file-size-bytes": self.target_file_bytes,
            "history.expire.max-snapshot-age-ms": SNAPSHOT_MAX_AGE_MS,
        }
        return f"USING iceberg TBLPROPERTIES ({format_properties(properties)})"

    def _insert(self, df: DataFrame) -> None:
        df.writeTo(self.sql_name).option("distribution-mode", "none").append()

    def compaction_statement(self) -> str:
        """Return the SQL statement that compacts small files to the target file size."""
        return self._call(
            "rewrite_data_files",
            f"options => map('target-file-size-bytes', '{self.target_file_bytes}')",
        )

    def cleanup_statements(
        self,
        now_ms: int,
        max_age_ms: int = SNAPSHOT_MAX_AGE_MS,
        grace_ms: int = ORPHAN_GRACE_MS,
    ) -> list[str]:
        """Return SQL to expire snapshots and remove orphan files. It deletes files, so the caller must run it."""
        return [
            self._call(
                "expire_snapshots",
                f"older_than => {_timestamp_literal(now_ms - max_age_ms)}",
            ),
            self._call(
                "remove_orphan_files",
                f"older_than => {_timestamp_literal(now_ms - grace_ms)}",
            ),
        ]

    def _call(self, procedure: str, argument: str) -> str:
        catalog = quoted(self.name.partition(".")[0])
        return f"CALL {catalog}.system.{procedure}(table => {sql_literal(self.sql_name)}, {argument})"


def _timestamp_literal(epoch_ms: int) -> str:
    return f"TIMESTAMP '{datetime.fromtimestamp(epoch_ms / 1000, timezone.utc).isoformat(' ', 'milliseconds')}'"
