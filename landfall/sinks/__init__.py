"""Sinks for partitioned catalog tables in plain Parquet, Iceberg, or another catalog's native format."""

from __future__ import annotations

from pyspark.sql import SparkSession

from landfall.sinks.catalog import CatalogTable
from landfall.sinks.iceberg import IcebergTable
from landfall.sinks.parquet import ParquetTable, RowCountMismatch
from landfall.sinks.table import TARGET_FILE_BYTES, SchemaConflict, Table

__all__ = [
    "SESSION_CATALOG",
    "TARGET_FILE_BYTES",
    "CatalogTable",
    "IcebergTable",
    "ParquetTable",
    "RowCountMismatch",
    "SchemaConflict",
    "Table",
    "open_table",
]

SESSION_CATALOG = "spark_catalog"


def open_table(spark: SparkSession, table: Table | str, **options) -> Table:
    """Resolve a table name to the ``Table`` implementation for its catalog. Used by every entry point.

    The catalog is the first part of a three-part name, or else the session's current catalog. Spark's built-in catalog
    uses Parquet. Any other is assumed to be Iceberg, unless the session configures a different implementation.
    """
    if isinstance(table, Table):
        return table
    catalog = (
        table.partition(".")[0]
        if table.count(".") >= 2
        else spark.catalog.currentCatalog()
    )
    if catalog.lower() == SESSION_CATALOG:
        return ParquetTable(spark, table, **options)
    is_iceberg = (
        "iceberg" in spark.conf.get(f"spark.sql.catalog.{catalog}", "iceberg").lower()
    )
    return (IcebergTable if is_iceberg else CatalogTable)(spark, table, **options)
