"""Erase deleted users' rows from landed tables and their underlying data files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from landfall.functions.names import column, quoted
from landfall.functions.payloads import is_readable
from landfall.functions.times import MAX_TIMESTAMP_MS
from landfall.operators.dedup import keep_latest
from landfall.plans.orphans import find_unreferenced_files
from landfall.scratch import broadcast_if_small, materialize
from landfall.sinks import ParquetTable, Table
from landfall.spec import LINEAGE_COLUMNS


@dataclass(frozen=True)
class ErasureResult:
    """Result of an erasure. ``erased`` holds the ``n_erased`` and ``n_users_erased`` counts per affected partition.

    ``leftovers`` lists the files of a Parquet table that may still contain erased rows. An earlier application wrote
    them, so the storage owner must delete them. For other formats it is None: expire the older snapshots instead.
    """

    erased: DataFrame
    leftovers: DataFrame | None


def find_deleted_keys(changes: DataFrame) -> DataFrame:
    """Return each ``msg_key`` in a changelog topic whose latest message is a tombstone, ignoring malformed payloads."""
    is_deleted = col("msg_value").isNull()
    valid_changes = changes.filter(
        col("msg_key").isNotNull() & (is_deleted | is_readable(col("msg_value")))
    )
    latest = keep_latest(
        valid_changes.select(
            "msg_key", *LINEAGE_COLUMNS, is_deleted.alias("is_deleted")
        ),
        ["msg_key"],
    )
    return latest.filter("is_deleted").select("msg_key")


def erase_users(
    table: Table, keys: DataFrame, user_column: str = "user_id"
) -> ErasureResult:
    """Delete every row whose ``user_column``, cast to string, matches a ``msg_key`` in ``keys`` byte for byte.

    Only affected partitions are rewritten, each atomically, so an interrupted run loses no other rows and a retry
    completes it. Replaced files bypass retention: those written by this table instance are deleted immediately.
    """
    deleted_keys = broadcast_if_small(keys.select(col("msg_key").alias("__deleted")))
    df = table.read()
    is_deleted = column(user_column).cast("string").cast("binary") == col("__deleted")
    erased_counts = materialize(
        df.join(deleted_keys, is_deleted, "left_semi")
        .groupBy(*map(quoted, table.partition_by))
        .agg(
            count("*").alias("n_erased"),
            count_distinct(column(user_column)).alias("n_users_erased"),
        )
        .filter("n_erased > 0")
    )
    table.replace_partitions(
        df.join(deleted_keys, is_deleted, "left_anti"),
        table.partitions_of(erased_counts),
    )
    table.delete_replaced()
    return ErasureResult(
        erased_counts,
        (
            find_unreferenced_files(table, MAX_TIMESTAMP_MS)
            if isinstance(table, ParquetTable)
            else None
        ),
    )
