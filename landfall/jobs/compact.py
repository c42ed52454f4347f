"""Compact a table's files to the target size. Sizes come from a file listing; only files to be rewritten are read."""

from __future__ import annotations

import logging
from collections.abc import Collection
from itertools import accumulate, count

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
)

from landfall.functions.names import quoted, select_named, sql_literal
from landfall.plans.compaction import group_small_files
from landfall.session import create_config_df
from landfall.sinks import IcebergTable, ParquetTable
from landfall.sinks.table import Partition

logger = logging.getLogger(__name__)

MAX_FILE_TO_TARGET = 1.5


class FileSizeError(RuntimeError):
    """All rows were written, but the files cannot reach the target size, e.g. because a single row exceeds it."""


def compact_files(table: ParquetTable | IcebergTable) -> list[Partition]:
    """Merge each partition's small files using ``plan_merges`` until no two fit within the target size together.

    Row data is unchanged. Returns the rewritten partitions of a Parquet table; Iceberg runs its own procedure.
    """
    if isinstance(table, IcebergTable):
        table.spark.sql(table.compaction_statement())
        return []
    # Merged files may be small enough to merge again. Each pass reduces the file count, so the loop terminates.
    rewritten = pending = _compact_once(table, None)
    while pending:
        pending = _compact_once(table, pending)
    logger.info("%s: merged small files in %d partitions", table.name, len(rewritten))
    return rewritten


def plan_merges(table: ParquetTable, files: DataFrame, target_bytes: int) -> DataFrame:
    """Build a ``rewrite_files`` plan that merges each group of small ``files`` into a single file."""
    partition_files = files.select(table.partition_key(), "file_path", "size_bytes")
    return group_small_files(partition_files, target_bytes).withColumn(
        "n_parts", lit(1)
    )


def _compact_once(
    table: ParquetTable, partitions: Collection[Partition] | None
) -> list[Partition]:
    return rewrite_files(
        table, plan_merges(table, table.files(partitions), table.target_file_bytes)
    )


def _find_partitions(files: DataFrame, condition: str) -> list[Partition]:
    matches = (
        files.groupBy("partition").agg(expr(condition).alias("holds")).filter("holds")
    )
    return [tuple(row.partition) for row in matches.collect()]


def write_sized_files(df: DataFrame, table: ParquetTable, max_passes: int = 12) -> None:
    """Append ``df`` so that its partitions have no oversized files and a mean file size of at least half the target.

    The append sizes files from an estimated compression ratio, so actual sizes are checked afterwards: oversized files
    are split, and small files are merged if there are too many. Rewriting can change the compression ratio, so this
    repeats until the size check passes, and raises ``FileSizeError`` after ``max_passes``.
    """
    table.prepare(df.schema)
    observation = Observation()
    table.append_clustered(
        table.cluster(df).observe(
            observation, collect_set(table.partition_key()).alias("touched")
        )
    )
    pending = list(map(tuple, observation.get["touched"]))
    target_bytes = table.target_file_bytes
    is_too_large = f"size_bytes > {MAX_FILE_TO_TARGET * target_bytes}"
    for n_passes in count():
        files = table.files(pending).withColumn("partition", table.partition_key())
        pending = _find_partitions(
            files,
            f"any({is_too_large}) OR count(*) > 1 + 2 * sum(size_bytes) DIV {target_bytes}",
        )
        if not pending:
            return
        if n_passes == max_passes:
            raise FileSizeError(
                f"{table.name}: the files of {pending} are still far from {target_bytes} bytes"
            )
        splits = files.filter(is_too_large).withColumn(
            "n_parts", ceil(col("size_bytes") / target_bytes).cast("int")
        )
        merges = plan_merges(
            table, files.filter(table.in_partitions(pending)), target_bytes
        )
        rewrite_files(table, merges.unionByName(splits, allowMissingColumns=True))


def rewrite_files(
    table: ParquetTable, plan: DataFrame, at_ms: int | None = None
) -> list[Partition]:
    """Rewrite each file group in ``plan`` as ``n_parts`` files and return the affected partitions.

    A file without a ``group_no`` forms its own group. Row order is preserved. A partition's other files are neither
    read nor shuffled, and row counts are validated before the commit. As with any scan, the names of the input files
    pass through the driver.
    """
    group_key = coalesce(col("group_no").cast("string"), "file_path")
    grouped = plan.groupBy("partition", "n_parts", group_key).agg(
        collect_list("file_path").alias("paths")
    )
    groups = grouped.filter("size(paths) > 1 OR n_parts > 1").collect()
    if not groups:
        return []
    *first_task_ids, n_tasks = accumulate(
        (group.n_parts for group in groups), initial=0
    )
    source_files = [
        (group.partition, path, path.rpartition("/")[2], first_task_id, group.n_parts)
        for group, first_task_id in zip(groups, first_task_ids)
        for path in group.paths
    ]
    tasks = create_config_df(
        table.spark,
        source_files,
        "__of array<string>, __path string, __name string, __first int, __n int",
    )
    partitions = list({tuple(group.partition) for group in groups})
    existing_df = table.read().filter(table.in_partitions(partitions))

    # Distribute by row index: unlike row values, it distinguishes duplicates, and it is stable across task retries.
    metadata_columns = {
        "__time": "file_modification_time",
        "__name": "file_name",
        "__position": "row_index",
    }
    clustered_df = (
        existing_df.filter(
            f"_metadata.file_name IN ({', '.join({sql_literal(source[2]) for source in source_files})})"
        )
        .withColumns(
            {
                "__of": table.partition_key(),
                **{
                    name: col("_metadata")[field]
                    for name, field in metadata_columns.items()
                },
            }
        )
        .join(tasks, ["__of", "__name"])
        .select(
            *map(quoted, existing_df.columns),
            *metadata_columns,
            expr("int(__first + __position % __n) AS __task"),
        )
        .repartitionById(n_tasks, "__task")
        .sortWithinPartitions(*map(quoted, table.partition_by), *metadata_columns)
    )
    retained_files = None
    if len(existing_df.inputFiles()) > len(source_files):
        retained_files = table.files(partitions).join(
            tasks, col("file_path") == col("__path"), "left_anti"
        )
    table.replace_clustered(
        select_named(clustered_df, existing_df.columns),
        partitions,
        table.row_counts(existing_df),
        retained_files,
        at_ms,
    )
    return partitions
