"""Select and group small files for compaction. Shared by lake-wide planning and single-table compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.functions.packing import next_fit
from landfall.scratch import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
    materialize,
)
from landfall.sinks import TARGET_FILE_BYTES
from landfall.sources.lake import Lake

SHARD_FILES = 2_000


def find_compaction_candidates(
    lake: Lake, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the live files below ``target_bytes`` in table and date partitions with at least two such files."""
    files, _ = _filter_multi_file_partitions(_find_small_live_files(lake, target_bytes))
    return files.select("partition.*", "file_path", "size_bytes")


def plan_compaction(
    lake: Lake, target_bytes: int = TARGET_FILE_BYTES, shard_files: int = SHARD_FILES
) -> DataFrame:
    """Return the same files as ``find_compaction_candidates``, each with a ``group_no`` within its table and date."""
    groups = group_small_files(
        _find_small_live_files(lake, target_bytes), target_bytes, shard_files
    )
    return groups.select("partition.*", "file_path", "size_bytes", "group_no")


def _find_small_live_files(lake: Lake, target_bytes: int) -> DataFrame:
    current_snapshots = lake.lake_tables.select(
        "table_id", col("current_snapshot_id").alias("snapshot_id")
    )
    live_files = lake.snapshot_files.join(
        broadcast_if_small(current_snapshots), "snapshot_id"
    ).select("table_id", "file_path")
    small_files = lake.data_files.filter(col("size_bytes") < target_bytes).select(
        "file_path", "event_date", "size_bytes"
    )
    partition = struct("table_id", "event_date").alias("partition")
    return materialize(
        live_files.distinct()
        .join(small_files, "file_path")
        .select(partition, "file_path", "size_bytes")
    )


def _filter_multi_file_partitions(small_files: DataFrame) -> tuple[DataFrame, int]:
    """Keep only the partitions that have at least two small files.

    Returns their files, with the per-partition file count as ``n_small``, and the largest partition total in bytes.
    """
    totals = small_files.groupBy("partition").agg(
        count("*").alias("n_small"), F.sum("size_bytes").alias("small_bytes")
    )
    multi_file_partitions, metrics = broadcast_if_small_with_metrics(
        totals.filter("n_small >= 2"), most_bytes=F.max("small_bytes")
    )
    return (
        small_files.join(multi_file_partitions, "partition"),
        metrics["most_bytes"] or 0,
    )


def group_small_files(
    files: DataFrame, target_bytes: int, shard_files: int = SHARD_FILES
) -> DataFrame:
    """Assign a ``group_no`` to each file below ``target_bytes`` whose ``partition`` has at least two such files.

    Each group fits within the target, and no two groups in a partition could be merged without exceeding it. Bin
    packing is therefore skipped if every partition's small files fit in a single group.

    Partitions with many files are packed in shards of about ``shard_files`` files. Packing in descending size order
    leaves at most one group per shard that is half full or less. A second pass repacks these, leaving at most one such
    group per partition, which is merged with the next smallest group if they fit together.
    """
    files, max_partition_bytes = _filter_multi_file_partitions(
        files.filter(col("size_bytes") < target_bytes)
    )
    if max_partition_bytes <= target_bytes:
        return files.select(
            "partition", "file_path", "size_bytes", lit(1).alias("group_no")
        )
    shard = pmod(xxhash64("id"), ceil(col("n_small") / shard_files))
    bins = materialize(
        _bin_pack(files.withColumnRenamed("file_path", "id"), shard, target_bytes)
    )

    size = col("size_bytes")
    repack_shard = when(size * 2 > target_bytes, col("id"))
    largest_first = Window.partitionBy("partition").orderBy(size.desc(), "id")
    merges_with_previous = when(
        size + lag(size).over(largest_first) <= target_bytes, 1
    ).otherwise(0)
    group_numbers = (
        _bin_pack(bins, repack_shard, target_bytes)
        .withColumn("group_no", row_number().over(largest_first) - merges_with_previous)
        .select("partition", explode("members.id").alias("id"), "group_no")
    )
    return (
        bins.join(group_numbers, ["partition", "id"])
        .select("partition", inline("members"), "group_no")
        .select("partition", col("id").alias("file_path"), "size_bytes", "group_no")
    )


def _bin_pack(items: DataFrame, shard: Column, target_bytes: int) -> DataFrame:
    """Pack the items of each partition and shard into bins using next-fit decreasing.

    Each bin takes the ``id`` of the first of its ``members`` and can itself be packed as an item.
    """
    largest_first = sort_array(collect_list(struct("size_bytes", "id")), asc=False)
    return (
        items.groupBy("partition", shard.alias("shard"))
        .agg(largest_first.alias("items"))
        .select(
            "partition",
            inline(
                transform(
                    next_fit(col("items.size_bytes"), lit(target_bytes)),
                    lambda group: struct(
                        element_at("items", group["first"])["id"].alias("id"),
                        group["total"].alias("size_bytes"),
                        F.slice("items", group["first"], group["length"]).alias(
                            "members"
                        ),
                    ),
                )
            ),
        )
    )
