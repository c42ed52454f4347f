"""File-skipping index for time range reads of an archive, regardless of how its files mix topics and partitions.

Timestamps alone are not enough, because late-arriving messages have old timestamps. The index therefore stores the
offset range and maximum timestamp per file and topic partition. Files must be immutable once written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from landfall import storage
from landfall.functions.paths import from_uri
from landfall.messages import TOPIC_PARTITION_COLUMNS
from landfall.operators.log_time import min_timestamp_predicate

_INDEX_SCHEMA = "file_path string, topic string, kafka_partition int, low bigint, high bigint, kafka_timestamp timestamp"


def refresh_index(
    index_path: str, files: DataFrame, read_files: Callable[[Sequence[str]], DataFrame]
) -> DataFrame:
    """Return the index entries for each ``file_path`` in ``files``. Unindexed files are read once and added first."""
    spark = files.sparkSession
    file_paths_df = files.select("file_path")
    storage.make_folder(spark, index_path)
    unindexed_df = file_paths_df.join(
        spark.read.schema(_INDEX_SCHEMA).parquet(index_path), "file_path", "left_anti"
    )
    if paths := [row.file_path for row in unindexed_df.collect()]:
        file_stats = (
            read_files(paths)
            .groupBy("_metadata.file_path", *TOPIC_PARTITION_COLUMNS)
            .agg(
                F.min("kafka_offset").alias("low"),
                F.max("kafka_offset").alias("high"),
                F.max("kafka_timestamp").alias("kafka_timestamp"),
            )
        )
        # A path-only entry marks even an empty file as indexed. All entries for a file are written atomically.
        entries = file_stats.withColumn("file_path", from_uri("file_path")).unionByName(
            unindexed_df, allowMissingColumns=True
        )
        entries.repartition("file_path").write.mode("append").parquet(index_path)
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(index_path)
        .join(file_paths_df, "file_path", "left_semi")
    )


def find_files_in_time_range(
    index_df: DataFrame, start_ms: int | None, end_ms: int | None
) -> list[str]:
    """Return files that may contain a message with a log time in [start_ms, end_ms), or the first message after that.

    In each partition, these messages lie between the first file with a timestamp >= ``start_ms`` and the first file
    with a timestamp >= ``end_ms``, inclusive.
    """

    def min_offset(
        offset_col: str, bound_ms: int | None, match_if_unbounded: bool
    ) -> Column:
        return F.min(
            when(
                (
                    lit(match_if_unbounded)
                    if bound_ms is None
                    else expr(min_timestamp_predicate(bound_ms))
                ),
                col(offset_col),
            )
        )

    offset_bounds = index_df.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        min_offset("low", start_ms, True).alias("first"),
        min_offset("high", end_ms, False).alias("last"),
    )
    overlapping_df = index_df.join(offset_bounds, list(TOPIC_PARTITION_COLUMNS)).filter(
        "high >= first AND (last IS NULL OR low <= last)"
    )
    return [
        row.file_path for row in overlapping_df.select("file_path").distinct().collect()
    ]
