"""Distributed file listing and copying in Spark tasks.

Spark's built-in file sources skip hidden, temporary and empty files, which are exactly what failed writes leave behind.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.session import create_config_df
from landfall.storage import literal_path, qualify_path

_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_us": pa.int64(),
    }
)


def data_files(spark: SparkSession, folders: Collection[str]) -> DataFrame:
    """List ``file_path`` and ``size_bytes`` for the files Spark would read in ``folders``, without opening them."""
    if not folders:
        return create_config_df(spark, [], "file_path string, size_bytes long")
    files_df = spark.read.format("binaryFile").load(list(map(literal_path, folders)))
    return files_df.selectExpr("path AS file_path", "length AS size_bytes")


def copy_files(files_df: DataFrame, target_folder: str, depth: int) -> None:
    """Copy each ``file_path`` byte for byte to ``target_folder``, preserving its last ``depth`` parent folders.

    The target subfolders must exist. All paths must be on the same file system, which may copy server-side.
    Task retries are idempotent.
    """
    target_uri = to_arrow_uri(target_folder)

    def copy_batches(batches):
        file_system, base_path = fs.FileSystem.from_uri(target_uri)
        uri_prefix = target_folder.removesuffix(base_path)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                file_system.copy_file(
                    path.removeprefix(uri_prefix),
                    "/".join([base_path, *path.split("/")[-depth - 1 :]]),
                )
            yield batch

    paths_df = files_df.select("file_path").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    paths_df.mapInArrow(copy_batches, paths_df.schema).write.format("noop").mode(
        "append"
    ).save()


def list_folder(spark: SparkSession, folder: str, spread_levels: int = 1) -> DataFrame:
    """Recursively list all files under ``folder`` as ``object_path``, ``size_bytes`` and ``modified_at``.

    Subfolders in each of the top ``spread_levels`` levels are repartitioned across the cluster and then listed
    in parallel. Set it to the table's number of partition columns.
    """
    root = qualify_path(spark, folder)
    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("name"), lit(True).alias("is_folder")
    )
    for _ in range(spread_levels):
        entries = _expand_folders(entries, root, recursive=False).repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
    return (
        _expand_folders(entries, root, recursive=True)
        .where(~col("is_folder"))
        .select(
            concat(lit(root), "name").alias("object_path"),
            "size_bytes",
            timestamp_micros("modified_us").alias("modified_at"),
        )
    )


def to_arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to a URI for the PyArrow file systems used in tasks."""
    return re.sub("^s3[an]:", "s3:", path.removeprefix("file:"))


def _expand_folders(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder in ``entries`` with its contents. Names are relative to ``root``."""
    root_uri = to_arrow_uri(root)

    def expand_batches(batches):
        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            batch_entries = batch.to_pylist()
            yield pa.RecordBatch.from_pylist(
                [entry for entry in batch_entries if not entry["is_folder"]],
                _ENTRY_SCHEMA,
            )
            for name in (
                entry["name"] for entry in batch_entries if entry["is_folder"]
            ):
                selector = fs.FileSelector(
                    base_path + name, allow_not_found=True, recursive=recursive
                )
                child_entries = [
                    {
                        "name": info.path.removeprefix(base_path),
                        "is_folder": not info.is_file,
                        "size_bytes": info.size,
                        "modified_us": info.mtime_ns // 1000 if info.is_file else None,
                    }
                    for info in file_system.get_file_info(selector)
                ]
                yield pa.RecordBatch.from_pylist(child_entries, _ENTRY_SCHEMA)

    return entries.mapInArrow(expand_batches, from_arrow_schema(_ENTRY_SCHEMA))
