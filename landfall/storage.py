"""File system utilities for any Hadoop-compatible storage.

All deletes in the library go through ``OwnedFolder``, so it deletes only what it created in the current application.
"""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and without ``..`` or a trailing slash."""
    return _resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the fully qualified paths under ``folder`` that match the glob ``pattern``."""
    file_system, hadoop_path = _resolve_path(spark, f"{literal_path(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(hadoop_path)
    ]


class OwnedFolder:
    """A folder created and owned by this instance. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._file_system, hadoop_path = _resolve_path(spark, path)
        if self._file_system.exists(hadoop_path):
            raise FileExistsError(path)
        self._file_system.mkdirs(hadoop_path)
        self.path: str = hadoop_path.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, path: str) -> bool:
        """Return whether ``path`` is this folder or one of its descendants."""
        return f"{qualify_path(self._spark, path)}/".startswith(f"{self.path}/")

    def remove(self, path: str | None = None) -> None:
        """Recursively delete this folder, or only ``path`` (a full path inside it) if given."""
        target = path or self.path
        if not self.holds(target):
            raise ValueError(f"{target} lies outside {self.path}")
        self._file_system.delete(_resolve_path(self._spark, target)[1], True)
