"""Helpers for using the caller's Spark session without permanently changing its state."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

_lock = threading.Lock()
_config_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}


@contextmanager
def settings(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session config. Contexts may overlap across threads; the last to exit restores it."""
    with _lock:
        for key, value in overrides.items():
            original, ref_count = _config_overrides.get((spark, key)) or (
                spark.conf.get(key, None),
                0,
            )
            spark.conf.set(key, value)
            _config_overrides[spark, key] = (original, ref_count + 1)
    try:
        yield
    finally:
        with _lock:
            for key in overrides:
                original, ref_count = _config_overrides.pop((spark, key))
                if ref_count > 1:
                    _config_overrides[spark, key] = (original, ref_count - 1)
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def get_config_bytes(spark: SparkSession, key: str) -> int:
    """Return a session config size, such as ``16m``, in bytes."""
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))


def concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_config_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame of config rows whose size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
