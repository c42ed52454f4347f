"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, broadcast, col, expr, lit
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from landfall.functions.names import quoted
from landfall.session import settings
from landfall.storage import OwnedFolder

BROADCAST_LIMIT_BYTES = 64 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="landfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def has_shared_folder(spark: SparkSession) -> bool:
    """Return whether ``get_shared_folder`` succeeds, for callers that can run without a shared folder."""
    try:
        get_shared_folder(spark)
    except RuntimeError:
        return False
    return True


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a shared folder that is kept until the application exits, since lazy DataFrames may still read it."""
    folder = _create_unique_folder(spark)
    atexit.register(_remove_if_reachable, folder)
    return folder


def _create_unique_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(spark, f"{get_shared_folder(spark)}/landfall-{uuid.uuid4().hex}")


def _remove_if_reachable(folder: OwnedFolder) -> None:
    with suppress(Py4JError, OSError):
        folder.remove()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, giving downstream queries column pruning and accurate size statistics."""
    return write_and_read(rows, create_scratch_folder(rows.sparkSession) / "rows")


@contextmanager
def temporarily_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    folder = _create_unique_folder(rows.sparkSession)
    try:
        yield write_and_read(rows, folder / "rows")
    finally:
        folder.remove()


@contextmanager
def temporarily_split(
    rows: DataFrame, key: str, values: Sequence[str]
) -> Iterator[dict[str, DataFrame]]:
    """Partition ``rows`` by ``key`` in one pass, yielding a temporary DataFrame for each of a few ``values``."""
    spark, values = rows.sparkSession, list(values)
    # Partition by each value's index, since not every string round-trips as a partition folder name.
    indexed = rows.filter(col(key).isin(values)).withColumn(
        key, array_position(lit(values), col(key))
    )
    folder = _create_unique_folder(spark)
    try:
        # One open writer per value avoids a sort in each task. Dictionary encoding isn't worth it for temporary files.
        with settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": len(values) + 1}
        ):
            indexed.write.option("parquet.enable.dictionary", False).partitionBy(
                key
            ).parquet(folder / "rows")
        partitioned = spark.read.schema(indexed.schema).parquet(folder / "rows")
        yield {
            value: partitioned.filter(col(key) == index).withColumn(key, lit(value))
            for index, value in enumerate(values, start=1)
        }
    finally:
        folder.remove()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Truncate the lineage of ``rows`` with a reliable checkpoint, computing ``aggregates`` in the same pass."""
    get_shared_folder(rows.sparkSession)
    observation = Observation()
    checkpointed = rows.observe(
        observation, *(value.alias(name) for name, value in aggregates.items())
    ).checkpoint()
    return checkpointed, observation.get


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint ``lookup`` and hint a broadcast join if it fits the size limit, or a sort-merge join otherwise."""
    return broadcast_if_small_with_metrics(lookup)[0]


def broadcast_if_small_with_metrics(
    lookup: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``broadcast_if_small``, but also return ``aggregates`` over the lookup and an ``is_small`` flag."""
    is_small = expr(
        f"coalesce(sum({_row_size_expr(lookup.schema)}), 0) <= {BROADCAST_LIMIT_BYTES}"
    )
    checkpointed, metrics = checkpoint_with_metrics(
        lookup, is_small=is_small, **aggregates
    )
    return (
        broadcast(checkpointed) if metrics["is_small"] else checkpointed.hint("merge")
    ), metrics


def _row_size_expr(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression estimating a row's in-memory size: 8 bytes per column plus variable-length data."""
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = prefix + quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"8L * coalesce(array_size({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StringType
        ):
            size_exprs.append(
                f"coalesce(16L * array_size({name}) + octet_length(array_join({name}, '')), 0)"
            )
        elif isinstance(data_type, StructType):
            size_exprs.append(_row_size_expr(data_type, f"{name}."))
        elif not isinstance(data_type, AtomicType):
            raise TypeError(
                f"cannot measure column {name} of type {data_type.simpleString()}"
            )
    return " + ".join(size_exprs)
