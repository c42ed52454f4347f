"""Corpus-wide lookups for every byte or word, without creating a Spark row for each.

Documents are hash-partitioned into *blocks* of a few megabytes. Each block deduplicates its keys and routes them by
hash to *shards*, which send the results back. Even a hot key therefore costs only one entry per block. Entries with
the same sender and address are batched into one row of arrays, a *packet*. Requests and responses are both Spark
shuffles, and every step is a pure function of its input rows, so failed tasks can safely be retried.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from landfall.llm.batches import TextBatch, lengths_to_offsets, run_starts
from landfall.llm.columns import text_or_empty
from landfall.scratch import materialize
from landfall.session import settings

BLOCK_BYTES = 8 * 2**20
PACKET_HEADER_SCHEMA = "address int, sender int"

_ROW_BYTES = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return how many partitions ``total_size`` needs, rounded up so that every task gets the same number."""
    n_tasks = get_shuffle_partitions(spark)
    return n_tasks * max(1, math.ceil(total_size / max_partition_size / n_tasks))


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return each document's ``address``, ``doc_id`` and binary ``text`` (empty if null), and the block count."""
    df = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    n_bytes = (
        df.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    n_blocks = choose_partition_count(docs.sparkSession, n_bytes, block_bytes)
    return (
        df.withColumn(
            "address", pmod(xxhash64("doc_id", "text"), n_blocks).cast("int")
        ),
        n_blocks,
    )


def group_by_address(df: DataFrame) -> GroupedData:
    """Group ``df`` by ``address``. Addresses go to tasks round-robin, because hashing so few keys would cause skew."""
    n_tasks = get_shuffle_partitions(df.sparkSession)
    return (
        df.withColumn("task", col("address") % n_tasks)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "address")
    )


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately instead of waiting for garbage collection."""
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return materialize(df)


def get_group_address(group: pa.Table) -> int:
    return group["address"][0].as_py()


def get_block_documents(block: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Return a block's document IDs and texts, sorted so that every pass sees the same order."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        sorted_block["doc_id"].combine_chunks(),
        sorted_block["text"].combine_chunks(),
    )


def assign_shards(keys: np.ndarray | pa.Array, n_shards: int) -> np.ndarray:
    """Hash each 64-bit or binary key to a shard."""
    return (pd.util.hash_array(np.asarray(keys), categorize=False) % n_shards).astype(
        np.int32
    )


def build_packets(
    sender: int, addresses: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Table:
    """Group the entries of each field into one packet per address, preserving their input order."""
    order = np.argsort(addresses, kind="stable")
    starts = run_starts(addresses[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    header = {
        "address": addresses[order[starts]].astype(np.int32),
        "sender": np.full(len(starts), sender, np.int32),
    }
    payload = {
        name: pa.ListArray.from_arrays(offsets, pc.take(values, order))
        for name, values in fields.items()
    }
    return pa.table(header | payload)


def unpack_field(packets: pa.Table, field: str) -> pa.Array:
    """Flatten ``field`` across all ``packets``, in packet order."""
    return packets[field].combine_chunks().flatten()


def unpack_senders(packets: pa.Table, field: str) -> np.ndarray:
    """Return the sender of each entry returned by ``unpack_field``."""
    return np.repeat(
        packets["sender"].to_numpy(), pc.list_value_length(packets[field]).to_numpy()
    )


def compress_packets(packets: pa.Table, field: str) -> pa.Table:
    """Compress each packet's byte strings into one Zstandard ``frame``, leaving only their lengths in ``field``.

    Short, unrelated text fragments compress poorly with the shuffle codec, which only removes repeated sequences.
    """
    lists = packets[field].combine_chunks()
    codec = pa.Codec("zstd", 1)
    strings = TextBatch.of(lists.flatten())
    bounds = strings.offsets[lists.offsets.to_numpy()]
    frames = [
        codec.compress(strings.data[start:end], asbytes=True)
        for start, end in pairwise(bounds)
    ]
    lengths = pa.ListArray.from_arrays(lists.offsets, strings.lengths.astype(np.int32))
    return (
        packets.drop_columns(field)
        .append_column(field, lengths)
        .append_column("frame", pa.array(frames, "binary"))
    )


def unpack_compressed(packets: pa.Table, field: str) -> pa.Array:
    """Like ``unpack_field``, for a field compressed by ``compress_packets``."""
    offsets = lengths_to_offsets(unpack_field(packets, field).to_numpy())
    sizes = np.diff(
        offsets[lengths_to_offsets(pc.list_value_length(packets[field]).to_numpy())]
    )
    data = b"".join(
        map(pa.Codec("zstd").decompress, packets["frame"].to_pylist(), sizes)
    )
    return TextBatch(np.frombuffer(data, np.uint8), offsets).to_arrow()
