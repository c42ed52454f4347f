"""Text batches as flat NumPy arrays, for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**20

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# 2**64 divided by the golden ratio (Fibonacci hashing): multiplying by it mixes a word's low bits into its high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TextBatch(NamedTuple):
    """Concatenated byte strings, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        if not len(column) or data is None:
            return cls(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def iter_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts, up to ``max_bytes`` each, to limit memory use. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield column[start:stop]
        start = stop


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to slices of ``text`` through an Arrow UDF."""

    def apply_to_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_slices(column)])

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``counts[i]`` items in group ``i``, return each item's group index and its position within that group."""
    group_index = np.repeat(np.arange(len(counts)), counts)
    return (
        group_index,
        np.arange(len(group_index)) - lengths_to_offsets(counts)[group_index],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def dictionary_encode_chunks(
    chunks: Iterable[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Encode one or more chunks, returning a shared dictionary in first-seen order and each chunk's indices into it."""
    encoded = pa.chunked_array(
        [chunk.dictionary_encode() for chunk in chunks]
    ).unify_dictionaries()
    return encoded.chunk(0).dictionary, [
        chunk.indices.to_numpy() for chunk in encoded.chunks
    ]
