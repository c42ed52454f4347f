"""Segment texts so that identical substrings of a given length always fall in segments with the same anchor.

A *window* is a substring of that length. Its *anchor* is its minimizer (Roberts et al., 2004): the minimum hash of its
substrings of about half that length. Adjacent windows usually share an anchor, and a run of them is a *segment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from landfall.llm.batches import (
    GOLDEN_RATIO_64,
    TextBatch,
    iter_slices,
    expand_counts,
    sliding_uint64,
)

_CACHED_BYTES = 2**16


class Segments(NamedTuple):
    """Runs of consecutive windows, in text order. ``start`` is a byte offset into the concatenated texts."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Segments:
        return Segments(*(values[indexer] for values in self))

    def split(self, max_windows: np.ndarray | int) -> Segments:
        """Split into segments of at most ``max_windows`` windows each."""
        max_windows = np.broadcast_to(max_windows, len(self.start))
        parent_index, split_index = expand_counts(-(-self.n_windows // max_windows))
        offsets = split_index * max_windows[parent_index]
        n_windows = np.minimum(
            self.n_windows[parent_index] - offsets, max_windows[parent_index]
        )
        return Segments(
            self.start[parent_index] + offsets, n_windows, self.anchor[parent_index]
        )

    def contents(self, data: np.ndarray, length: int) -> pa.Array:
        """Return the bytes of each segment. Requires at least one segment."""
        sizes = self.n_windows + length - 1
        width, base_offset = sizes.max(), self.start[0]
        buffer = np.concatenate(
            [data[base_offset : self.start[-1] + width], np.zeros(width, np.uint8)]
        )
        padded = sliding_window_view(buffer, width)[self.start - base_offset]
        return TextBatch(
            padded[np.arange(width) < sizes[:, None]], np.append(0, np.cumsum(sizes))
        ).to_arrow()

    def signatures(self, data: np.ndarray, length: int) -> np.ndarray:
        """Hash the bytes of each segment. The hash is only intended for approximate distinct counts."""
        words = sliding_uint64(data)
        last_offset = np.maximum(self.n_windows + length - 9, 0)
        hashes = self.anchor.view(np.uint64)
        for offset in range(0, last_offset.max(initial=0) + 8, 8):
            hashes = (
                hashes
                ^ hashes >> np.uint64(32)
                ^ words[self.start + np.minimum(offset, last_offset)]
            ) * GOLDEN_RATIO_64
        return hashes


def split_into_segments(texts: pa.Array, length: int) -> Segments:
    """Split one or more ``texts`` into segments that cover every window of ``length`` bytes exactly once."""
    anchor_length = max(1, (length - 1) // 2)
    parts, base_offset = [], 0
    for batch in map(TextBatch.of, iter_slices(texts, _CACHED_BYTES)):
        segments = _segment_by_anchor(batch, length, anchor_length)
        parts.append(segments._replace(start=segments.start + base_offset))
        base_offset += len(batch.data)
    # Only periodic text produces runs longer than the number of windows that can contain one anchor substring.
    return Segments(*map(np.concatenate, zip(*parts))).split(length - anchor_length + 1)


def _segment_by_anchor(texts: TextBatch, length: int, anchor_length: int) -> Segments:
    has_window = texts.lengths >= length
    if not has_window.any():
        return Segments(*np.empty((3, 0), np.int64))
    anchors = _sliding_min(
        _substring_hashes(texts.data, anchor_length), length - anchor_length + 1
    )
    bounds = np.column_stack([texts.offsets[:-1], texts.offsets[1:] - length + 1])[
        has_window
    ].ravel()
    is_split = np.ones(len(anchors) + 1, bool)
    is_split[1:-1] = anchors[1:] != anchors[:-1]
    is_split[bounds] = True
    split_points = np.flatnonzero(is_split)
    is_in_one_text = np.searchsorted(bounds, split_points[:-1], "right") % 2 == 1
    return Segments(
        split_points[:-1], np.diff(split_points), anchors[split_points[:-1]]
    ).take(is_in_one_text)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    words = sliding_uint64(data).copy()
    n = len(data) - length + 1
    hashes = np.ones(n, np.uint64)
    for offset in range(0, length, 8):
        extra_bytes = offset + 8 - length
        hashes += (
            words[offset : offset + n] << np.uint64(8 * extra_bytes)
            if extra_bytes > 0
            else words[offset : offset + n]
        )
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
