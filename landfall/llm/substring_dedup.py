"""Exact substring deduplication across documents using a sharded suffix array.

Only suffixes that share their first ``length`` bytes need to be compared, and those share an anchor (see ``anchors``).
Suffixes are therefore partitioned by anchor, and each shard is sorted independently:

1. Document blocks send their anchor counts to the shards. A suffix with a unique anchor needs no sorting.
2. Blocks send the remaining distinct segments. Each shard sorts their suffixes with the difference-cover algorithm,
   compares adjacent prefixes, and returns the smallest document id for each window.
3. Blocks remove the windows that first occur in an earlier document.

Hashes only determine where bytes are compared, so the result is exact. An anchor with many distinct segments, such as
one at the edge of a common footer, is a hot key (``is_crowded``). To avoid skew, its windows are partitioned
individually by their full content.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.anchors import Segments, split_into_segments
from landfall.llm.batches import (
    TextBatch,
    dictionary_encode_chunks,
    lengths_to_offsets,
    run_starts,
    expand_counts,
)
from landfall.llm.blocks import (
    BLOCK_BYTES,
    PACKET_HEADER_SCHEMA,
    get_group_address,
    group_by_address,
    compress_packets,
    get_block_documents,
    assign_blocks,
    build_packets,
    choose_partition_count,
    unpack_senders,
    assign_shards,
    materialize_and_free_shuffles,
    unpack_field,
    unpack_compressed,
)
from landfall.llm.suffix_array import shares_prefix, suffix_array

_ANCHOR_COUNTS_SCHEMA = (
    f"{PACKET_HEADER_SCHEMA}, anchor array<long>, n_variants array<int>"
)
_REPEATED_ANCHORS_SCHEMA = f"{PACKET_HEADER_SCHEMA}, anchor array<long>, is_crowded array<boolean>, n_bytes long"
_CANDIDATES_SCHEMA = f"{PACKET_HEADER_SCHEMA}, number array<int>, first_doc array<long>, content array<int>, frame binary"
_MATCHES_SCHEMA = f"{PACKET_HEADER_SCHEMA}, number array<int>, n_windows array<int>, first_doc array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_NO_ID = np.iinfo(np.int64).max
_SEGMENT_BATCH_SIZE = 2**16


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 2 * 2**20,
    crowd: int = 1024,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Text is treated as UTF-8 bytes and matched against the original input. Each output row has ``doc_id``, ``n_bytes``,
    ``removed`` (the maximal removed byte ranges) and ``kept`` (the remaining bytes; a removal may split a multi-byte
    character). The keyword-only arguments tune partitioning and do not affect the result.

    Null text is treated as empty, and text is never truncated. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Other columns are ignored. Empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    blocks, n_blocks = assign_blocks(docs, block_bytes)
    counts = group_by_address(blocks).applyInArrow(
        lambda block: _count_anchors(block, length, n_blocks), _ANCHOR_COUNTS_SCHEMA
    )
    repeated = materialize_and_free_shuffles(
        group_by_address(counts).applyInArrow(
            lambda packets: _find_repeated_anchors(packets, length, crowd),
            _REPEATED_ANCHORS_SCHEMA,
        )
    )
    n_shards = choose_partition_count(
        docs.sparkSession, repeated.agg(F.sum("n_bytes")).first()[0] or 0, shard_bytes
    )

    def cogroup_with_blocks(
        packets: DataFrame, func: partial, schema: str
    ) -> DataFrame:
        return (
            group_by_address(blocks)
            .cogroup(group_by_address(packets))
            .applyInArrow(lambda left, right: func(left, right), schema)
        )

    candidates = cogroup_with_blocks(
        repeated,
        partial(_emit_candidates, length=length, n_shards=n_shards),
        _CANDIDATES_SCHEMA,
    )
    matches = group_by_address(candidates).applyInArrow(
        lambda packets: _match_candidates(packets, length), _MATCHES_SCHEMA
    )
    responses = repeated.unionByName(matches, allowMissingColumns=True)
    return cogroup_with_blocks(
        responses, partial(_deduplicate_block, length=length), _RESULT_SCHEMA
    )


def _count_anchors(block: pa.Table, length: int, n_shards: int) -> pa.Table:
    """Count distinct segments per anchor, reporting 0 for an anchor that occurs only once in the block."""
    texts = block["text"].combine_chunks()
    segments = split_into_segments(texts, length)
    anchors, (anchor_idx,) = dictionary_encode_chunks([pa.array(segments.anchor)])
    is_repeated = np.bincount(anchor_idx)[anchor_idx] > 1
    _, variants = np.unique(
        segments.take(is_repeated).signatures(TextBatch.of(texts).data, length),
        return_index=True,
    )
    n_variants = np.bincount(
        anchor_idx[is_repeated][variants], minlength=len(anchors)
    ).astype(np.int32)
    return build_packets(
        get_group_address(block),
        assign_shards(anchors, n_shards),
        anchor=anchors,
        n_variants=n_variants,
    )


def _find_repeated_anchors(counts: pa.Table, length: int, crowd: int) -> pa.Table:
    """Return each block's repeated anchors and an estimate of the bytes it will shuffle for them."""
    anchors = unpack_field(counts, "anchor")
    n_variants = unpack_field(counts, "n_variants").to_numpy()
    _, (anchor_idx,) = dictionary_encode_chunks([anchors])
    is_repeated = (np.bincount(anchor_idx)[anchor_idx] > 1) | (n_variants > 0)
    n_variants = np.maximum(n_variants, 1).astype(np.int64)
    is_hot = (np.bincount(anchor_idx, n_variants) > crowd)[anchor_idx][is_repeated]
    n_bytes = n_variants[is_repeated] * length * np.where(is_hot, length / 4, 1.25)
    blocks = unpack_senders(counts, "anchor")[is_repeated]
    packets = build_packets(
        get_group_address(counts),
        blocks,
        anchor=anchors.filter(is_repeated),
        is_crowded=is_hot,
    )
    bytes_per_packet = np.bincount(
        np.searchsorted(packets["address"].to_numpy(), blocks), n_bytes
    )
    return packets.append_column("n_bytes", pa.array(bytes_per_packet.astype(np.int64)))


class _Candidates(NamedTuple):
    """A block's segments with repeated anchors, each with its ``row`` and index (``number``) into the distinct ``contents``."""

    pieces: Segments
    is_crowded: np.ndarray
    row: np.ndarray
    number: np.ndarray
    contents: pa.Array


def _find_candidates(texts: pa.Array, repeated: pa.Table, length: int) -> _Candidates:
    def has_anchor_in(segments: Segments, anchors: pa.Array) -> np.ndarray:
        return np.asarray(pc.is_in(segments.anchor, anchors))

    anchors = unpack_field(repeated, "anchor")
    batch = TextBatch.of(texts)
    hot_anchors = anchors.filter(unpack_field(repeated, "is_crowded"))
    segments = split_into_segments(texts, length)
    segments = segments.take(has_anchor_in(segments, anchors))
    segments = segments.split(np.where(has_anchor_in(segments, hot_anchors), 1, length))
    chunks = (
        slice(start, start + _SEGMENT_BATCH_SIZE)
        for start in range(0, len(segments.start), _SEGMENT_BATCH_SIZE)
    )
    content_chunks = (
        segments.take(chunk).contents(batch.data, length) for chunk in chunks
    )
    contents, index_chunks = dictionary_encode_chunks(
        content_chunks if len(segments.start) else [pa.array([], pa.binary())]
    )
    row = np.searchsorted(batch.offsets, segments.start, "right") - 1
    return _Candidates(
        segments,
        has_anchor_in(segments, hot_anchors),
        row,
        np.concatenate(index_chunks),
        contents,
    )


def _min_doc_id_by_group(
    group: np.ndarray, doc_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_doc_ids = np.full(n_groups, _NO_ID)
    np.minimum.at(min_doc_ids, group, doc_ids)
    return min_doc_ids


def _emit_candidates(
    block: pa.Table, repeated: pa.Table, length: int, n_shards: int
) -> pa.Table:
    """Send each distinct candidate segment to its shard, along with its smallest document id in the block."""
    doc_ids, texts = get_block_documents(block)
    segments, is_hot, row, content_idx, contents = _find_candidates(
        texts, repeated, length
    )
    shards = np.empty(len(contents), np.int32)
    shards[content_idx] = assign_shards(segments.anchor, n_shards)
    single_windows = np.unique(content_idx[is_hot])
    shards[single_windows] = assign_shards(contents.take(single_windows), n_shards)
    first_doc = _min_doc_id_by_group(
        content_idx, doc_ids.fill_null(_NO_ID).to_numpy()[row], len(contents)
    )
    content_ids = np.arange(len(contents), dtype=np.int32)
    return compress_packets(
        build_packets(
            get_group_address(block),
            shards,
            number=content_ids,
            first_doc=first_doc,
            content=contents,
        ),
        "content",
    )


def _match_candidates(candidates: pa.Table, length: int) -> pa.Table:
    """Find each window's smallest document id and run-length encode the ids per candidate segment, in offset order."""
    contents, (content_idx,) = dictionary_encode_chunks(
        [unpack_compressed(candidates, "content")]
    )
    batch = TextBatch.of(contents)
    min_doc_ids = _min_doc_id_by_group(
        content_idx, unpack_field(candidates, "first_doc").to_numpy(), len(contents)
    )
    segment_idx, offset = expand_counts(batch.lengths - length + 1)
    first_doc = _find_first_doc_ids(
        batch.data,
        batch.offsets[segment_idx] + offset,
        min_doc_ids[segment_idx],
        length,
    )

    runs = run_starts(segment_idx, first_doc)
    n_windows = np.diff(runs, append=len(segment_idx)).astype(np.int32)
    first_run = np.searchsorted(segment_idx[runs], np.arange(len(contents) + 1))
    candidate_idx, run_offset = expand_counts(np.diff(first_run)[content_idx])
    run_idx = first_run[content_idx[candidate_idx]] + run_offset
    blocks = unpack_senders(candidates, "number")[candidate_idx]
    content_ids = unpack_field(candidates, "number").take(candidate_idx)
    return build_packets(
        get_group_address(candidates),
        blocks,
        number=content_ids,
        n_windows=n_windows[run_idx],
        first_doc=first_doc[runs[run_idx]],
    )


def _find_first_doc_ids(
    data: np.ndarray, windows: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each window, return the smallest document id among identical windows, which are adjacent in the suffix array."""
    window_by_offset = np.full(len(data), -1, np.int32)
    window_by_offset[windows] = np.arange(len(windows))
    order = window_by_offset[suffix_array(data)]
    order = order[order >= 0]
    substring_ids = np.empty(len(windows), np.int64)
    substring_ids[order] = np.cumsum(~shares_prefix(data, windows[order], length)) - 1
    return _min_doc_id_by_group(substring_ids, doc_ids, len(windows))[substring_ids]


def _deduplicate_block(block: pa.Table, responses: pa.Table, length: int) -> pa.Table:
    doc_ids, texts = get_block_documents(block)
    segments, _, row, content_idx, contents = _find_candidates(texts, responses, length)
    match_fields = [
        unpack_field(responses, name).to_numpy()
        for name in ("number", "n_windows", "first_doc")
    ]
    order = np.argsort(match_fields[0], kind="stable")
    run_content_idx, n_windows, first_doc = (values[order] for values in match_fields)

    first_run = np.searchsorted(run_content_idx, np.arange(len(contents) + 1))
    segment_idx, run_offset = expand_counts(np.diff(first_run)[content_idx])
    run_idx = first_run[content_idx[segment_idx]] + run_offset
    window_offsets = lengths_to_offsets(n_windows)
    start = (
        segments.start[segment_idx]
        + window_offsets[run_idx]
        - window_offsets[run_idx - run_offset]
    )
    is_duplicate = (
        first_doc[run_idx] < doc_ids.fill_null(_NO_ID).to_numpy()[row[segment_idx]]
    )
    end = start + n_windows[run_idx] + length - 1
    return _remove_ranges(
        doc_ids,
        TextBatch.of(texts),
        row[segment_idx][is_duplicate],
        start[is_duplicate],
        end[is_duplicate],
    )


def _remove_ranges(
    doc_ids: pa.Array,
    texts: TextBatch,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.Table:
    """Merge and remove the byte ranges, and build the result rows. Ranges must be sorted by both start and end."""
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (start[1:] > end[:-1]) | (row[1:] != row[:-1])
    row = row[is_boundary[:-1]]
    start = start[is_boundary[:-1]]
    end = end[is_boundary[1:]]

    run_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    first_span = np.searchsorted(row, np.arange(len(doc_ids) + 1))
    deduplicated = TextBatch(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(end - start)[first_span],
    )
    spans = pa.StructArray.from_arrays(
        [start - texts.offsets[row], end - texts.offsets[row]], ["start", "end"]
    )
    removed = pa.ListArray.from_arrays(first_span.astype(np.int32), spans)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": texts.lengths,
            "removed": removed,
            "kept": deduplicated.to_arrow(),
        }
    )
