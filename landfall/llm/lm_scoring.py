"""Counting and scoring for language models that are too large to broadcast, and a word-unigram baseline.

A model treats a text as a sequence of *events*, such as words or bytes in context, and is stored as a table that grows
with the corpus. To score, each block of documents requests the values of its distinct events (see ``blocks``), the
model evaluates each distinct event in the corpus once, and the blocks aggregate the values per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from landfall.llm.batches import (
    ASCII_LOWER,
    TextBatch,
    dictionary_encode_chunks,
    lengths_to_offsets,
    iter_slices,
)
from landfall.llm.blocks import (
    BLOCK_BYTES,
    PACKET_HEADER_SCHEMA,
    get_group_address,
    group_by_address,
    get_block_documents,
    assign_blocks,
    build_packets,
    unpack_senders,
    assign_shards,
    materialize_and_free_shuffles,
    unpack_field,
)

Splitter = Callable[[TextBatch], pa.LargeListArray]


class ScoringSpec(NamedTuple):
    """Defines how a model splits texts into events and aggregates their values.

    ``split`` returns at least one event per text. ``total`` computes ``columns`` from the values of all events and
    each text's offset into them.
    """

    split: Splitter
    event_type: str
    total: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]
    columns: str


class LanguageModel(Protocol):
    @property
    def reading(self) -> ScoringSpec:
        """The spec used to split texts into events and aggregate their values."""

    def price(self, events: DataFrame) -> DataFrame:
        """Add a ``value`` to rows of ``address`` and distinct ``event``. Rows with a value of 0 may be omitted."""


def count_events(docs: DataFrame, split: Splitter, event_type: str) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``event``. Tasks pre-aggregate a few megabytes at a time."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["text"], 2 * BLOCK_BYTES):
                chunk_counts = [
                    pc.value_counts(split(TextBatch.of(chunk)).values)
                    for chunk in iter_slices(texts)
                ]
                table = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
                sums = table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                yield from pa.table(
                    {"event": sums["values"], "count": sums["counts_sum"]}
                ).to_batches()

    counts = docs.select(col("text").cast("binary")).mapInArrow(
        count_partition, f"event {event_type}, count long"
    )
    return counts.groupBy("event").agg(F.sum("count").alias("count"))


def score_documents(
    docs: DataFrame, models: Sequence[LanguageModel], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and each model's score columns for every row of ``docs``.

    Null texts are treated as empty, and texts are never truncated. Rows are scored independently, even with null or
    duplicate IDs, and identical texts get identical scores. Other columns are ignored. Empty input produces empty
    output.
    """
    blocks, n_blocks = assign_blocks(docs, block_bytes)
    specs = [model.reading for model in models]
    responses = [
        _look_up_event_values(blocks, model, n_blocks).withColumn("model", lit(i))
        for i, model in enumerate(models)
    ]

    def score_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        doc_ids, texts = get_block_documents(block)
        columns = {"doc_id": doc_ids}
        for i, spec in enumerate(specs):
            columns |= _totals(
                spec, texts, packets.filter(pc.equal(packets["model"], i)), n_blocks
            )
        return pa.table(columns)

    schema = ", ".join(["doc_id long", *(spec.columns for spec in specs)])
    return (
        group_by_address(blocks)
        .cogroup(group_by_address(reduce(DataFrame.union, responses)))
        .applyInArrow(score_block, schema)
    )


def _look_up_event_values(
    blocks: DataFrame, model: LanguageModel, n_shards: int
) -> DataFrame:
    """Return packets with the ``value`` of each block's distinct events, in request order."""
    spec = model.reading

    def build_requests(block: pa.Table) -> pa.Table:
        events, _, _ = _encode_events(spec.split, get_block_documents(block)[1])
        return build_packets(
            get_group_address(block), assign_shards(events, n_shards), event=events
        )

    def deduplicate_events(packets: pa.Table) -> pa.Table:
        events = pc.unique(unpack_field(packets, "event"))
        return pa.table(
            {
                "address": np.full(len(events), get_group_address(packets), np.int32),
                "event": events,
            }
        )

    def build_responses(packets: pa.Table, lookup: pa.Table) -> pa.Table:
        indices = pc.index_in(
            unpack_field(packets, "event"), lookup["event"].combine_chunks()
        )
        values = lookup["value"].combine_chunks().take(indices).fill_null(0)
        return build_packets(
            get_group_address(packets), unpack_senders(packets, "event"), value=values
        )

    requests = group_by_address(blocks).applyInArrow(
        build_requests, f"{PACKET_HEADER_SCHEMA}, event array<{spec.event_type}>"
    )
    event_values = model.price(
        group_by_address(requests).applyInArrow(
            deduplicate_events, f"address int, event {spec.event_type}"
        )
    )
    return (
        group_by_address(requests)
        .cogroup(group_by_address(event_values))
        .applyInArrow(build_responses, f"{PACKET_HEADER_SCHEMA}, value array<double>")
    )


def _encode_events(
    split: Splitter, texts: pa.Array
) -> tuple[pa.Array, list[np.ndarray], list[np.ndarray]]:
    """Dictionary-encode the events of ``texts``. Return the distinct events and per-slice indices and text offsets."""
    offsets = []

    def extract_events(chunk: pa.Array) -> pa.Array:
        event_lists = split(TextBatch.of(chunk))
        offsets.append(event_lists.offsets.to_numpy())
        return event_lists.values

    return *dictionary_encode_chunks(map(extract_events, iter_slices(texts))), offsets


def _totals(
    spec: ScoringSpec, texts: pa.Array, packets: pa.Table, n_shards: int
) -> dict[str, np.ndarray]:
    events, indices, offsets = _encode_events(spec.split, texts)
    values = np.empty(len(events))
    values[np.argsort(assign_shards(events, n_shards), kind="stable")] = unpack_field(
        packets.sort_by("sender"), "value"
    )
    parts = [
        spec.total(values[chunk_indices], chunk_offsets)
        for chunk_indices, chunk_offsets in zip(indices, offsets)
    ]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


@dataclass(frozen=True)
class UnigramModel:
    """A word-unigram model with add-one smoothing, used as a vocabulary-only baseline.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text. Scoring returns
    ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the text's log10 probability.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        counts = materialize_and_free_shuffles(count_events(docs, _tokenize, "binary"))
        n_tokens, n_distinct = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    @property
    def reading(self) -> ScoringSpec:
        compute_totals = partial(_unigram_totals, self.n_tokens + self.n_distinct + 1)
        return ScoringSpec(
            _tokenize,
            "binary",
            compute_totals,
            "n_tokens long, n_known long, base_score double",
        )

    def price(self, events: DataFrame) -> DataFrame:
        known_events = events.join(self.counts, "event")
        return known_events.select(
            "address", "event", col("count").cast("double").alias("value")
        )


def _tokenize(texts: TextBatch) -> pa.LargeListArray:
    """Split each text into words and append an empty string as the end token."""
    padded = np.insert(texts.data, texts.offsets, ord(" "))
    is_word = (padded != 0x20) & ((padded < 0x09) | (padded > 0x0D))
    boundaries = np.flatnonzero(is_word[1:] != is_word[:-1])
    separator_positions = texts.offsets + np.arange(len(texts.offsets))
    word_offsets = np.searchsorted(boundaries[::2], separator_positions)
    lengths = np.insert(boundaries[1::2] - boundaries[::2], word_offsets[1:], 0)
    tokens = TextBatch(
        ASCII_LOWER.take(padded[is_word]), lengths_to_offsets(lengths)
    ).to_arrow()
    return pa.LargeListArray.from_arrays(
        word_offsets + np.arange(len(word_offsets)), tokens
    )


def _unigram_totals(
    denominator: int, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
        "base_score": np.add.reduceat(
            np.log10((counts + 1) / denominator), offsets[:-1]
        ),
    }
