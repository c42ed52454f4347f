"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984), pretrained on a full corpus.

Each symbol is predicted from the longest context seen in training. If it never followed that context, the model
applies an *escape* probability and backs off to the next shorter context, *excluding* the symbols already ruled out.
After the empty context, it falls back to a uniform distribution over the remaining symbols. Escape probabilities use
method C (Moffat, 1990): a context's escape count is the number of distinct symbols seen in it.

A symbol sequence is packed into one integer: a leading 1, then nine bits per symbol, with the most recent symbol in
the lowest bits. The context trie is stored as a table of edges, each encoded as its context followed by its symbol.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log10,
    shiftright,
    sort_array,
    struct,
    when,
)

from landfall.llm.batches import ASCII_LOWER, TextBatch
from landfall.llm.blocks import materialize_and_free_shuffles
from landfall.llm.lm_scoring import ScoringSpec, count_events

BOUNDARY = 256
N_SYMBOLS = 257
MAX_ORDER = 5

_SYMBOL_BITS = 9


@dataclass(frozen=True)
class PpmModel:
    """A PPM model with contexts of up to ``order`` bytes, for use with ``score_documents``.

    Each text is ASCII-lowercased, left-padded with boundary symbols and terminated by one, which is also predicted.
    Scoring produces ``score`` (the text's log10 probability) and ``bits_per_symbol`` (its mean code length).

    Each row of ``trie`` holds an ``edge``, its ``count`` and three per-context aggregates: ``total`` (sum of counts),
    ``distinct`` (number of symbols) and ``shadow`` (the counts of those symbols in the next shorter context, which
    exclusion subtracts during backoff).
    """

    trie: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> PpmModel:
        """Train on every byte of ``text``, treating null as empty. Empty input produces a uniform model."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        event_counts = count_events(docs, partial(_longest_edges, order), "long")
        edges = (
            event_counts.select(explode(_edges_by_order(order)).alias("edge"), "count")
            .groupBy("edge")
            .agg(F.sum("count").alias("count"))
        )
        backoff_counts = edges.select(
            col("edge").alias("shorter"), col("count").alias("shorter_count")
        )
        context_window = Window.partitionBy("context")
        trie = (
            edges.withColumns(
                {
                    "context": shiftright("edge", _SYMBOL_BITS),
                    "shorter": _backoff_edge(order),
                }
            )
            .join(backoff_counts, "shorter", "left")
            .select(
                "context",
                "edge",
                "count",
                F.sum("count").over(context_window).alias("total"),
                count("*").over(context_window).alias("distinct"),
                F.sum("shorter_count").over(context_window).alias("shadow"),
                (col("edge") == F.min("edge").over(context_window)).alias("is_first"),
            )
        )
        return cls(materialize_and_free_shuffles(trie), order)

    @property
    def reading(self) -> ScoringSpec:
        output_schema = "score double, bits_per_symbol double"
        return ScoringSpec(
            partial(_longest_edges, self.order), "long", _code_lengths, output_schema
        )

    def price(self, events: DataFrame) -> DataFrame:
        """Return each symbol's log10 probability in its context. Only edges missing from the trie need backoff."""
        direct_log_p = log10(col("count") / (col("total") + col("distinct")))
        known_scores = self.trie.select(
            col("edge").alias("event"), direct_log_p.alias("value")
        )
        nodes = self.trie.filter("is_first").select(
            "context", "total", "distinct", "shadow"
        )
        backoff_steps = (
            events.join(known_scores, "event", "left_anti")
            .withColumn("edge", explode(_edges_by_order(self.order)))
            .withColumn("context", shiftright("edge", _SYMBOL_BITS))
            .join(nodes, "context", "left")
            .join(self.trie.select("edge", "count"), "edge", "left")
        )
        step = when(
            col("total").isNotNull(),
            struct("context", "total", "distinct", "shadow", "count"),
        )
        paths = backoff_steps.groupBy("address", "event").agg(
            sort_array(collect_list(step), asc=False).alias("path")
        )
        backoff_scores = paths.select(
            "address", "event", _backoff_log_probability(col("path")).alias("value")
        )
        return backoff_scores.unionByName(events.join(known_scores, "event"))


def _edge_suffix(edge: Column, n_symbols: int) -> Column:
    leading_bit = 1 << _SYMBOL_BITS * n_symbols
    return edge.bitwiseAND(leading_bit - 1).bitwiseOR(leading_bit)


def _edges_by_order(order: int) -> Column:
    return array(
        *(_edge_suffix(col("event"), n_symbols) for n_symbols in range(1, order + 2))
    )


def _backoff_edge(order: int) -> Column:
    """Return the same symbol's edge in the next shorter context, or a non-matching key if the context is empty."""
    edge = col("edge")
    cases = (
        when(edge >= 1 << _SYMBOL_BITS * (n + 1), _edge_suffix(edge, n))
        for n in range(order, 0, -1)
    )
    return coalesce(*cases, -edge)


def _backoff_log_probability(path: Column) -> Column:
    """Compute a symbol's log10 probability from trie nodes ordered from its longest known context to the empty one."""

    def make_state(
        log_p: Column, excluded_counts: Column, excluded_symbols: Column, found: Column
    ) -> Column:
        fields = "log_p: double, excluded_counts: long, excluded_symbols: long, found: boolean"
        return struct(log_p, excluded_counts, excluded_symbols, found).cast(
            f"struct<{fields}>"
        )

    def back_off(state: Column, node: Column) -> Column:
        escapes = node["distinct"] - state["excluded_symbols"]
        denominator = node["total"] - state["excluded_counts"] + escapes
        log_p = when(
            escapes > 0, log10(coalesce(node["count"], escapes) / denominator)
        ).otherwise(0.0)
        next_state = make_state(
            state["log_p"] + log_p,
            node["shadow"],
            node["distinct"],
            node["count"].isNotNull(),
        )
        return when(state["found"], state).otherwise(next_state)

    def finish(state: Column) -> Column:
        return state["log_p"] - when(state["found"], 0.0).otherwise(
            log10(N_SYMBOLS - state["excluded_symbols"])
        )

    return aggregate(
        path, make_state(lit(0), lit(0), lit(0), lit(False)), back_off, finish
    )


def _longest_edges(order: int, texts: TextBatch) -> pa.LargeListArray:
    """Encode each symbol of each text, including the end boundary, together with the preceding ``order`` symbols."""
    padding = order + 1
    text_indices = np.arange(len(texts.offsets))
    symbols = np.insert(
        ASCII_LOWER.take(texts.data).astype(np.uint16),
        np.repeat(texts.offsets, padding),
        BOUNDARY,
    )
    n = len(symbols) - padding
    edges = np.ones(n, np.int64)
    for offset in range(1, padding + 1):
        edges <<= _SYMBOL_BITS
        edges |= symbols[offset : offset + n]
    end_positions = texts.offsets[1:] + padding * text_indices[:-1]
    padding_positions = (end_positions[:, None] + np.arange(1, padding)).ravel()
    return pa.LargeListArray.from_arrays(
        texts.offsets + text_indices, np.delete(edges, padding_positions)
    )


def _code_lengths(log_p: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    score = np.add.reduceat(log_p, offsets[:-1])
    return {"score": score, "bits_per_symbol": -score * np.log2(10) / np.diff(offsets)}
