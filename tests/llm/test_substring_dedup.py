from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import queries, substring_dedup
from landfall.llm.blocks import unpack_field
from landfall.llm.substring_dedup import remove_repeated_substrings
from landfall.llm.suffix_array import _encode_triples, shares_prefix, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return ``doc_id``, ``n_bytes``, the removed byte ranges and the remaining bytes for each row."""
    ranked = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank, results = {}, []
    for doc_id, rank, data in sorted(ranked, key=lambda row: row[1]):
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank.setdefault(data[start : start + length], rank) < rank:
                mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def assert_matches_brute_force(
    docs_df, rows: list[tuple], length: int, **options
) -> None:
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
            row["kept"],
        )
        for row in collect_dicts(remove_repeated_substrings(docs_df, length, **options))
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


@settings(max_examples=300, deadline=None)
@given(
    st.one_of(
        st.binary(max_size=60),
        st.lists(st.sampled_from([0, 255]), max_size=120).map(bytes),
    )
)
def test_suffix_array_is_sorted_lexicographically(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


def test_encode_triples_preserves_order_for_large_alphabet():
    first, second, third = np.random.default_rng(0).integers(2**30 - 4, 2**30, (3, 200))
    keys = _encode_triples(first, second, 2**30, third, 2**30)
    assert (
        np.argsort(keys, kind="stable").tolist()
        == np.lexsort([third, second, first]).tolist()
    )


def test_shares_prefix_compares_exact_prefix_length():
    data = np.frombuffer(b"0123456789X0123456789Y012345678ZY", np.uint8)
    assert shares_prefix(data, np.array([0, 11, 22]), 10).tolist() == [
        False,
        True,
        False,
    ]


def test_dedup_handles_edge_cases_duplicates_and_boundaries(spark):
    text = generate_text(1, 80)
    passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (7, text),
        (7, text),
        (9, text),
        (None, text),
        (-3, text[:200] + " edited " + text[210:]),
        (20, passage),
        (21, f"<{passage}>"),
        (22, f"<{passage[:49]}>"),
        (23, passage + passage),
        (30, "q" * 30),
        (31, "q" * 30),
        (32, "q" * 60),
        (40, "ab" * 40_000),
        (41, generate_text(2, 20_000) + "ba" * 40),
        (50, generate_text(3, 30) * 3),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows), ["address", "task", "kept"]),
        rows,
        50,
    )


@pytest.mark.parametrize("length, crowd", [(1, 1024), (6, 2), (19, 3), (50, 0)])
def test_result_is_independent_of_block_size_and_skew_threshold(spark, length, crowd):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abé", k=rng.randint(3, 60))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randint(0, 8))))
        for doc_id in range(120)
    ]
    assert_matches_brute_force(
        documents(spark, rows),
        rows,
        length,
        block_bytes=1500,
        shard_bytes=20_000,
        crowd=crowd,
    )


def test_common_footer_boundaries_do_not_skew_shards(spark):
    footer = generate_text(0, 8, "south")
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 8)} {footer} {generate_text(-doc_id, 9, 'east')}",
            0,
        )
        for doc_id in range(3000)
    ]
    block = documents(spark, rows, "address int").toArrow()

    def max_shard_fraction(skew_threshold: int) -> float:
        repeated_anchors = substring_dedup._find_repeated_anchors(
            substring_dedup._count_anchors(block, 50, 1), 50, skew_threshold
        )
        candidates = substring_dedup._emit_candidates(block, repeated_anchors, 50, 100)
        return max(map(len, candidates["number"].to_pylist())) / len(
            unpack_field(candidates, "number")
        )

    assert (
        max_shard_fraction(skew_threshold=100)
        < 0.02
        < max_shard_fraction(skew_threshold=10**9)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_substring_dedup_query_matches_brute_force(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(
            list(zip(*table.select([0, 1]).to_pydict().values())), 50
        )
    ]
    assert (
        sorted(map(tuple, queries.substring_dedup(spark, sample_folder).collect()))
        == expected
    )
