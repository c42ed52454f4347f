"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from landfall.llm import queries
from landfall.llm.secret_scan import ALLOW_LIST, peak_entropy, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zk2LmX9vRt4BnW8sYc3HdF"
BASE_KINDS = ("assign", "access", "hex")


def plain_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = zip(
        BASE_KINDS,
        (assignment_pattern, "AKIA[A-Z0-9]+", "[0-9a-f]+"),
        (2, 0, 0),
        (6, 20, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts: list, **options) -> list[list[tuple]]:
    rows = collect_dicts(scan_secrets(documents(spark, enumerate(texts)), **options))
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for row in rows
    ]


def test_secret_patterns_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        "😀",
        " ",
        "\n",
        "AKIA",
        "X7" * 8,
        "ab12" * 3,
        "abcde",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    actual = [
        [span for span in spans if span[0] in BASE_KINDS]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_peak_entropy_matches_brute_force_sliding_window_maximum(spark):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(0)
    texts = [
        "a" * 9,
        "abc",
        *(
            "".join(rng.choices("abcdef", [9, 5, 1, 1, 1, 1], k=n))
            for n in (8, 9, 40, 3000)
        ),
    ]
    actual = (
        documents(spark, enumerate(texts))
        .select(peak_entropy(col("text"), "abcdef", 8))
        .collect()
    )
    expected = [
        max(
            (compute_entropy(text[i : i + 8]) for i in range(len(text) - 7)),
            default=None,
        )
        for text in texts
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_per_charset_and_ignores_words(spark):
    expected_by_text = {
        f"😀 {RANDOM_KEY}.": [("entropy_base64", 2, 26)],
        "z" * 200 + RANDOM_KEY + "z" * 200: [("entropy_base64", 0, 424)],
        "id_k3x9q2mzv81tr5wb7ycn4d": [("entropy_lower", 3, 25)],
        "K3X9Q2MZV81TR5WB7YCN4D": [("entropy_upper", 0, 22)],
        "0123abcdef0123abcdef": [("entropy_hex", 0, 20)],
        "Donaudampfschifffahrtsgesellschaft uncopyrightablewords_with_a_tail a1a1a1a1a1a1a1a1a1a1a1": [],
        "31415926535897932384626 getElementsByClassName src/main/resources/log4j2": [],
        f"secret={RANDOM_KEY}": [("assign", 0, 31)],
    }
    assert scan_secret_spans(spark, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    texts = [
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        f"ours_{RANDOM_KEY}",
        "AKIA" + "EXAMPLE7" * 2,
    ]
    assert scan_secret_spans(spark, texts, allow_list=[*ALLOW_LIST, "^ours_"]) == [
        [],
        [],
        [],
        [("access", 0, 20)],
    ]
    assert all(scan_secret_spans(spark, texts, allow_list=[]))


def test_handles_long_text_with_many_matches(spark):
    (spans,) = scan_secret_spans(spark, [f"é token=abcdef {RANDOM_KEY} " * 3000])
    assert len(spans) == 6000 and spans[-2:] == [
        ("assign", 119_962, 119_974),
        ("entropy_base64", 119_975, 119_999),
    ]


def test_preserves_rows_and_columns_without_python_udf_or_shuffle(spark):
    rows = [(None, RANDOM_KEY), (1, RANDOM_KEY), (1, RANDOM_KEY)]
    docs_df = with_conflicting_columns(documents(spark, rows), ["secrets", "x", "end"])
    result_df = scan_secrets(docs_df)
    assert result_df.columns == docs_df.columns and [
        len(row["secrets"]) for row in collect_dicts(result_df)
    ] == [1, 1, 1]
    assert not re.search(
        "Python|Exchange",
        get_executed_plan(
            scan_secrets(spark.range(1).selectExpr("string(id) AS text"))
        ),
    )
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_secret_spans_query_matches_reference_without_false_positives(
    spark, sample_folder
):
    texts_by_id = dict(
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for doc_id, spans in zip(texts_by_id, map(plain_spans, texts_by_id.values())):
        serialized, counts = ",".join("%s:%d:%d" % span for span in spans), Counter(
            span[0] for span in spans
        )
        expected.append(
            (
                doc_id,
                *(counts[k] for k in BASE_KINDS),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(
        map(tuple, queries.secret_spans(spark, sample_folder).collect())
    ) == sorted(expected)
