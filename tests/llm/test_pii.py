"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import queries
from landfall.llm.pii import PiiTagger, find_pii, redact_pii, train_pii_tagger
from landfall.llm.pii_examples import generate_synthetic_examples
from landfall.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from landfall.llm.skip_chain import Edges, Graph, SkipChainCrf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger() -> PiiTagger:
    background_texts = [
        f"{generate_text(seed, 8).capitalize()}. {generate_text(-seed, 8, 'south').capitalize()}."
        for seed in range(400)
    ]
    return PiiTagger.fit(generate_synthetic_examples(background_texts, 400, seed=0))


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_valid_card(value: str) -> bool:
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def find_pii_matches(tagger: PiiTagger, *texts: str) -> list[list[tuple]]:
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, tagger.find(texts))
    ]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é٣07", "b@c.d", "4111", "1111", "1.2.", "255", "256", "0000"]
        ),
        max_size=14,
    )
)
def test_optimized_patterns_match_reference(fragments):
    assert pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_long_non_matching_input_avoids_excessive_backtracking():
    assert pattern_spans("@ " + "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1") == []


@pytest.mark.parametrize(
    "skips, tolerance", [([[4], [0]], 0.01), ([[4, 3], [0, 1]], 0.06)]
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph(
    skips, tolerance
):
    endpoints = {"chain": np.array([[0, 1, 3], [1, 2, 4]]), "skip": np.array(skips)}
    edges = {
        kind: Edges(edge_index, np.ones(edge_index.shape[1]))
        for kind, edge_index in endpoints.items()
    }
    graph = Graph(5, np.arange(5), np.arange(5), np.ones(5), edges)
    crf = SkipChainCrf(3, 5)
    crf.weights = {
        "features": np.random.default_rng(0).normal(size=(3, 5)),
        "chain": 0.8,
        "skip": 1.5,
    }

    labellings = np.array(list(product(range(3), repeat=5)))
    agreements = {
        kind: (labellings[:, edge_index[0]] == labellings[:, edge_index[1]]).sum(axis=1)
        for kind, edge_index in endpoints.items()
    }
    unary_scores = crf.weights["features"][labellings, np.arange(5)].sum(axis=1)
    potentials = np.exp(
        unary_scores + sum(crf.weights[kind] * agreements[kind] for kind in endpoints)
    )
    exact_marginals = (
        np.stack([potentials @ (labellings == label) for label in range(3)])
        / potentials.sum()
    )
    assert crf.marginals(graph) == pytest.approx(exact_marginals, abs=tolerance)
    gradients = crf.gradients(graph, labellings[7])
    for kind, counts in agreements.items():
        assert gradients[kind] == pytest.approx(
            potentials @ counts / potentials.sum() - counts[7], abs=2 * tolerance
        )


def test_label_propagates_to_distant_and_similar_mentions_only_within_document(tagger):
    text_without_cue = (
        f"{generate_text(1, 500)} then Bérg left Paris, and BERG came back."
    )
    with_cue, without_cue = find_pii_matches(
        tagger, f"We met Dr. Anna Berg there. {text_without_cue}", text_without_cue
    )
    assert (
        with_cue == [("person", "Anna Berg"), ("person", "Bérg"), ("person", "BERG")]
        and without_cue == []
    )


def test_labels_are_consistent_across_many_mentions(tagger):
    (matches,) = find_pii_matches(
        tagger,
        "It was Okafor who saw the General Public License. " * 5000
        + "So said Mr. Okafor.",
    )
    assert Counter(matches) == {("person", "Okafor"): 5001}


def test_uses_emails_and_logins_as_cues_without_false_positives(tagger):
    assert find_pii_matches(
        tagger,
        "Ask ines.moreau@mail.example, since Moreau knows.",
        "my login: jdoe42 was lost, so jdoe42 is gone, unlike utf8",
        "Dear Sir, the name is long. Write to info@mail.example for Info. STOP!! STOP!! Go Go Go | New | York |",
    ) == [
        [("email", "ines.moreau@mail.example"), ("person", "Moreau")],
        [("username", "jdoe42"), ("username", "jdoe42")],
        [("email", "info@mail.example")],
    ]


def test_email_cue_ignores_words_used_in_lowercase_in_same_document(tagger):
    assert find_pii_matches(
        tagger,
        "Schreib an die.34@mail.example, wenn die Post fehlt. Die Antwort kommt.",
        "Ask moreau@moreau.example, since Moreau knows.",
        "A rose from Mrs. Rose, rose@mail.example.",
    ) == [
        [("email", "die.34@mail.example")],
        [("email", "moreau@moreau.example"), ("person", "Moreau")],
        [("email", "rose@mail.example"), ("person", "Rose")],
    ]


def test_email_cue_ignores_common_corpus_words(tagger):
    ((word, _),) = Counter(
        word
        for seed in range(400)
        for word in generate_text(seed, 8).split()
        if word[2:]
    ).most_common(1)
    assert find_pii_matches(
        tagger, f"{word.capitalize()} is at {word}@mail.example"
    ) == [[("email", f"{word}@mail.example")]]


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [generate_text(seed, 30, "east").capitalize() for seed in range(200)],
        200,
        seed=1,
    )

    def get_char_labels(spans_by_text: list) -> set[tuple]:
        return {
            (i, kind, position)
            for i, ((text, _), spans) in enumerate(zip(examples, spans_by_text))
            for kind, start, end in spans
            for position in range(start, end)
            if text[position].isalnum()
            and not any(s.start <= position < s.end for s in regex_spans[i])
        }

    regex_spans = [pattern_spans(text) for text, _ in examples]
    expected = get_char_labels([spans for _, spans in examples])
    predicted = get_char_labels(tagger.find([text for text, _ in examples]))
    assert len(expected & predicted) > 0.95 * len(expected) and len(
        expected & predicted
    ) > 0.95 * len(predicted)


def test_edge_case_rows_are_preserved_and_tagged_independently(spark, tagger):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "😀 10.0.0.1 and 10.0.0.256")] * 2]
    docs_df = with_conflicting_columns(documents(spark, rows), ["pii"])
    result_df = find_pii(docs_df, tagger)
    assert result_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        result_df
    )
    assert [row["pii"] for row in collect_dicts(result_df)] == [[]] * 6 + [
        [{"kind": "ip", "start": 2, "end": 10}]
    ] * 2


def test_redaction_handles_overlapping_spans_and_preserves_other_data(spark, tagger):
    expected_by_text = {
        "Mrs. Ada Quill (+1 (202) 555-0143) paid by 4111 1111 1111 1111.": "Mrs. [PERSON] ([PHONE]) paid by [CARD].",
        "é a@10.0.0.1.example!": "é [EMAIL]!",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(expected_by_text)), ["pii"]
    )
    assert collect_dicts(redact_pii(docs_df, tagger)) == [
        row | {"text": expected_by_text[row["text"]]} for row in collect_dicts(docs_df)
    ]


def test_empty_input_trains_usable_tagger_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    tagger = train_pii_tagger(empty_df)
    assert find_pii_matches(
        tagger, "Dear Ada Quill, hello. Then Paris. STOP!! NOW!!", ""
    ) == [[("person", "Ada Quill")], []]
    assert (
        find_pii(empty_df, tagger).isEmpty() and redact_pii(empty_df, tagger).isEmpty()
    )


def test_pii_spans_query_matches_reference_without_false_positives(
    spark, sample_folder
):
    texts_by_id = dict(
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        doc_id: rest
        for doc_id, *rest in queries.pii_spans(spark, sample_folder).collect()
    }
    assert actual.keys() == texts_by_id.keys()
    for doc_id, text in texts_by_id.items():
        spans, (*summary, all_spans) = reference_spans(text), actual[doc_id]
        serialized, counts = ",".join("%s:%d:%d" % span for span in spans), Counter(
            span[0] for span in spans
        )
        assert summary == [
            *(counts[kind] for kind in PATTERN_KINDS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        ]
        assert all_spans.startswith(serialized)
        # Email addresses are the only cues in this corpus, so any extra span must occur in an email's local part.
        for start, end in re.findall(
            r":(\d+):(\d+)", all_spans.removeprefix(serialized)
        ):
            assert re.search(rf"{text[int(start) : int(end)].lower()}\S*@", text)
