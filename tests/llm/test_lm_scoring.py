from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from landfall.llm import queries
from landfall.llm.lm_scoring import UnigramModel, score_documents
from landfall.llm.ppm import BOUNDARY, N_SYMBOLS, PpmModel
from landfall.session import create_config_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)


class ReferencePpm:
    """Reference implementation of PPM method C with exclusion that scores one symbol at a time."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for offset in range(order + 1):
                    self.followers[context[offset:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple]:
        symbols = (
            (BOUNDARY,) * self.order
            + tuple((text or "").encode().lower())
            + (BOUNDARY,)
        )
        return [
            (symbols[i : i + self.order], symbols[i + self.order])
            for i in range(len(symbols) - self.order)
        ]

    def probability(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for offset in range(self.order + 1):
            counts = {
                candidate: n
                for candidate, n in self.followers[context[offset:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (N_SYMBOLS - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


def reference_tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_metrics(counts: Counter, text: str | None, n_tokens: int) -> dict:
    token_counts = [counts.get(token, 0) for token in reference_tokenize(text)]
    score = sum(
        math.log10((count + 1) / (n_tokens + len(counts) + 1)) for count in token_counts
    )
    return {
        "n_tokens": len(token_counts),
        "n_known": sum(map(bool, token_counts)),
        "base_score": score,
    }


@pytest.mark.parametrize("order", [0, 2, 5])
def test_scores_match_reference_models(spark, order):
    train_texts = [
        *EDGE_CASE_TEXTS[:4],
        "abracadabra",
        "abracadabra",
        generate_text(1, 300),
        generate_text(2, 200, "south"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ABRAcadabra",
        "abracadabrz \x00",
        generate_text(3, 20, "east"),
        generate_text(4, 20_000),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "cadabra")]
    train_df = documents(spark, enumerate(train_texts))
    docs_df = with_conflicting_columns(
        documents(spark, rows), ["score", "address", "event"]
    )
    actual = collect_dicts(
        score_documents(
            docs_df,
            [UnigramModel.train(train_df), PpmModel.train(train_df, order)],
            block_bytes=12_000,
        )
    )

    reference_model = ReferencePpm(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.pop("doc_id")]
        score = reference_model.score(text)
        expected = {
            "score": score,
            "bits_per_symbol": -score
            / math.log10(2)
            / len(reference_model.events(text)),
        }
        assert row == pytest.approx(
            expected | expected_unigram_metrics(counts, text, counts.total()), rel=1e-9
        )


def test_probabilities_sum_to_one_for_each_context(spark):
    model = PpmModel.train(
        documents(spark, [(1, "abracadabra"), (2, "a cab")]), order=2
    )
    contexts = [b"ab", b"ra", b"zb", b"zz"]
    events = [
        (context_id, (((1 << 9 | context[0]) << 9) | context[1]) << 9 | symbol)
        for context_id, context in enumerate(contexts)
        for symbol in range(N_SYMBOLS)
    ]
    totals = Counter()
    for row in collect_dicts(
        model.price(create_config_df(spark, events, "address int, event long"))
    ):
        totals[row["address"]] += 10 ** row["value"]
    assert dict(totals) == pytest.approx(dict.fromkeys(range(len(contexts)), 1))


def test_empty_input_trains_uniform_model_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    models = [UnigramModel.train(empty_df), PpmModel.train(empty_df)]
    (row,) = collect_dicts(score_documents(documents(spark, [(1, "ab")]), models))
    assert (row["n_known"], row["base_score"], row["score"]) == (
        0,
        0,
        pytest.approx(-3 * math.log10(N_SYMBOLS)),
    )
    assert score_documents(empty_df, models).isEmpty()


def test_ppm_scores_query_fits_on_training_folds_and_compresses_held_out_fold(
    spark, sample_folder
):
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    texts_by_id = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    held_out_ids = {
        doc_id for doc_id in texts_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in texts_by_id.items()
        if doc_id not in held_out_ids
        for token in reference_tokenize(text)
    )
    n_tokens = counts.total()

    actual = collect_dicts(queries.ppm_scores(spark, sample_folder))
    assert (
        len(actual) == len(texts_by_id)
        and {row["doc_id"] for row in actual if row["held_out"]} == held_out_ids
    )
    for row in actual:
        expected = expected_unigram_metrics(
            counts, texts_by_id[row["doc_id"]], n_tokens
        ) | {"train_tokens": n_tokens}
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
    assert (
        sum(row["bits_per_symbol"] for row in actual if row["held_out"])
        / len(held_out_ids)
        < 2.6
    )
