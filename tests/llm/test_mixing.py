from __future__ import annotations

import random
from collections import Counter

import pytest

from landfall.llm import queries
from landfall.llm.mixing import TemperedTarget, sample_mixture, with_tokens_and_topic
from landfall.session import create_config_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"


def expected_tokens(
    rows: list[dict], group_column: str, weight_column: str = "probability"
) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += max(row["n_tokens"] or 0, 0) * row[weight_column]
    return dict(totals)


def test_matches_target_marginals_with_correlated_columns(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "fr"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randint(1, 100)))
    targets = {
        "source": {"web": 2, "books": 2, None: 1},
        "lang": {"en": 0.5, "fr": 0.5, "xx": 9},
        "topic": TemperedTarget(0),
    }
    mixture_df = sample_mixture(
        create_config_df(spark, rows, DOCUMENT_SCHEMA), targets, 0.2
    )
    actual = collect_dicts(mixture_df)
    budget = 0.2 * sum(row[-1] for row in rows)

    expected_shares = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "fr": 0.5},
    }
    for column, shares in (
        expected_shares | {"topic": dict.fromkeys(range(3), 1 / 3)}
    ).items():
        target_tokens = {value: share * budget for value, share in shares.items()}
        assert expected_tokens(actual, column) == pytest.approx(
            target_tokens, rel=0.005
        )
        assert expected_tokens(actual, column, "sampled") == pytest.approx(
            target_tokens, rel=0.15
        )
    assert "Python" not in get_executed_plan(mixture_df)


def test_fully_samples_undersized_category_and_handles_edge_case_rows(spark):
    rows = [
        *[(1, "big", None, None, 450)] * 2,
        (2, "small", None, None, 100),
        (3, "unwanted", None, None, 1000),
        (None, "big", None, None, None),
        (5, "hollow", None, None, -4),
    ]
    docs_df = with_conflicting_columns(
        create_config_df(spark, rows, DOCUMENT_SCHEMA),
        ["probability", "margin_0_factor", "tokens", "key_0"],
    )
    mixture_df = sample_mixture(
        docs_df, {"source": {"big": 1, "small": 1, "hollow": 1}}, 0.275
    )
    assert mixture_df.columns == [*docs_df.columns, "sampled"]
    actual = collect_dicts(mixture_df)
    assert len(actual) == len(rows) and {row["margin_0_factor"] for row in actual} == {
        "mine"
    }
    assert {row["doc_id"]: row["probability"] for row in actual} == pytest.approx(
        {1: 0.5, 2: 1, 3: 0, None: 0.5, 5: 0}
    )
    assert len({row["sampled"] for row in actual if row["doc_id"] == 1}) == 1


def test_conflicting_targets_log_warning(spark, caplog):
    docs_df = create_config_df(
        spark, [(1, "a", "en", 0, 100), (2, "b", "fr", 0, 100)], DOCUMENT_SCHEMA
    )
    actual = collect_dicts(
        sample_mixture(
            docs_df, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "fr": 3}}, 0.5
        )
    )
    assert all(0 < row["probability"] <= 1 for row in actual)
    assert "could not all be met" in caplog.text


def test_token_counts_and_topics_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "one\tlonger words",
        "words longer",
    ]
    actual = collect_dicts(
        with_tokens_and_topic(
            with_conflicting_columns(
                documents(spark, enumerate(texts)), ["topic", "fields"]
            )
        )
    )
    assert [row["n_tokens"] for row in actual] == [0, 0, 0, 1, 5, 2, 50_000, 3, 2]
    assert (
        actual[0]["topic"] is None
        and actual[-1]["topic"] == actual[-2]["topic"] is not None
    )


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(
        create_config_df(spark, [], DOCUMENT_SCHEMA),
        {"source": TemperedTarget(0.5)},
        0.5,
    ).isEmpty()


def test_source_mixing_query_matches_tempered_targets(spark, sample_folder):
    actual = [
        row | {"all": 1}
        for row in collect_dicts(queries.source_mixing(spark, sample_folder))
    ]
    budget = queries.MIX_BUDGET_SHARE * sum(row["n_tokens"] for row in actual)
    for column, target in queries.MIX_TARGETS.items():
        weights = {
            value: tokens**target.exponent
            for value, tokens in expected_tokens(actual, column, "all").items()
        }
        target_tokens = {
            value: budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert expected_tokens(actual, column) == pytest.approx(
            target_tokens, abs=0.002 * budget
        )
