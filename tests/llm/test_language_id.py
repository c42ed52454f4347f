from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from landfall.llm import queries
from landfall.llm.fitting import sample_excerpts
from landfall.llm.gru import PAD, BiGru
from landfall.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_identifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_dicts,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 40, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [(1, None, "void"), (2, "123", "void"), (None, "unlabelled", None)]
    return train_language_identifier(documents(spark, rows, "lang string"), steps=60)


def test_backpropagation_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(n_labels=3, n_units=4, random=rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PAD, PAD]]).T
    labels = np.array([2, 0])

    def compute_loss() -> float:
        return -np.log(
            network.label_positions(windows)[:, labels, [0, 1]][windows != PAD]
        ).mean()

    for name, gradient in network.gradients(windows, labels).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = BiGru(n_labels=2, n_units=4, random=np.random.default_rng(0))

    def predict_middle(*window: int) -> float:
        return network.label_positions(np.array(window)[:, None])[1, 0, 0]

    assert predict_middle(1, 2, 3) == pytest.approx(predict_middle(1, 2, 3, PAD, PAD))
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30), "rare" if doc_id < 10 else "common")
        for doc_id in range(1000)
    ]
    docs_df = documents(spark, [*rows, (-1, "abc", "rarest")], "lang string")
    sample, repartitioned_sample = (
        sample_excerpts(df, col("lang"), per_label=50, max_labels=2, chars=20, seed=0)
        for df in (docs_df, docs_df.repartition(3))
    )
    counts = Counter(label for label, _ in sample)
    assert (
        sample == repartitioned_sample
        and counts.keys() == {"rare", "common"}
        and counts["rare"] == 10
        and 30 < counts["common"] < 75
    )
    assert {len(excerpt) for _, excerpt in sample} == {20}


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_text = (
        generate_text(7, 3000, "north") + " " + generate_text(8, 30_000, "south")
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(99, 5, "east")),
        (9, mixed_text),
        (9, mixed_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), ["score", "fields", "lang"]
    )
    result_df = identify_languages(docs_df, model)
    predictions = collect_dicts(result_df)
    assert result_df.columns == [
        *docs_df.columns,
        "lang_pred",
    ] and "Exchange" not in get_executed_plan(result_df)
    assert model.languages == ("east", "north", "south")
    assert [
        (row["lang_pred"], row["score"]) for row in (*predictions[:3], predictions[5])
    ] == [("und", 0)] * 4
    assert all(
        row["lang_pred"] in model.languages and 0 < row["score"] <= 1
        for row in predictions[3:5]
    )
    assert [row["lang_pred"] for row in predictions[6:]] == ["east", "south", "south"]
    assert predictions[7]["score"] == pytest.approx(0.9, abs=0.04)


def test_filter_drops_low_confidence_documents_and_unselected_languages(spark, model):
    mixed_text = " ".join(generate_text(5, 100, language) for language in SYLLABLES)
    rows = [
        (0, None),
        (1, "?!"),
        (2, mixed_text),
        (3, generate_text(50, 20, "north")),
        (4, generate_text(51, 20, "east")),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), ["prediction", "score"])
    filtered_df = filter_by_language(docs_df, model)
    assert (
        collect_dicts(filtered_df) == collect_dicts(docs_df)[3:]
        and get_executed_plan(filter_by_language(docs_df, model)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    assert (
        collect_dicts(filter_by_language(docs_df, model, languages=["east"]))
        == collect_dicts(docs_df)[4:]
    )


def test_handles_empty_inputs(spark, model):
    empty_df = documents(spark, [], "lang string")
    assert identify_languages(empty_df, model).isEmpty()
    row = identify_languages(
        documents(spark, [(1, "text")]), train_language_identifier(empty_df)
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_language_predictions_query_is_accurate_on_held_out_fold(spark, sample_folder):
    true_labels = dict(
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    held_out = [
        row
        for row in collect_dicts(queries.language_predictions(spark, sample_folder))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        sum(row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out)
        / len(held_out)
        > 0.97
    )
