"""Tests for the corpus pipeline, using a synthetic test case for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from landfall.scratch import materialize
from landfall.session import create_config_df
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)

METADATA_SCHEMA = "lang string, source string, n_chars long"
QUESTION = generate_text(500, 12)


def write_dataset(spark, data_dir, rows: list[tuple]) -> str:
    conflicting_columns = ["score", "document", "row", "pii", "topic", "probability"]
    with_conflicting_columns(
        documents(spark, rows, METADATA_SCHEMA), conflicting_columns
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_config_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_or_redacts_only_expected_rows(spark, tmp_path):
    languages = ["north", "south"]
    long_text = generate_text(100, 20_000)
    clean_rows = [
        (
            n,
            generate_text(n, 60, languages[n % 2]),
            languages[n % 2],
            f"source {n % 3}",
            0,
        )
        for n in range(80)
    ]
    cases = {
        100: None,
        101: "",
        102: "12 34",
        110: long_text,
        111: long_text + " ka",
        112: clean_rows[0][1],
        120: f"{generate_text(501, 30)} {QUESTION.upper().replace('Ä', 'ä').replace('Ö', 'ö')}",
        130: f"{generate_text(502, 60)} kk.7@mail.example",
        None: generate_text(503, 60),
    }
    injected_rows = [(doc_id, text, None, None, None) for doc_id, text in cases.items()]
    data_dir = write_dataset(
        spark, tmp_path, [*clean_rows, clean_rows[1], *injected_rows]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs_df.columns
    dropped = {}
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_ids = [row["doc_id"] for row in collect_dicts(docs_df)]
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[name] = {row["doc_id"]: row for row in collect_dicts(docs_df)}
        dropped[name] = (
            set(input_ids) - results[name].keys(),
            len(input_ids) - docs_df.count(),
        )
        assert docs_df.columns == (
            columns + ["n_tokens"] if name == "mixing" else columns
        )

    assert dropped["language_id"] == ({100, 101, 102}, 3)
    assert dropped["near_dedup"] == ({111, 112}, 3)
    assert dropped["decontamination"] == ({120}, 1)
    assert dropped["pii"] == (set(), 0)
    redacted = results["pii"].pop(130)
    assert (redacted["text"], redacted["n_chars"]) == (
        f"{generate_text(502, 60)} [EMAIL]",
        len(generate_text(502, 60)) + 8,
    )
    assert all(
        row["text"] == results["decontamination"][doc_id]["text"]
        for doc_id, row in results["pii"].items()
    )
    assert dropped["mixing"][1] > 0 and all(
        0 < row["probability"] <= 1 for row in results["mixing"].values()
    )


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        (corpus_pipeline.language_id, [None, 3, 4, 7, 7]),
        (corpus_pipeline.near_dedup, [None, 0, 3, 4, 5, 7]),
        (corpus_pipeline.decontamination, [None, 0, 1, 2, 3, 4, 5, 7, 7]),
        (corpus_pipeline.pii, [None, 0, 1, 2, 3, 4, 5, 7, 7]),
    ],
)
def test_each_filter_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, kept_ids
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *enumerate(EDGE_CASE_TEXTS),
            (None, generate_text(1, 20_000)),
        ]
    ]
    data_dir = write_dataset(
        spark, tmp_path, [*rows, *[(7, generate_text(2, 30), "north", "web", 0)] * 2]
    )
    assert (
        values(
            stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir),
            "doc_id",
        )
        == kept_ids
    )


def test_mixing_returns_no_rows_for_texts_without_tokens(spark):
    docs_df = documents(
        spark,
        [(None, text, None, None, None) for text in EDGE_CASE_TEXTS[:3]],
        METADATA_SCHEMA,
    )
    assert corpus_pipeline.mixing(spark, docs_df, "").isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [])).isEmpty()


def test_sample_corpus_output_has_no_duplicates_or_emails(spark, sample_folder):
    texts = [
        row["text"] for row in collect_dicts(corpus_pipeline.run(spark, sample_folder))
    ]
    n_documents = spark.read.parquet(f"{sample_folder}/documents.parquet").count()
    assert len(set(texts)) == len(texts) == pytest.approx(0.36 * n_documents, rel=0.25)
    assert not any("@" in text for text in texts)
