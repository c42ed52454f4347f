from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import explode

from landfall.llm import queries
from landfall.llm.decontamination import (
    find_contamination_in_index,
    drop_contaminated,
    find_contamination,
)
from landfall.llm.positional_index import positional_index, read_index, write_index
from landfall.session import create_config_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    run_duckdb_query,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def find_phrase_spans(
    phrase: list[str], words: list[str], slop: int
) -> set[tuple[int, int]]:
    """Return the (start, end) span of every in-order match of ``phrase`` with at most ``slop`` intervening words."""
    return {
        (start, (start, *rest)[-1] + 1)
        for start in range(len(words))
        for rest in combinations(
            range(start + 1, min(start + len(phrase) + slop, len(words))),
            len(phrase) - 1,
        )
        if [words[position] for position in (start, *rest)] == phrase
    }


def test_search_finds_all_exact_matches_and_all_documents_with_near_matches(spark):
    rng = random.Random(0)
    doc_words = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, 25)) for _ in range(60)
    ]
    phrases = [rng.choices("abcd", k=rng.randint(1, 5)) for _ in range(25)] + [
        ["a", "unseen"],
        ["a", "a", "a"],
    ]
    phrases_df = create_config_df(
        spark, list(enumerate(phrases)), "phrase_id long, words array<string>"
    )
    docs_df = documents(spark, enumerate(map(" ".join, doc_words)))
    with positional_index(
        docs_df, phrases_df.select(explode("words").alias("word"))
    ) as index:
        matches_df = index.search(phrases_df, slop=2).join(index.documents, "row")
        actual = set(
            map(
                tuple,
                matches_df.select(
                    "phrase_id", "document.doc_id", "start", "end", "gap"
                ).collect(),
            )
        )

    all_matches = {
        (phrase_id, doc_id, start, end, end - start - len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(doc_words)
        for start, end in find_phrase_spans(phrase, words, 2)
    }

    def get_min_gaps(matches: set[tuple]) -> dict:
        return {
            match[:2]: match[4]
            for match in sorted(matches, key=lambda match: -match[4])
        }

    assert {match for match in all_matches if match[4] == 0} <= actual <= all_matches
    assert get_min_gaps(actual) == get_min_gaps(all_matches) and set(
        get_min_gaps(actual).values()
    ) == {0, 1, 2}


def edge_case_corpus(spark):
    items = [
        (10, "One two three four five"),
        (9, "two three four"),
        (9, "two three four"),
        (None, "secret word"),
    ]
    items += [(3, None), (4, " ... "), (5, "Étude")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE, two-three! four five six one two"),
        (20, "ONE, two-three! four five six one two"),
        (20, "clean under the same id"),
        (21, "one two and three"),
        (22, "étude"),
        (None, generate_text(1, 30_000) + " Étude, a secret word"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), ["row", "word", "document", "n_hit"]
    )
    return docs_df, with_conflicting_columns(
        create_config_df(spark, items, ITEM_SCHEMA), ["words", "first"]
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    result_df = find_contamination(*edge_case_corpus(spark), window=3, slop=1).drop(
        "text_hash"
    )
    assert result_df.columns == [
        "doc_id",
        "n_words",
        "n_hit",
        "n_near_hit",
        "item_ids",
        "near_item_ids",
    ]
    clean_rows = [(0, 0), (1, 0), (2, 0), (3, 1), (4, 5), (5, 1), (20, 5), (22, 1)]
    expected = [(*row, 0, 0, [], []) for row in clean_rows] + [
        (20, 8, 5, 5, [9, 10], [9, 10])
    ] * 2
    expected += [(21, 4, 0, 4, [], [10]), (None, 30_004, 3, 3, [5], [5])]
    assert Counter(repr(tuple(row)) for row in result_df.collect()) == Counter(
        map(repr, expected)
    )


def test_persisted_full_index_matches_direct_search(spark, tmp_path):
    docs_df, benchmark_df = edge_case_corpus(spark)
    write_index(docs_df, str(tmp_path / "index"))
    result_df = find_contamination_in_index(
        read_index(spark, str(tmp_path / "index")), benchmark_df, window=3, slop=1
    )
    expected_df = find_contamination(docs_df, benchmark_df, window=3, slop=1)
    assert Counter(map(repr, result_df.collect())) == Counter(
        map(repr, expected_df.collect())
    )
    assert write_index(docs_df.limit(0), str(tmp_path / "empty")).documents.isEmpty()


def test_only_contaminated_rows_are_dropped(spark):
    docs_df, benchmark_df = edge_case_corpus(spark)
    rows = collect_dicts(docs_df)
    assert (
        sorted(
            collect_dicts(drop_contaminated(docs_df, benchmark_df, window=3)),
            key=rows.index,
        )
        == rows[:6] + rows[8:11]
    )


def test_handles_empty_inputs(spark):
    docs_df, benchmark_df = edge_case_corpus(spark)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert [
        row.n_hit
        for row in find_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [0] * 12


def test_benchmark_overlap_query_matches_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(
        sample_folder, queries.EXACT_BENCHMARK_OVERLAP_SQL, "documents", "benchmark"
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_overlap(spark, sample_folder).select(expected.column_names),
        expected,
    )
