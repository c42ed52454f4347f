"""Detect benchmark contamination in a training corpus using a positional inverted index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from landfall.llm.columns import document_key, unique_column_name
from landfall.llm.positional_index import (
    PositionalIndex,
    indexed_words,
    positional_index,
)
from landfall.scratch import broadcast_if_small, materialize


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report the n-gram overlap between each row of ``docs`` and ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item (see ``indexed_words``), or the whole item if shorter. Returns
    ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (the number of words covered by exact matches) and ``item_ids``
    (the matched items, sorted). ``n_near_hit`` and ``near_item_ids`` also include matches with up to ``slop`` inserted
    words.

    A null text has no words, an item without words has no n-grams, and texts are never truncated. Each row is evaluated
    independently, even if its ID is null or duplicated. Duplicate items count once, and items with a null ID contribute
    to hit counts but are not listed. Other columns are ignored. An empty corpus produces no rows, and an empty
    benchmark produces no hits.
    """
    with positional_index(
        docs, benchmark.select(explode(indexed_words()).alias("word"))
    ) as index:
        return find_contamination_in_index(index, benchmark, window, slop)


def find_contamination_in_index(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Like ``find_contamination``, but uses an existing ``index`` so a new benchmark needs no rescan of the texts."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", indexed_words().alias("words")).filter(
        size("words") > 0
    )
    starts = explode(sequence(lit(1), greatest(size("words") - window + 1, lit(1))))
    ngrams = items.withColumn("first", starts).select(
        "item_id", F.slice("words", "first", window).alias("words")
    )
    phrases = materialize(
        ngrams.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items = broadcast_if_small(
        ngrams.join(phrases, "words").select("phrase_id", "item_id")
    )

    matches = materialize(index.search(phrases, slop))
    documents = materialize(index.documents)
    matched_positions = matches.withColumn(
        "position", explode(sequence("start", col("end") - 1))
    )
    matched_words = matched_positions.groupBy("row", "position").agg(
        (F.min("gap") == 0).alias("is_exact")
    )
    hits = matched_words.groupBy("row").agg(
        count_if("is_exact").alias("n_hit"), count("*").alias("n_near_hit")
    )
    exact_item = when(col("gap") == 0, col("item_id"))
    matched_items = (
        matches.join(phrase_items, "phrase_id")
        .groupBy("row")
        .agg(
            collect_set(exact_item).alias("item_ids"),
            collect_set("item_id").alias("near_item_ids"),
        )
    )
    count_cols = (coalesce(name, lit(0)).alias(name) for name in hits.columns[1:])
    item_id_cols = (
        sort_array(coalesce(name, array())).alias(name)
        for name in matched_items.columns[1:]
    )
    joined_df = documents.join(hits, "row", "left").join(matched_items, "row", "left")
    return joined_df.select("document.*", "n_words", *count_cols, *item_id_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that ``find_contamination`` matches with up to ``slop`` inserted words. Other rows are unchanged."""
    join_key = unique_column_name(docs, "document")
    report = find_contamination(docs, benchmark, window, slop)
    contaminated_df = report.filter("n_near_hit > 0").select(
        struct("doc_id", "text_hash").alias(join_key)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(broadcast_if_small(contaminated_df), join_key, "left_anti")
        .drop(join_key)
    )
