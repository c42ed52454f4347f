"""A positional inverted index with phrase and proximity search, built entirely on the DataFrame API.

The index is partitioned by document and sorted by term within each file. This avoids shuffling tokens during the
build and spreads the posting list of a frequent word across all files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from landfall.llm.columns import all_matches, ascii_lower, document_key, text_or_empty
from landfall.scratch import broadcast_if_small, materialize, temporarily_stored
from landfall.session import create_config_df
from landfall.storage import literal_path

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# An empty sentinel token ends each document. Its posting stores the document key, and its position is the word count.
_END_WORD, _END_TERM = "", -1


def indexed_words() -> Column:
    """Tokenize ``text`` into runs of ASCII letters, digits and non-ASCII characters, lowercasing ASCII only."""
    return all_matches(ascii_lower(text_or_empty()), WORD_PATTERN)


@dataclass(frozen=True)
class PositionalIndex:
    """An index of (``term``, ``row``, ``position``) postings. A term is either a word or its ``vocabulary`` ID."""

    vocabulary: DataFrame | None
    postings: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The ``row``, ``document`` (see ``document_key``) and ``n_words`` of each indexed row."""
        sentinels = self.postings.filter(
            col("term") == (_END_WORD if self.vocabulary is None else _END_TERM)
        )
        return sentinels.select(
            "row", "document", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find in-order occurrences of the ``words`` of each ``phrase_id``, allowing up to ``slop`` intervening words.

        Returns ``phrase_id``, ``row``, ``start``, ``end`` (exclusive) and ``gap`` (the number of intervening words)
        for the shortest match around each occurrence of the phrase's rarest word. All exact matches are included.

        The posting lists of the two rarest words are aligned by subtracting their phrase offsets, then intersected.
        The remaining lists are probed only at the resulting candidate positions.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        query_terms = self._slots(phrases)

        def align_postings(rarity: Column | int) -> DataFrame:
            term_postings = self.postings.join(
                query_terms.filter(col("rarity") == rarity), "term"
            )
            return term_postings.select(
                "phrase_id", "row", (col("position") - col("offset")).alias("origin")
            )

        nearby_origin = explode(sequence(col("origin") - slop, col("origin") + slop))
        second_rarest = align_postings(least("length", lit(2))).withColumnRenamed(
            "origin", "near"
        )
        candidates = (
            align_postings(1)
            .withColumn("near", nearby_origin)
            .join(second_rarest, ["phrase_id", "row", "near"], "left_semi")
        )
        return self._verify(
            materialize(candidates.drop("near").distinct()), query_terms, slop
        )

    def _slots(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase word's ``term``, ``offset``, ``rarity`` (1 is rarest) and ``step`` from the rarest."""
        words = phrases.selectExpr(
            "phrase_id", "size(words) AS length", "posexplode(words) AS (offset, word)"
        )
        vocabulary = self.vocabulary
        postings = self.postings
        if vocabulary is None:
            vocabulary = broadcast_if_small(
                words.selectExpr("word", "word AS term").distinct()
            )
            postings = postings.join(vocabulary, "term", "left_semi")
        term_counts = broadcast_if_small(
            postings.groupBy("term").count().join(vocabulary, "term")
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            col("count").asc_nulls_first(), "offset"
        )
        rarity = row_number().over(rarity_window).alias("rarity")
        step = (col("offset") - first("offset").over(rarity_window)).alias("step")
        return broadcast_if_small(
            words.join(term_counts, "word", "left").select(
                "phrase_id", "length", "offset", "term", rarity, step
            )
        )

    def _verify(
        self, candidates: DataFrame, query_terms: DataFrame, slop: int
    ) -> DataFrame:
        """Verify candidate matches, allowing each word to shift up to ``slop`` positions away from the rarest word."""
        signed_gap = when(col("step") < 0, -col("gap")).otherwise(col("gap"))
        probes = (
            candidates.join(query_terms, "phrase_id")
            .withColumn("gap", explode(sequence(lit(0), lit(slop))))
            .withColumn("position", col("origin") + col("offset") + signed_gap)
        )
        candidate_postings = self.postings.join(
            broadcast_if_small(candidates.select("row").distinct()), "row", "left_semi"
        )
        hits = probes.join(candidate_postings, ["row", "position", "term"], "left_semi")
        extensions = hits.groupBy("phrase_id", "row", "origin", "length").agg(
            _extend_match(col("step") < 0).alias("left"),
            _extend_match(col("step") > 0).alias("right"),
        )
        matches = extensions.filter("left.words + 1 + right.words = length").selectExpr(
            "phrase_id",
            "row",
            "origin - left.gap AS start",
            "origin + length + right.gap AS end",
            "left.gap + right.gap AS gap",
        )
        return matches.filter(col("gap") <= slop)


def _extend_match(is_on_side: Column) -> Column:
    """Greedily extend a match on one side of the rarest word. Return the count of ``words`` and the final ``gap``."""
    side_hit = when(is_on_side, struct(F.abs("step").alias("words"), "gap"))

    def extend(acc: Column, hit: Column) -> Column:
        is_next = (hit["words"] == acc["words"] + 1) & (hit["gap"] >= acc["gap"])
        return when(is_next, hit).otherwise(acc)

    initial_state = struct(lit(0).alias("words"), lit(0).alias("gap"))
    return aggregate(sort_array(collect_list(side_hit)), initial_state, extend)


def write_index(docs: DataFrame, path: str) -> PositionalIndex:
    """Index all words in ``docs`` for ad hoc searches and write the postings to a new directory at ``path``.

    A full corpus vocabulary is too large to broadcast, so words are used directly as terms, which avoids a join.
    Each row is indexed independently, even if its ID or text is null. Other columns are ignored. Empty input
    produces an empty index.
    """
    _build_postings(
        _tokenize(docs).withColumnRenamed("word", "term"), _END_WORD
    ).write.parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Load the index that ``write_index`` wrote to ``path``."""
    return PositionalIndex(None, spark.read.parquet(literal_path(path)))


@contextmanager
def positional_index(docs: DataFrame, words: DataFrame) -> Iterator[PositionalIndex]:
    """Yield an index of ``docs`` limited to the ``word`` values in ``words``, valid only inside the ``with`` block."""
    distinct_words = words.select("word").distinct().filter(col("word") != _END_WORD)
    sentinel = create_config_df(
        docs.sparkSession, [(_END_WORD, _END_TERM)], "word string, term long"
    )
    vocabulary = broadcast_if_small(
        distinct_words.withColumn("term", monotonically_increasing_id()).union(sentinel)
    )
    with temporarily_stored(
        _build_postings(_tokenize(docs).join(vocabulary, "word"), _END_TERM)
    ) as postings:
        yield PositionalIndex(vocabulary, postings)


def _tokenize(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        monotonically_increasing_id().alias("row"),
        document_key().alias("document"),
        "text",
    )
    tokens = posexplode(concat(indexed_words(), array(lit(_END_WORD)))).alias(
        "position", "word"
    )
    return keyed_docs.select("row", "document", tokens)


def _build_postings(tokens: DataFrame, end_term: str | int) -> DataFrame:
    sentinel_doc_key = when(col("term") == end_term, col("document")).alias("document")
    return tokens.select(
        "term", "row", "position", sentinel_doc_key
    ).sortWithinPartitions("term")
