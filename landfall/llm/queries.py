"""Predefined queries that run the corpus operators on a dataset directory and return per-row metrics and digests.

The directory contains ``documents``, ``embeddings``, ``benchmark`` and ``conversations``, each as ``<name>.parquet``.
Where a result, or its exactly specified columns, can be expressed in SQL, a ``..._SQL`` constant next to the function
provides the DuckDB equivalent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from landfall.llm.chat import (
    PART_FIELDS,
    ChatGrammar,
    ChatTemplate,
    format_conversations,
    map_sorted_groups,
    map_consecutive_groups,
)
from landfall.llm.decontamination import find_contamination
from landfall.llm.language_id import identify_languages, train_language_identifier
from landfall.llm.lm_scoring import UnigramModel, score_documents
from landfall.llm.mixing import TemperedTarget, sample_mixture, with_tokens_and_topic
from landfall.llm.pii import find_pii, train_pii_tagger
from landfall.llm.pii_patterns import PATTERN_KINDS
from landfall.llm.ppm import PpmModel
from landfall.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from landfall.llm.simhash import near_duplicate_groups
from landfall.llm.substring_dedup import remove_repeated_substrings
from landfall.llm.top_k import quantize, top_k
from landfall.scratch import materialize

# The default mixture flattens the source distribution the most and samples MIX_BUDGET_SHARE of the tokens.
MIX_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.7),
}
MIX_BUDGET_SHARE = 0.4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then compute per-conversation counts and hashes of the parsed turns and loss-span text.

    Single-row conversations are hashed in the partition that formatted them. Only multi-part conversations have
    their text shuffled again.
    """
    grammar = ChatGrammar(ChatTemplate())

    def compute_digest(parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_escaped"], 0
        )
        for part in parts:
            parsed = grammar.parse(part["text"])
            loss_text = "".join(
                grammar.unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in parsed).encode()
            )
            loss_hash.update(loss_text.encode())
            for name, count in zip(
                counts,
                (len(parsed), len(loss_text), len(part["text"]), part["n_escaped"]),
            ):
                counts[name] += count
        return counts | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def precompute_digests(parts: Iterable[dict]) -> Iterator[dict]:
        return (
            {"digest": compute_digest([part])} if part["is_whole"] else part
            for part in parts
        )

    def finalize_digest(parts: Iterator[dict]) -> Iterator[dict]:
        first = next(parts)
        yield first["digest"] or compute_digest(chain([first], parts))

    digest_schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    digest_schema += ", n_escaped long"
    formatted = format_conversations(turns, grammar.template)
    partial_results = map_consecutive_groups(
        formatted,
        ["conv_id", "section"],
        precompute_digests,
        f"{PART_FIELDS}, digest struct<{digest_schema}>",
    )
    return map_sorted_groups(
        partial_results,
        ["conv_id"],
        ["section", "part"],
        finalize_digest,
        digest_schema,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result per document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability in the default mixture and whether it was sampled."""
    annotated_docs = with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    return sample_mixture(
        materialize(annotated_docs.select("doc_id", *MIX_TARGETS, "n_tokens")),
        MIX_TARGETS,
        MIX_BUDGET_SHARE,
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(7, 2)
    unigrams = UnigramModel.train(docs.filter(~held_out))
    ppm = PpmModel.train(docs.filter(~held_out))
    return score_documents(docs, [unigrams, ppm]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th ``vec_id``, quantizing vectors to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(5, 0)
    model = train_language_identifier(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group at Hamming distance 2."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _span_digests(
    df: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return a span count for each of ``base_kinds``, a digest of those spans, and all spans serialized as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    counts = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(serialize(filter_by_kind(*base_kinds)), 256)
    return df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        serialize(spans_col).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and summarize the detected spans."""
    scanned_docs = scan_secrets(read_table(spark, data_dir, "documents"))
    return _span_digests(
        scanned_docs, "secrets", [rule.kind for rule in SECRET_PATTERNS]
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII and summarize the detected spans."""
    docs = read_table(spark, data_dir, "documents")
    return _span_digests(find_pii(docs, train_pii_tagger(docs)), "pii", PATTERN_KINDS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, matched exactly or with up to two inserted words."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10, slop=2).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near_hit",
    )


EXACT_BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM split WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT is_item, id, number, length, unnest(
        [{'start': i, 'phrase': array_to_string(words[i:i + length - 1], ' ')}
         FOR i IN generate_series(1, len(words) - length + 1)], recursive := true)
    FROM split JOIN lengths ON NOT is_item OR length = least(len(words), 10)
), hits AS (
    SELECT d.number, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.length)) AS position
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (number) WHERE NOT is_item GROUP BY number, id, len(words)
"""
