"""Five-stage pipeline that builds a training mix from raw documents. Each stage consumes the previous stage's output.

spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from landfall.llm.decontamination import drop_contaminated
from landfall.llm.language_id import filter_by_language, train_language_identifier
from landfall.llm.mixing import sample_mixture, with_tokens_and_topic
from landfall.llm.pii import redact_pii, train_pii_tagger
from landfall.llm.queries import MIX_BUDGET_SHARE, MIX_TARGETS, read_table
from landfall.llm.simhash import drop_near_duplicates
from landfall.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in a language labelled in ``docs``.

    Each row is classified on its full text only, so a null ``lang`` or a duplicate row does not cause a drop.
    """
    return filter_by_language(docs, train_language_identifier(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the row with the lowest id in each group.

    Null ids sort last. All texts that are null or contain no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is checked on its full text only, so null and empty texts are kept and duplicates get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return redact_pii(docs, train_pii_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture and set ``n_tokens``, ``topic`` and ``probability`` on each sampled document.

    A null source or language is its own category, null text has no tokens, and rows with the same id share a
    random draw.
    """
    return (
        sample_mixture(with_tokens_and_topic(docs), MIX_TARGETS, MIX_BUDGET_SHARE)
        .filter("sampled")
        .drop("sampled")
    )


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii", pii),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in the shared scratch folder.

    Every stage passes extra columns through, accepts nulls in any column, and returns empty output for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    dataset_folder, output_folder = sys.argv[1:]
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), dataset_folder
    ).write.parquet(output_folder)
