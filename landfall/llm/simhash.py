"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into ``d + 2`` blocks, two fingerprints within Hamming distance ``d`` match in at least two blocks. Each
pair of blocks is therefore used as a join key, and the join verifies the distance. Fingerprints are deduplicated
first. Oversized buckets are split recursively on their remaining bits, with no loss of recall.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from landfall.llm.batches import map_text_batches
from landfall.llm.columns import document_key, text_or_empty, unique_column_name
from landfall.llm.components import connected_components
from landfall.scratch import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
    materialize,
)
from landfall.session import create_config_df

HASH_SEED = 42
MAX_DISTANCE = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if over half of the word shingles' XXH64 hashes have it set."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    The full text is ASCII-lowercased and split on ASCII whitespace. Text shorter than ``shingle_words`` words forms a
    single shingle. Null or blank text has fingerprint 0, which is matched like any other. Duplicate rows are preserved,
    and sharing an ID does not link rows. A group with only null IDs has a null ``component_id``. Other columns are
    ignored. Empty input produces empty output.
    """
    members = _with_representatives(docs, shingle_words, max_distance)
    return members.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicate_groups`` group, choosing the smallest ID (nulls last)."""
    key_col = unique_column_name(docs, "document")
    members = _with_representatives(docs, shingle_words, max_distance)
    key_counts = members.groupBy(
        col("document").alias(key_col), expr("document = leader").alias("leads")
    ).count()
    duplicate_keys, metrics = broadcast_if_small_with_metrics(
        key_counts.filter("NOT leads OR count > 1"), n_repeated=count_if("leads")
    )

    keyed_docs = docs.withColumn(key_col, document_key())
    unique_docs = keyed_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)
    if not metrics["n_repeated"]:
        return unique_docs
    packed_rows = docs.select(document_key().alias(key_col), struct("*").alias("row"))
    tied_rows = packed_rows.join(duplicate_keys.filter("leads"), key_col, "left_semi")
    deduplicated = tied_rows.groupBy(key_col).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``document``), its ``fingerprint`` and its group representative's key (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint_expr = map_text_batches(
        compute_fingerprints, text_or_empty().cast("binary"), "long"
    )
    fingerprints = materialize(
        docs.select(
            document_key().alias("document"), fingerprint_expr.alias("fingerprint")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = fingerprints.join(broadcast_if_small(components), "fingerprint", "left")
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    min_key = F.min(struct(isnull("document.doc_id"), "document"))["document"]
    representatives = (
        members.groupBy("root")
        .agg(min_key.alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    assignments = members.join(broadcast_if_small(representatives), "root", "left")
    return assignments.select(
        "document", "fingerprint", coalesce("leader", "document").alias("leader")
    )


def find_near_duplicate_pairs(
    df: DataFrame, max_distance: int, max_bucket_size: int = 128
) -> DataFrame:
    """Return all (``high``, ``low``) pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A pair is emitted once per shared bucket. ``max_bucket_size`` limits the comparisons per fingerprint and bucket,
    and does not affect which pairs are found.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE}")
    bucket_cols = ["mask", "bits"]
    can_split = 64 - bit_count("mask") >= max_distance + 2
    entries, masks, pair_dfs = (
        df.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        mask_extensions = [
            (mask, extended)
            for mask in masks
            for extended in _extend_mask(mask, max_distance)
        ]
        entries = (
            materialize(entries.distinct())
            .join(
                create_config_df(
                    df.sparkSession, mask_extensions, "mask long, wider long"
                ),
                "mask",
            )
            .selectExpr("fingerprint", "wider AS mask", "fingerprint & wider AS bits")
        )
        bucket_sizes = entries.groupBy(bucket_cols).count()
        oversized_buckets, metrics = broadcast_if_small_with_metrics(
            bucket_sizes.filter((col("count") > max_bucket_size) & can_split),
            masks=collect_set("mask"),
        )
        joinable_entries = entries.join(oversized_buckets, bucket_cols, "left_anti")
        sides = (
            joinable_entries.withColumnRenamed("fingerprint", side)
            for side in ("high", "low")
        )
        pair_dfs.append(
            DataFrame.join(*sides, bucket_cols)
            .filter(_is_near_duplicate_pair(max_distance))
            .select("high", "low")
        )
        entries, masks = (
            entries.join(oversized_buckets, bucket_cols, "left_semi").drop("bits"),
            metrics["masks"],
        )
    return reduce(DataFrame.union, pair_dfs)


def _is_near_duplicate_pair(max_distance: int) -> Column:
    return expr(f"high > low AND bit_count(high ^ low) <= {max_distance}")


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unset bits of ``mask`` into blocks and return one extended signed 64-bit mask per pair of blocks."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = max_distance + 2
    blocks = [
        sum(-(1 << 63) if bit == 63 else 1 << bit for bit in unset_bits[i::n_blocks])
        for i in range(n_blocks)
    ]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]
