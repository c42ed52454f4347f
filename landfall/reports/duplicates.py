"""Reports on how configured and candidate deduplication keys affect a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from landfall.functions.names import column, quoted
from landfall.functions.times import WINDOW_MS
from landfall.operators.decode import decode_keyed_rows
from landfall.operators.log_time import with_window_start
from landfall.operators.lookups import broadcast_prefilter
from landfall.scratch import materialize
from landfall.session import create_config_df
from landfall.spec import JobSpec


def duplicate_key_report(
    messages: DataFrame, spec: JobSpec, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count the distinct windows, partitions and value variants for each dedup key with multiple messages.

    Each window's run writes a key once, so ``n_windows`` is the number of copies written to the table. Most keys
    are unique, so a count by key hash filters them out before the three distinct counts.
    """
    key_cols = [column(name) for name in spec.dedup_keys]
    value_cols = [
        column(name) for name in spec.field_names if name not in spec.dedup_keys
    ] or key_cols
    keyed_rows = materialize(
        decode_keyed_rows(
            with_window_start(messages, window_ms), spec, keep=["window_start"]
        ).select(
            struct(*key_cols).alias("key"),
            xxhash64(*key_cols).alias("key_hash"),
            struct(*value_cols).alias("variant"),
            "window_start",
            "kafka_partition",
            "kafka_timestamp",
        )
    )
    duplicate_hashes = (
        keyed_rows.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    return (
        broadcast_prefilter(keyed_rows, duplicate_hashes)
        .groupBy("key")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("window_start").alias("n_windows"),
            count_distinct("kafka_partition").alias("n_partitions"),
            count_distinct("variant").alias("n_variants"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .filter("n_messages > 1")
        .select(
            "key.*",
            "n_messages",
            "n_windows",
            "n_partitions",
            "n_variants",
            "first_seen",
            "last_seen",
        )
    )


def compare_dedup_keys(
    messages: DataFrame, spec: JobSpec, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """For each candidate list of dedup keys, count the rows it would drop and the groups that would lose values.

    All candidates are grouped in one shuffle. A group is lossy if its rows' declared fields have more than one
    64-bit fingerprint. Fingerprints are only compared within a group, so collision risk doesn't grow with topic size.
    """
    candidate_names = [",".join(keys) for keys in candidates]
    all_keys = list(dict.fromkeys(key for keys in candidates for key in keys))
    fields = [column(name) for name in spec.field_names]
    fingerprint = xxhash64(*fields, *(field.isNull() for field in fields))
    keyed_rows = decode_keyed_rows(messages, spec).select(
        *map(quoted, all_keys), fingerprint.alias("__fingerprint")
    )
    # Build one grouping set per candidate, with its unused key columns set to null.
    grouping_sets = []
    for index, keys in enumerate(candidates):
        masked_cols = (
            when(lit(key in keys), column(key)).alias(key) for key in all_keys
        )
        grouping_sets.append(struct(lit(index).alias("__candidate"), *masked_cols))
    totals = (
        keyed_rows.select("__fingerprint", inline(array(*grouping_sets)))
        .groupBy("__candidate", *map(quoted, all_keys))
        .agg(
            count("*").alias("__n"),
            (F.min("__fingerprint") != F.max("__fingerprint")).alias("__lossy"),
        )
        .groupBy("__candidate")
        .agg(
            count("*").alias("n_kept"),
            F.sum(col("__n") - 1).alias("n_dropped"),
            F.max("__n").alias("largest_group"),
            count_if("__lossy").alias("n_lossy_groups"),
        )
    )
    labels = create_config_df(
        messages.sparkSession,
        list(enumerate(candidate_names)),
        "__candidate int, dedup_keys string",
    )
    return labels.join(totals, "__candidate", "left").drop("__candidate").fillna(0)
