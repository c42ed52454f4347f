"""Join helpers optimized for wide rows and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    timestamp_micros,
    xxhash64,
)

from landfall.functions.bits import bit_mask_of, word_index_of
from landfall.functions.names import sql_identifier_list, select_named
from landfall.functions.times import utc_date
from landfall.operators.offset_ranges import OffsetRanges
from landfall.scratch import broadcast_if_small, broadcast_if_small_with_metrics
from landfall.spec import LINEAGE_COLUMNS

_SINGLE_TOPIC_PARTITION_COLUMNS = ("kafka_partition",)


def broadcast_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` if the keys are small enough to broadcast; otherwise return ``df`` unchanged.

    This is only an optimization, so callers must not rely on unmatched rows being removed.
    """
    keys_df, metrics = broadcast_if_small_with_metrics(keys_df)
    return df.join(keys_df, keys_df.columns, "left_semi") if metrics["is_small"] else df


def prefilter_by_key_hash(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``broadcast_prefilter`` on a hash of ``keys``.

    The result is a superset of the rows that have a null-safe key match in ``other_df``.
    """
    key_hash = f"xxhash64({sql_identifier_list(keys)}) AS __key_hash"
    return broadcast_prefilter(
        df.selectExpr("*", key_hash), other_df.selectExpr(key_hash).distinct()
    ).drop("__key_hash")


@dataclass(frozen=True)
class MessageBounds:
    """The topic, offset ranges and timestamp bounds (in epoch microseconds) of a run's messages."""

    topic: str
    ranges: OffsetRanges
    first_us: int | None
    last_us: int | None


def filter_to_message_bounds(
    landed_df: DataFrame,
    messages: DataFrame,
    is_dated_by_timestamp: bool = True,
    known: MessageBounds | None = None,
) -> DataFrame:
    """Filter ``landed_df`` to the timestamp and offset bounds of ``messages``.

    This makes the cost of a duplicate check scale with the run rather than the table. If ``known`` provides the
    bounds, ``messages`` is not read and only the topic and lineage columns are returned.
    """
    if known is not None:
        candidates = _filter_by_timestamp_range(
            landed_df, known.first_us, known.last_us, is_dated_by_timestamp
        )
        return known.ranges.select(
            candidates.select(lit(known.topic).alias("topic"), *LINEAGE_COLUMNS)
        )
    bounds = messages.groupBy("kafka_partition").agg(
        expr("min(kafka_offset) AS __low"),
        expr("max(kafka_offset) AS __high"),
        expr("unix_micros(min(kafka_timestamp)) AS __first"),
        expr("unix_micros(max(kafka_timestamp)) AS __last"),
    )
    bounds, metrics = broadcast_if_small_with_metrics(
        bounds, first=F.min("__first"), last=F.max("__last")
    )
    candidates = _filter_by_timestamp_range(
        landed_df, metrics["first"], metrics["last"], is_dated_by_timestamp
    )
    in_bounds_df = candidates.join(bounds, "kafka_partition").filter(
        "kafka_offset >= __low AND kafka_offset <= __high"
    )
    return select_named(in_bounds_df, landed_df.columns)


def _filter_by_timestamp_range(
    df: DataFrame,
    first_us: int | None,
    last_us: int | None,
    is_dated_by_timestamp: bool,
) -> DataFrame:
    first_ts, last_ts = (
        timestamp_micros(lit(us).cast("long")) for us in (first_us, last_us)
    )
    filtered_df = df.filter(col("kafka_timestamp").between(first_ts, last_ts))
    if is_dated_by_timestamp:
        filtered_df = filtered_df.filter(
            col("event_date").between(utc_date(first_ts), utc_date(last_ts))
        )
    return filtered_df


def flag_matching_offsets(
    df: DataFrame,
    other_df: DataFrame,
    flag_col: str,
    within: Sequence[str] = _SINGLE_TOPIC_PARTITION_COLUMNS,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match ``other_df`` on offset and the ``within`` columns.

    Offsets are dense, so ``other_df`` is encoded as a bitmap. The bitmap is small enough to broadcast even for tens
    of millions of offsets, which avoids shuffling the wide rows of ``df``.
    """
    offset = col("kafka_offset")
    word_index = word_index_of(offset)
    bit_mask = bit_mask_of(offset)
    bitmap_df = other_df.groupBy(*within, word_index.alias("__word")).agg(
        bit_or(bit_mask).alias("__bits")
    )
    is_present = coalesce("__bits", lit(0)).bitwiseAND(bit_mask) != 0
    joined_df = df.withColumn("__word", word_index).join(
        broadcast_if_small(bitmap_df), [*within, "__word"], "left"
    )
    return select_named(
        joined_df.withColumn(flag_col, is_present), [*df.columns, flag_col]
    )


def semi_join_on_offsets(
    df: DataFrame,
    other_df: DataFrame,
    within: Sequence[str] = _SINGLE_TOPIC_PARTITION_COLUMNS,
) -> DataFrame:
    """Return the rows whose partition and offset appear in ``other_df``."""
    return (
        flag_matching_offsets(df, other_df, "__present", within)
        .filter("__present")
        .drop("__present")
    )


def anti_join_on_offsets(
    df: DataFrame,
    other_df: DataFrame,
    within: Sequence[str] = _SINGLE_TOPIC_PARTITION_COLUMNS,
) -> DataFrame:
    """Return the rows whose partition and offset do not appear in ``other_df``."""
    return (
        flag_matching_offsets(df, other_df, "__present", within)
        .filter("NOT __present")
        .drop("__present")
    )


def anti_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no null-safe key match in ``other_df``. Tolerates skew in ``other_df``, but not ``df``."""
    join_key = f"struct({sql_identifier_list(dict.fromkeys(keys))}) AS __key"
    return (
        df.selectExpr("*", join_key)
        .join(other_df.selectExpr(join_key).distinct(), "__key", "left_anti")
        .drop("__key")
    )


def with_earliest_lineage(
    df: DataFrame, other_df: DataFrame, key_col: str, n_salts: int = 1024
) -> DataFrame:
    """Add ``earliest``, the minimum lineage in ``other_df`` for each row's key, or null if there is no match.

    ``key_col`` is a struct column, so its null fields compare equal. Rows are salted by offset to spread a hot key
    over up to ``n_salts`` tasks, and each key's result is replicated only to the salts that key uses. ``df`` is read
    twice, so it should be materialized.
    """
    key_hash = xxhash64(key_col).alias("__key_hash")
    salted_df = df.select(
        "*", key_hash, pmod(xxhash64("kafka_offset"), lit(n_salts)).alias("__salt")
    )
    salted_keys = salted_df.select("__key_hash", key_col, "__salt").distinct()
    candidates = broadcast_prefilter(
        other_df.select(key_hash, key_col, *LINEAGE_COLUMNS),
        df.select(key_hash).distinct(),
    )
    earliest_by_key = candidates.groupBy("__key_hash", key_col).agg(
        F.min(struct(*LINEAGE_COLUMNS)).alias("earliest")
    )
    salted_lookup = salted_keys.join(earliest_by_key, ["__key_hash", key_col])
    return select_named(
        salted_df.join(salted_lookup, salted_keys.columns, "left"),
        [*df.columns, "earliest"],
    )
