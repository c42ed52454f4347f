"""Reports on message offsets within Kafka partitions. None of these reports read payloads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    when,
)

from landfall.functions.times import WINDOW_MS, bucket_ms
from landfall.messages import TOPIC_PARTITION_COLUMNS
from landfall.operators.log_time import (
    BLOCK_COLUMNS,
    SORT_BLOCK_BITS,
    block_window_spec,
    with_offset_block,
    with_log_time,
    with_window_start,
)
from landfall.operators.offset_ranges import OffsetRanges, get_last_landed_offsets
from landfall.scratch import broadcast_if_small


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages, with the timestamps before and after each gap.

    Messages are compared within offset blocks and then across block boundaries, so no task sorts a whole partition.
    """
    messages_with_block = with_offset_block(messages, SORT_BLOCK_BITS)
    message = struct("kafka_offset", "kafka_timestamp")
    within_block_pairs = messages_with_block.select(
        *TOPIC_PARTITION_COLUMNS,
        lag(message).over(block_window_spec()).alias("before"),
        message.alias("after"),
    )
    partition_window = Window.partitionBy(*TOPIC_PARTITION_COLUMNS).orderBy("block")
    cross_block_pairs = (
        messages_with_block.groupBy(*BLOCK_COLUMNS)
        .agg(
            _block_boundary(F.min, min_by).alias("after"),
            _block_boundary(F.max, max_by).alias("last"),
        )
        .select(
            *TOPIC_PARTITION_COLUMNS,
            lag("last").over(partition_window).alias("before"),
            "after",
        )
    )
    prev_offset = col("before.kafka_offset")
    next_offset = col("after.kafka_offset")
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter(next_offset - prev_offset > 1)
        .select(
            *TOPIC_PARTITION_COLUMNS,
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("n_missing"),
            col("before.kafka_timestamp").alias("before_timestamp"),
            col("after.kafka_timestamp").alias("after_timestamp"),
        )
    )


def _block_boundary(agg_fn, agg_by_fn) -> Column:
    """Return the offset and timestamp of a block's first or last message.

    Two scalar aggregates allow hash aggregation, whereas aggregating a struct would sort the messages again.
    """
    timestamp = agg_by_fn("kafka_timestamp", "kafka_offset")
    return struct(
        agg_fn("kafka_offset").alias("kafka_offset"), timestamp.alias("kafka_timestamp")
    )


def compute_run_offset_ranges(
    messages: DataFrame, ranges: OffsetRanges | None, *aggregates: Column
) -> DataFrame:
    """Compute a run's offset range [``from_offset``, ``until_offset``) and message count (``n_read``) per partition.

    A range extends to the first message of the next run, so a gap between two runs is attributed to the earlier one.
    Additional per-partition ``aggregates`` are computed in the same pass over ``messages``.
    """
    run_ranges = messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("kafka_offset").alias("from_offset"),
        (F.max("kafka_offset") + 1).alias("after_last"),
        count("*").alias("n_read"),
        *aggregates,
    )
    if ranges is None:
        return run_ranges.withColumn("until_offset", col("after_last"))
    bounded_ranges = run_ranges.join(
        ranges.ends(), list(TOPIC_PARTITION_COLUMNS), "left"
    )
    return bounded_ranges.withColumn(
        "until_offset", coalesce("until_offset", "after_last")
    )


@dataclass(frozen=True)
class OffsetCount:
    """A run's offset count for one topic, plus its message count and min/max values if a scan was required."""

    n_offsets: int = 0
    n_messages: int | None = None
    extremes: Mapping[str, tuple] = field(default_factory=dict)


def count_offsets(
    messages: DataFrame, ranges: OffsetRanges | None, **metrics: Column
) -> dict[str, OffsetCount]:
    """Return the total length of each topic's ranges, as defined by ``compute_run_offset_ranges``.

    Messages are scanned only if a range is open-ended. That scan also computes each topic's minimum and maximum
    of the ``metrics``, returned as ``extremes``.
    """
    if ranges is not None and (known_counts := ranges.n_offsets) is not None:
        return {
            topic: OffsetCount(n_offsets) for topic, n_offsets in known_counts.items()
        }
    partition_aggs = (
        array(F.min(metric), F.max(metric)).alias(name)
        for name, metric in metrics.items()
    )
    topic_aggs = (
        array(F.min(col(name)[0]), F.max(col(name)[1])).alias(name) for name in metrics
    )
    run_ranges = compute_run_offset_ranges(messages, ranges, *partition_aggs)
    totals = run_ranges.groupBy("topic").agg(
        expr("sum(until_offset - from_offset)"), F.sum("n_read"), *topic_aggs
    )
    return {
        topic: OffsetCount(
            n_offsets, n_messages, dict(zip(metrics, map(tuple, min_max_pairs)))
        )
        for topic, n_offsets, n_messages, *min_max_pairs in totals.collect()
    }


@dataclass(frozen=True)
class OffsetLosses:
    """Missing offsets within a run's offset ranges; ``n_lost`` is the total count."""

    n_lost: int
    messages: DataFrame
    ranges: OffsetRanges | None

    def by_partition(self) -> DataFrame:
        """Return each partition's offset range, read and lost counts, number of gaps, and first lost offset."""
        grouped_gaps = offset_gaps(self.messages).groupBy(*TOPIC_PARTITION_COLUMNS)
        gap_stats = grouped_gaps.agg(
            count("*").alias("n_inner"), F.min("first_missing").alias("first_inner")
        )
        return (
            compute_run_offset_ranges(self.messages, self.ranges)
            .join(gap_stats, list(TOPIC_PARTITION_COLUMNS), "left")
            .selectExpr(
                *TOPIC_PARTITION_COLUMNS,
                "from_offset",
                "until_offset",
                "n_read",
                "until_offset - from_offset - n_read AS n_lost",
                "coalesce(n_inner, 0) + IF(until_offset > after_last, 1, 0) AS n_gaps",
                "coalesce(first_inner, IF(until_offset > after_last, after_last, NULL)) AS first_lost",
            )
        )


def window_offset_ranges(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Compute the offset range [from_offset, until_offset) per window and partition. The ranges are contiguous.

    ``n_older`` counts the messages in a range whose timestamp is before the window start.
    """
    next_from_offset = lead("from_offset").over(
        Window.partitionBy(*TOPIC_PARTITION_COLUMNS).orderBy("window_start")
    )
    return (
        with_window_start(messages, window_ms)
        .groupBy(*TOPIC_PARTITION_COLUMNS, "window_start")
        .agg(
            F.min("kafka_offset").alias("from_offset"),
            (F.max("kafka_offset") + 1).alias("until_offset"),
            count("*").alias("n_messages"),
            count_if(col("kafka_timestamp") < col("window_start")).alias("n_older"),
        )
        .withColumn("until_offset", coalesce(next_from_offset, "until_offset"))
    )


def out_of_window_messages(
    messages: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Find messages read in a later window than their timestamp implies, with the offset that advanced the log time."""
    return (
        with_log_time(
            messages.select(*TOPIC_PARTITION_COLUMNS, "kafka_offset", "kafka_timestamp")
        )
        .select(
            *TOPIC_PARTITION_COLUMNS,
            "kafka_offset",
            "kafka_timestamp",
            "log_time",
            timestamp_millis(bucket_ms("kafka_timestamp", window_ms)).alias(
                "stamp_window"
            ),
            timestamp_millis(bucket_ms("log_time", window_ms)).alias("read_window"),
            "ahead_offset",
        )
        .filter("stamp_window != read_window")
    )


def compute_retention_loss(messages: DataFrame, table_df: DataFrame) -> DataFrame:
    """Count pending messages and offsets deleted by retention before ingestion, per partition of a single topic."""
    last_ingested_offsets = broadcast_if_small(get_last_landed_offsets(table_df))
    retained_ranges = (
        messages.join(last_ingested_offsets, "kafka_partition", "left")
        .groupBy("kafka_partition")
        .agg(
            F.min("kafka_offset").alias("first_retained"),
            F.max("kafka_offset").alias("last_retained"),
            count_if(expr("last_landed IS NULL OR kafka_offset > last_landed")).alias(
                "n_pending"
            ),
        )
    )
    gap_size = col("first_retained") - col("last_landed") - 1
    return last_ingested_offsets.join(
        retained_ranges, "kafka_partition", "full"
    ).select(
        "kafka_partition",
        "last_landed",
        "first_retained",
        "last_retained",
        when(gap_size < 0, 0).otherwise(gap_size).alias("n_lost"),
        coalesce("n_pending", lit(0)).alias("n_pending"),
    )
