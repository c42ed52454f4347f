"""Operators for log time: the maximum timestamp in a message's partition up to and including its offset.

A broker resolves a time range to one offset range per partition, so a run selects messages by log time rather than by
their own timestamps. A naive running maximum would process an entire Kafka partition in one task. These operators
first aggregate the log into a small lookup table to avoid shuffling the messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    get,
    shiftright,
    struct,
    timestamp_millis,
    xxhash64,
)

from landfall.functions.names import select_named
from landfall.functions.times import WINDOW_MS, bucket_ms, clamp_epoch_ms
from landfall.messages import TOPIC_PARTITION_COLUMNS
from landfall.operators.decode import with_computed_once
from landfall.operators.offset_ranges import OffsetRanges
from landfall.scratch import broadcast_if_small_with_metrics

# Partitions are split into blocks of 2 ** bits offsets: large blocks for lookups, smaller ones for sorting.
LOOKUP_BLOCK_BITS = 20
SORT_BLOCK_BITS = 14

BLOCK_COLUMNS = (*TOPIC_PARTITION_COLUMNS, "block")


def with_offset_block(messages: DataFrame, bits: int) -> DataFrame:
    """Add ``block``: the index of the range of ``2 ** bits`` offsets that contains the message."""
    return messages.withColumn("block", shiftright("kafka_offset", bits))


def block_window_spec() -> WindowSpec:
    """Return a window partitioned by block and ordered by offset. The leading hash speeds up the underlying sort."""
    return Window.partitionBy(xxhash64(*BLOCK_COLUMNS), *BLOCK_COLUMNS).orderBy(
        "kafka_offset"
    )


def _aggregate_preceding_blocks(aggregate: Column) -> Column:
    return aggregate.over(
        Window.partitionBy(*TOPIC_PARTITION_COLUMNS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def slice_window(
    messages: DataFrame, start_ms: int | None, end_ms: int | None
) -> DataFrame:
    """Return the messages whose log time is in [start_ms, end_ms). A bound of None means unbounded.

    Each partition is read from its first offset with a timestamp at or after the start up to, but excluding, its first
    offset with a timestamp at or after the end, regardless of the timestamps in between.
    """
    return resolve_window(messages, start_ms, end_ms).messages


@dataclass(frozen=True)
class LogWindow:
    """A time range resolved to offset ``ranges`` in ``log``. ``ranges`` is None if both ends are unbounded."""

    log: DataFrame
    ranges: OffsetRanges | None

    @property
    def messages(self) -> DataFrame:
        return self.log if self.ranges is None else self.ranges.select(self.log)

    def of_topic(self, topic: str) -> LogWindow:
        """Filter the window to one topic, with the same data skipping as if that topic had been resolved alone."""
        return LogWindow(
            self.log.filter(col("topic") == topic),
            self.ranges and self.ranges.of_topic(topic),
        )


def resolve_window(
    messages: DataFrame, start_ms: int | None, end_ms: int | None
) -> LogWindow:
    """Resolve a time range to offset ranges for all topics in one pass over timestamps and offsets (see ``slice_window``)."""
    if start_ms is None and end_ms is None:
        return LogWindow(messages, None)
    messages_since_start = messages
    if start_ms is not None:
        messages_since_start = messages.filter(min_timestamp_predicate(start_ms))
    until_offset_sql = (
        "bigint(NULL)"
        if end_ms is None
        else f"min(kafka_offset) FILTER (WHERE {min_timestamp_predicate(end_ms)})"
    )
    ranges = messages_since_start.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("kafka_offset").alias("from_offset"),
        expr(until_offset_sql).alias("until_offset"),
    )
    if end_ms is not None:
        # The offset ranges imply this filter, but it lets the scan skip later files that span multiple partitions.
        messages = messages.filter(f"NOT {min_timestamp_predicate(end_ms)}")
    return LogWindow(messages, OffsetRanges(ranges))


def min_timestamp_predicate(epoch_ms: int) -> str:
    return f"kafka_timestamp >= timestamp_millis({clamp_epoch_ms(epoch_ms)})"


class TimeBucketIndex:
    """An index of the offsets at which each partition's log time advances to a new time bucket.

    ``bucket`` must be numeric and non-decreasing in ``kafka_timestamp``, such as the start of the timestamp's window.
    The index has one entry per partition and bucket, plus one per million offsets, regardless of the message count.
    """

    def __init__(self, messages: DataFrame, bucket: Column):
        first_offsets = (
            with_offset_block(messages, LOOKUP_BLOCK_BITS)
            .groupBy(*BLOCK_COLUMNS, bucket.alias("slot"))
            .agg(F.min("kafka_offset").alias("start"))
        )
        blocks = (
            first_offsets.withColumn(
                "reached",
                F.max("slot").over(Window.partitionBy(*BLOCK_COLUMNS).orderBy("start")),
            )
            .filter("slot = reached")
            .groupBy(*BLOCK_COLUMNS)
            .agg(
                collect_list("start").alias("starts"),
                collect_list("slot").alias("slots"),
            )
            .withColumn(
                "carried", _aggregate_preceding_blocks(F.max(array_max("slots")))
            )
            .selectExpr(
                *BLOCK_COLUMNS,
                "sort_array(starts) AS starts",
                "transform(sort_array(slots), own -> greatest(own, carried)) AS slots",
            )
        )
        self._blocks, metrics = broadcast_if_small_with_metrics(
            blocks, longest=F.max(array_size("starts"))
        )
        self._longest = metrics["longest"] or 1

    def slots(self, output_col: str) -> DataFrame:
        """Return the distinct ``topic`` and bucket pairs that contain the log time of at least one message."""
        return self._blocks.select(
            "topic", explode("slots").alias(output_col)
        ).distinct()

    def attach(self, messages: DataFrame, output_col: str) -> DataFrame:
        """Add each message's log time bucket, found by binary search over the index entries of its block."""
        joined = (
            with_offset_block(messages, LOOKUP_BLOCK_BITS)
            .join(self._blocks, list(BLOCK_COLUMNS))
            .selectExpr("*", "0 AS entry")
        )
        for power in reversed(range((self._longest - 1).bit_length())):
            next_entry = f"entry + {2**power}"
            joined = joined.withColumn(
                "entry",
                expr(
                    f"IF(get(starts, {next_entry}) <= kafka_offset, {next_entry}, entry)"
                ),
            )
        # Prevent predicate pushdown: a filter pushed through the search would be copied three times at each step.
        return select_named(
            with_computed_once(joined, output_col, get("slots", "entry")),
            [*messages.columns, output_col],
        )


def with_window_start(
    messages: DataFrame, width_ms: int = WINDOW_MS, origin_ms: int = 0
) -> DataFrame:
    """Add ``window_start``: the start of the scheduled window in which the message is read."""
    index = TimeBucketIndex(messages, bucket_ms("kafka_timestamp", width_ms, origin_ms))
    return index.attach(messages, "window_start").withColumn(
        "window_start", timestamp_millis("window_start")
    )


def with_log_time(messages: DataFrame) -> DataFrame:
    """Add the exact ``log_time`` and ``ahead_offset``, the lowest offset in the partition with that timestamp.

    This shuffles and sorts the messages by block, so prune columns first, or use ``with_window_start`` where it suffices.
    """
    # Invert the offset so that the maximum struct has the latest timestamp, with ties broken by the lowest offset.
    sort_key = struct(
        "kafka_timestamp", bitwise_not("kafka_offset").alias("inverted_offset")
    )
    block_messages = with_offset_block(messages, SORT_BLOCK_BITS).withColumn(
        "newest", sort_key
    )
    # Seed each block with the maximum of the preceding blocks, as a row with a null offset so that it sorts first.
    seed_rows = (
        block_messages.groupBy(xxhash64(*BLOCK_COLUMNS), *BLOCK_COLUMNS)
        .agg(F.max("newest").alias("newest"))
        .select(
            *BLOCK_COLUMNS, _aggregate_preceding_blocks(F.max("newest")).alias("newest")
        )
    )
    return (
        block_messages.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "newest",
            F.max("newest").over(
                block_window_spec().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("kafka_offset IS NOT NULL")
        .select(
            *messages.columns,
            col("newest.kafka_timestamp").alias("log_time"),
            bitwise_not("newest.inverted_offset").alias("ahead_offset"),
        )
    )
