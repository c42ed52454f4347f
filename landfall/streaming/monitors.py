"""Stream health monitors. These jobs have no late-data cutoff, and batch boundaries don't affect their results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    shiftright,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.bits import (
    bit_mask_of,
    highest_set_position,
    lowest_set_position,
    clear_lowest_bit,
    word_index_of,
)
from landfall.functions.payloads import is_readable, payload_bytes
from landfall.functions.times import DAY_MS, WINDOW_MS, bucket_ms, utc_date
from landfall.jobs.merge import upsert_partitions
from landfall.messages import TOPIC_PARTITION_COLUMNS
from landfall.sinks import Table
from landfall.streaming.batches import MicroBatch, cached, start


def monitor_window_health(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    every: str | None = None,
    window_size_ms: int = WINDOW_MS,
) -> StreamingQuery:
    """Maintain running counts of messages, bytes and bad payloads per topic and Kafka timestamp window.

    Each batch emits new totals for the windows it updated, and only those date partitions of ``table`` are rewritten.
    """
    payload = col("msg_value")
    window_start = timestamp_millis(bucket_ms("kafka_timestamp", window_size_ms))
    counts_df = stream.groupBy("topic", window_start.alias("window_start")).agg(
        count("*").alias("n_messages"),
        count_if(payload.isNull()).alias("n_tombstones"),
        count_if(payload.isNotNull() & ~is_readable(payload)).alias("n_unreadable"),
        F.sum(payload_bytes(payload)).alias("payload_bytes"),
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            batch.rows.withColumn("event_date", utc_date("window_start"))
        ) as updates_df:
            upsert_partitions(
                table, updates_df, ["topic", "window_start"], order=["n_messages"]
            )
        table.delete_replaced()

    return start(counts_df, process_batch, checkpoint, every, output_mode="update")


def monitor_bad_payload_incidents(
    stream: DataFrame,
    table: Table,
    bursts_table: Table,
    checkpoint: str,
    every: str | None = None,
    gap_ms: int = WINDOW_MS,
) -> StreamingQuery:
    """Sessionize each Kafka partition's malformed messages into incidents and maintain them in ``table``.

    An incident is a sequence of malformed messages at most ``gap_ms`` apart, dated by its start. A late message may
    extend or merge incidents. The stream pre-aggregates malformed messages into *bursts*, one per tumbling window of
    ``gap_ms``, so high volume from a faulty producer is reduced before the shuffle. Each batch upserts its updated
    bursts and rewrites only the date partitions in which their incidents start. Both tables are partitioned by
    ``event_date`` and tied to this checkpoint.
    """
    payload = col("msg_value")
    counts_df = (
        stream.filter(payload.isNotNull() & ~is_readable(payload))
        .groupBy(
            *TOPIC_PARTITION_COLUMNS,
            bucket_ms("kafka_timestamp", gap_ms).alias("window_ms"),
        )
        .agg(
            F.min("kafka_timestamp").alias("started_at"),
            F.max("kafka_timestamp").alias("ended_at"),
            count("*").alias("n_messages"),
        )
        .withColumn("event_date", utc_date(timestamp_millis("window_ms")))
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates_df:
            upsert_partitions(
                bursts_table,
                updates_df,
                [*TOPIC_PARTITION_COLUMNS, "window_ms"],
                order=["n_messages"],
            )
            table.ensure(updates_df.drop("window_ms").schema)
            affected_dates = table.partitions_of(
                _find_affected_dates(table.read(), updates_df, gap_ms)
            )
        if affected_dates:
            # Look back two gaps: an incident continuing from an earlier date must have a burst in that range.
            first_date = array_min(
                lit([date for (date,) in affected_dates]).cast("array<date>")
            )
            recent_bursts_df = bursts_table.read().filter(
                col("event_date") >= first_date - math.ceil(2 * gap_ms / DAY_MS)
            )
            table.replace_partitions(
                _sessionize_bursts(recent_bursts_df, gap_ms), affected_dates
            )
        bursts_table.delete_replaced()
        table.delete_replaced()

    return start(counts_df, process_batch, checkpoint, every, output_mode="update")


def _find_affected_dates(
    incidents_df: DataFrame, updated_bursts_df: DataFrame, gap_ms: int
) -> DataFrame:
    """Return the start dates of the updated bursts and of the stored incidents they may extend or merge."""
    start_us = unix_micros("started_at")
    end_us = unix_micros("ended_at")
    gap_us = 1000 * gap_ms
    ranges_df = updated_bursts_df.groupBy(
        *TOPIC_PARTITION_COLUMNS, utc_date("started_at").alias("burst_date")
    ).agg(
        (F.min(start_us) - gap_us).alias("first"),
        (F.max(end_us) + gap_us).alias("last"),
    )
    overlapping_df = incidents_df.join(ranges_df, list(TOPIC_PARTITION_COLUMNS)).filter(
        (end_us >= col("first")) & (start_us <= col("last"))
    )
    return overlapping_df.select("event_date").union(ranges_df.select("burst_date"))


def _sessionize_bursts(bursts_df: DataFrame, gap_ms: int) -> DataFrame:
    """Merge bursts at most ``gap_ms`` apart into incidents.

    Each Kafka partition has at most one burst per window, regardless of message volume.
    """
    window_spec = Window.partitionBy(*TOPIC_PARTITION_COLUMNS).orderBy("window_ms")
    idle_us = unix_micros("started_at") - unix_micros(lag("ended_at").over(window_spec))
    return (
        bursts_df.withColumn("opens", idle_us > 1000 * gap_ms)
        .withColumn("incident", count_if("opens").over(window_spec))
        .groupBy(*TOPIC_PARTITION_COLUMNS, "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_messages").alias("n_messages"),
        )
        .drop("incident")
        .withColumn("event_date", utc_date("started_at"))
    )


def monitor_offset_progress(
    stream: DataFrame,
    table: Table,
    state_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track each Kafka partition's latest offset, offset gaps and end of its first contiguous range in ``table``.

    ``state_table`` stores the boundaries of contiguous offset ranges as a bitmap. Each message toggles the bits for
    its own offset and the next, so shared boundaries cancel out regardless of arrival order, and the state grows with
    the number of open gaps rather than messages. Both tables are unpartitioned and tied to this checkpoint.
    """

    def process_batch(batch: MicroBatch) -> None:
        state_df = state_table.read() if state_table.exists() else None
        already_applied = (
            batch.is_retry
            and state_df is not None
            and not state_df.filter(col("batch_id") == batch.id).isEmpty()
        )
        if not already_applied:
            _publish(
                _merge_offset_boundaries(batch.rows, state_df).withColumn(
                    "batch_id", lit(batch.id).cast("long")
                ),
                state_table,
            )
        _publish(_compute_progress(state_table.read()), table)

    return start(
        stream.select(*TOPIC_PARTITION_COLUMNS, "kafka_offset", "kafka_timestamp"),
        process_batch,
        checkpoint,
        every,
    )


def _merge_offset_boundaries(
    messages: DataFrame, state_df: DataFrame | None
) -> DataFrame:
    """Merge message offsets into the boundary bitmap.

    For each partition, return one row per nonzero bitmap word, plus a row with a null ``word`` that holds the totals
    of all other words.
    """
    offset = col("kafka_offset")
    boundary = col("edge")
    toggles_df = messages.withColumn("edge", explode(array(offset, offset + 1))).select(
        *TOPIC_PARTITION_COLUMNS,
        word_index_of(boundary).alias("word"),
        bit_mask_of(boundary).alias("bits"),
        (boundary == offset).cast("long").alias("n_messages"),
        col("kafka_timestamp").alias("max_timestamp"),
    )
    if state_df is not None:
        toggles_df = toggles_df.unionByName(state_df.drop("batch_id"))
    aggregations = [
        bit_xor("bits").alias("bits"),
        F.sum("n_messages").alias("n_messages"),
        F.max("max_timestamp").alias("max_timestamp"),
    ]
    words_df = toggles_df.groupBy(*TOPIC_PARTITION_COLUMNS, "word").agg(*aggregations)
    return words_df.groupBy(
        *TOPIC_PARTITION_COLUMNS, when(col("bits") != 0, col("word")).alias("word")
    ).agg(*aggregations)


def _compute_progress(boundaries_df: DataFrame) -> DataFrame:
    """Compute each partition's offset progress from its range boundaries.

    The first boundary is the first offset, the second ends the first contiguous range, and the last ends the final
    range. Range ends are exclusive.
    """
    word, bits = col("word"), col("bits")
    lowest_boundary = lowest_set_position(word, bits)
    totals_df = boundaries_df.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min(lowest_boundary).alias("first_offset"),
        (F.max(highest_set_position(word, bits)) - 1).alias("last_offset"),
        F.sum("n_messages").alias("n_messages"),
        (shiftright(F.sum(bit_count(bits)), 1) - 1).alias("n_gaps"),
        F.max("max_timestamp").alias("max_timestamp"),
    )
    next_boundary = when(
        lowest_boundary > col("first_offset"), lowest_boundary
    ).otherwise(lowest_set_position(word, clear_lowest_bit(bits)))
    return (
        boundaries_df.select(*TOPIC_PARTITION_COLUMNS, word, bits)
        .join(totals_df, list(TOPIC_PARTITION_COLUMNS))
        .groupBy(*totals_df.columns)
        .agg(F.min(next_boundary).alias("complete_until"))
        .selectExpr(
            *TOPIC_PARTITION_COLUMNS,
            "first_offset",
            "last_offset",
            "n_messages",
            "last_offset - first_offset + 1 - n_messages AS n_missing",
            "n_gaps",
            "complete_until",
            "max_timestamp",
        )
    )


def _publish(df: DataFrame, table: Table) -> None:
    table.ensure(df.schema)
    table.replace_all(df)
    table.delete_replaced()
