"""Streaming jobs run against a replay of the log. Each job stops after every batch and restarts from its checkpoint."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from landfall.functions.times import DAY_MS, epoch_ms, timestamp_literal
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import decode
from landfall.operators.dedup import keep_earliest
from landfall.queries.dataset import (
    ACTIVITY_SPEC,
    NEW_ORDER_FIELDS,
    ORDER_SPEC,
    PROFILE_SPEC,
    STANDARD_SPECS,
    Dataset,
)
from landfall.queries.shared_sql import (
    ACTIVITY_COLUMNS,
    ACTIVITY_ROWS_CTE,
    ALL_TOPIC_CTES,
    EARLIEST_FIRST,
    LATEST_FIRST,
    MESSAGES_CTE,
    ORDER_COLUMNS,
    ORDER_CTES,
    PROFILE_ROWS_CTE,
    first_row_per_key,
    order_run_sql,
)
from landfall.sources import ArchivedLog
from landfall.spec import LINEAGE_COLUMNS
from landfall.streaming import changes, dedup, ingest, monitors

# The log is replayed in three batches, split at the start of Wednesday and Friday.
WEDNESDAY_MS = epoch_ms("2024-05-15")
FRIDAY_MS = epoch_ms("2024-05-17")


def _replay(
    data: Dataset, batches: Iterable[DataFrame]
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the streaming DataFrame and the job's checkpoint location after each batch arrives."""
    for stream in ArchivedLog(data.spark, data.scratch / "inbox").replay(batches):
        yield stream, data.scratch / "checkpoint"


def _replay_by_timestamp(
    data: Dataset, messages_df: DataFrame
) -> Iterator[tuple[DataFrame, str]]:
    """Replay messages in batches split by Kafka timestamp, so offsets can arrive out of order."""
    in_first_batch = col("kafka_timestamp") < timestamp_literal(WEDNESDAY_MS)
    in_last_batch = col("kafka_timestamp") >= timestamp_literal(FRIDAY_MS)
    return _replay(
        data,
        map(
            messages_df.where,
            (in_first_batch, ~in_first_batch & ~in_last_batch, in_last_batch),
        ),
    )


def _replay_by_offset(data: Dataset, topic: str) -> Iterator[tuple[DataFrame, str]]:
    """Replay messages in offset order, so some arrive long after their timestamps."""
    time_ranges = pairwise([None, WEDNESDAY_MS, FRIDAY_MS, None])
    return _replay(
        data,
        (data.log.read(topic, start_ms, end_ms) for start_ms, end_ms in time_ranges),
    )


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest orders incrementally; return each event's earliest row with row counts for its offset and dedup key."""
    data = Dataset(spark, folder)
    table = data.new_table("orders")
    for stream, checkpoint in _replay_by_timestamp(data, data.order_messages()):
        ingest.ingest_incremental(
            stream, ORDER_SPEC, table, checkpoint
        ).awaitTermination()
    messages_df = keep_earliest(
        data.read_back(table, ORDER_SPEC), PARTITION_OFFSET_COLUMNS, n_copies=count("*")
    )
    return keep_earliest(
        messages_df, ORDER_SPEC.dedup_keys, n_key_rows=F.sum("n_copies")
    )


EARLIEST_ORDER_EVENTS_SQL = (
    f"WITH {ORDER_CTES} SELECT {ORDER_COLUMNS}, 1 AS n_copies FROM {order_run_sql()}"
)


def stream_ingest_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out the full log to four typed tables and an unrouted table, and count rows per topic and date."""
    data = Dataset(spark, folder)
    routes = [
        (spec.without_dedup(), data.new_table("landed")) for spec in STANDARD_SPECS
    ]
    unrouted_table = data.new_table("unrouted")
    for stream, checkpoint in _replay_by_timestamp(data, data.log.read()):
        ingest.fan_out_topics(
            stream, routes, unrouted_table, checkpoint
        ).awaitTermination()
    output_dfs = [
        unrouted_table.read().select(
            "topic", "event_date", lit(False).alias("routed"), *LINEAGE_COLUMNS
        )
    ] + [
        table.read().select(lit(spec.topic), "event_date", lit(True), *LINEAGE_COLUMNS)
        for spec, table in routes
        if table.exists()
    ]
    return (
        reduce(DataFrame.union, output_dfs)
        .groupBy("topic", "event_date", "routed")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*PARTITION_OFFSET_COLUMNS).alias("n_messages"),
            F.min("kafka_timestamp").alias("first_timestamp"),
            F.max("kafka_timestamp").alias("last_timestamp"),
        )
    )


STREAM_INGEST_TOPICS_SQL = f"""
WITH {ALL_TOPIC_CTES},
outputs AS (
    SELECT topic, event_date, true AS routed, kafka_timestamp FROM order_rows WHERE order_id IS NOT NULL
    UNION ALL SELECT topic, event_date, true, kafka_timestamp FROM activity_rows WHERE event_id IS NOT NULL
    UNION ALL SELECT topic, event_date, true, kafka_timestamp FROM device_rows WHERE device_id IS NOT NULL
    UNION ALL SELECT topic, event_date, true, kafka_timestamp FROM profile_rows
    UNION ALL SELECT topic, message_date, false, kafka_timestamp FROM messages
              WHERE topic NOT IN ('order-events', 'app-activity', 'device-readings', 'user-profiles')
)
SELECT topic, event_date, routed, count(*) AS n_rows, count(*) AS n_messages,
       min(kafka_timestamp) AS first_timestamp, max(kafka_timestamp) AS last_timestamp
FROM outputs GROUP BY ALL
"""


def stream_spec_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders until Friday, then restart with two fields added to the schema for the remaining messages."""
    data = Dataset(spark, folder)
    table = data.new_table("orders")
    base_spec = ORDER_SPEC.without_dedup()
    specs = (base_spec, base_spec, base_spec.with_fields(*NEW_ORDER_FIELDS))
    for (stream, checkpoint), spec in zip(
        _replay_by_timestamp(data, data.order_messages()), specs, strict=True
    ):
        ingest.ingest_incremental(stream, spec, table, checkpoint).awaitTermination()
    return data.read_back(
        table, ORDER_SPEC, **{field.name: field.type for field in NEW_ORDER_FIELDS}
    )


STREAM_SPEC_UPGRADE_SQL = f"""
WITH {ORDER_CTES}
SELECT {ORDER_COLUMNS}, CASE WHEN kafka_timestamp >= '2024-05-17' THEN currency END AS currency,
       CASE WHEN kafka_timestamp >= '2024-05-17' THEN discount END AS discount
FROM order_rows WHERE order_id IS NOT NULL
"""


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the activity topic, deduplicating by event ID across batches and restarts."""
    data = Dataset(spark, folder)
    table = data.new_table("activity")
    for stream, checkpoint in _replay_by_timestamp(
        data, data.log.read(ACTIVITY_SPEC.topic)
    ):
        dedup.dedup_unbounded(
            stream, ACTIVITY_SPEC, table, checkpoint
        ).awaitTermination()
    return data.read_back(table, ACTIVITY_SPEC)


KEYED_ACTIVITY_SQL = f"""
WITH {MESSAGES_CTE}, {ACTIVITY_ROWS_CTE} SELECT {ACTIVITY_COLUMNS} FROM activity_rows WHERE event_id IS NOT NULL
"""


def stream_dedup_expiring(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders in offset order, deduplicating within a one-day watermark.

    Return one row per 'landed' or 'too_late' (not deduplicated) message. On-time duplicates and null keys are dropped.
    """
    data = Dataset(spark, folder)
    table = data.new_table("orders")
    late_table = data.new_table("too_late")
    for stream, checkpoint in _replay_by_offset(data, ORDER_SPEC.topic):
        dedup.dedup_within_watermark(
            stream, ORDER_SPEC, table, late_table, DAY_MS, checkpoint
        ).awaitTermination()
    columns = [*ORDER_SPEC.dedup_keys, *LINEAGE_COLUMNS]
    late_df = decode(
        late_table.read(), ORDER_SPEC.narrowed(*ORDER_SPEC.dedup_keys)
    ).select(*columns, lit("too_late"))
    return (
        data.read_back(table, ORDER_SPEC)
        .select(*columns, lit("landed").alias("outcome"))
        .union(late_df)
    )


def stream_apply_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply upserts and deletes from the profile changelog topic to a table, and return the non-deleted profiles."""
    data = Dataset(spark, folder)
    table = data.new_table("profiles", partition_by=())
    for stream, checkpoint in _replay_by_timestamp(
        data, data.log.read(PROFILE_SPEC.topic)
    ):
        changes.apply_changes(
            stream, PROFILE_SPEC, table, "profile_key", checkpoint
        ).awaitTermination()
    return changes.get_live_rows(table, "profile_key")


STREAM_APPLY_PROFILE_CHANGES_SQL = f"""
WITH {MESSAGES_CTE}, {PROFILE_ROWS_CTE}
SELECT try(decode(msg_key)) AS profile_key, id, name, {EARLIEST_FIRST} FROM profile_rows
WHERE profile_key IS NOT NULL AND (msg_value IS NULL OR doc IS NOT NULL)
{first_row_per_key("msg_key", LATEST_FIRST)} AND msg_value IS NOT NULL
"""


def stream_window_health(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of messages, bytes and bad payloads per topic and ten-minute window."""
    data = Dataset(spark, folder)
    table = data.new_table("window_health")
    for stream, checkpoint in _replay_by_timestamp(
        data, data.log.read().drop("msg_key")
    ):
        monitors.monitor_window_health(stream, table, checkpoint).awaitTermination()
    return table.read().drop("event_date")


STREAM_WINDOW_HEALTH_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, time_bucket(INTERVAL 10 MINUTE, kafka_timestamp) AS window_start, count(*) AS n_messages,
       count(*) - count(msg_value) AS n_tombstones, count(msg_value) - count(doc) AS n_unreadable,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes
FROM messages GROUP BY 1, 2
"""


def stream_bad_payload_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the stream's unreadable messages into incidents per Kafka partition."""
    data = Dataset(spark, folder)
    table = data.new_table("incidents")
    bursts_table = data.new_table("bursts")
    for stream, checkpoint in _replay_by_timestamp(
        data, data.log.read().drop("msg_key")
    ):
        monitors.monitor_bad_payload_incidents(
            stream, table, bursts_table, checkpoint
        ).awaitTermination()
    return table.read().drop("event_date")


STREAM_BAD_PAYLOAD_INCIDENTS_SQL = f"""
WITH {MESSAGES_CTE},
bad AS (
    SELECT topic, kafka_partition, kafka_timestamp,
           kafka_timestamp > lag(kafka_timestamp) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_timestamp)
                             + INTERVAL 10 MINUTE AS opens
    FROM messages WHERE msg_value IS NOT NULL AND doc IS NULL
)
SELECT topic, kafka_partition, min(kafka_timestamp) AS started_at, max(kafka_timestamp) AS ended_at,
       count(*) AS n_messages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_timestamp) AS incident
      FROM bad)
GROUP BY topic, kafka_partition, incident
"""


def stream_offset_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track each partition's latest offset, missing offset count and the end of its first contiguous offset range."""
    data = Dataset(spark, folder)
    table = data.new_table("progress", partition_by=())
    range_bounds_table = data.new_table("edges", partition_by=())
    for stream, checkpoint in _replay_by_timestamp(
        data, data.log.read().select("topic", *LINEAGE_COLUMNS)
    ):
        monitors.monitor_offset_progress(
            stream, table, range_bounds_table, checkpoint
        ).awaitTermination()
    return table.read()


STREAM_OFFSET_PROGRESS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS n_messages, last_offset - first_offset + 1 - n_messages AS n_missing,
       count(*) FILTER (ends_range) - 1 AS n_gaps, min(kafka_offset + 1) FILTER (ends_range) AS complete_until,
       max(kafka_timestamp) AS max_timestamp
FROM (SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
                    IS DISTINCT FROM kafka_offset + 1 AS ends_range FROM messages)
GROUP BY topic, kafka_partition
"""
