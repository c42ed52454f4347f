"""Audits of an ingested table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    lit,
    min_by,
    some,
    struct,
    unix_millis,
    xxhash64,
)

from landfall.functions.names import column
from landfall.functions.times import WINDOW_MS
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import decode_keyed_rows
from landfall.operators.quantiles import exact_percentiles
from landfall.scratch import materialize
from landfall.spec import JobSpec

# Latencies are ranked in ten-second buckets.
_LATENCY_BUCKET_MS = 10_000


def landing_latency(table_df: DataFrame, overdue_ms: int = 2 * WINDOW_MS) -> DataFrame:
    """Compute exact percentiles of the latency from Kafka timestamp to first ingestion, per ``event_date``."""
    latency = unix_millis("processed_at") - unix_millis("kafka_timestamp")
    first_ingestions = table_df.groupBy(*PARTITION_OFFSET_COLUMNS).agg(
        min_by("event_date", "processed_at").alias("event_date"),
        min_by(latency, "processed_at").alias("latency_ms"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    count_conditions = {
        "n_messages": lit(True),
        "n_overdue": col("latency_ms") > overdue_ms,
    }
    latencies = materialize(first_ingestions.drop(*PARTITION_OFFSET_COLUMNS))
    report = exact_percentiles(
        latencies,
        ["event_date"],
        "latency_ms",
        percentiles,
        _LATENCY_BUCKET_MS,
        count_conditions,
    )
    return report.select("event_date", "n_messages", *percentiles, "n_overdue")


def audit_partitions(table_df: DataFrame, spec: JobSpec) -> DataFrame:
    """Count rows, runs, distinct messages and keys, keys seen on earlier dates, and nulls per ``event_date``."""
    key_cols = [column(name) for name in spec.dedup_keys or PARTITION_OFFSET_COLUMNS]
    null_checks = {
        f"null_{name}": column(name).isNull()
        for name in spec.field_names
        if name != spec.primary_key
    }
    row_stats = table_df.groupBy("event_date").agg(
        count("*").alias("n_rows"),
        count_distinct("processed_at").alias("n_runs"),
        *(count_if(is_null).alias(name) for name, is_null in null_checks.items()),
    )
    message_counts = table_df.groupBy("event_date").agg(
        count_distinct(*PARTITION_OFFSET_COLUMNS).alias("n_messages")
    )
    key_counts = (
        table_df.select(
            xxhash64(*key_cols).alias("key_hash"),
            struct(*key_cols).alias("key"),
            "event_date",
        )
        .distinct()
        .withColumn(
            "first_date",
            F.min("event_date").over(Window.partitionBy("key_hash", "key")),
        )
        .groupBy("event_date")
        .agg(
            count("*").alias("n_keys"),
            count_if(expr("first_date < event_date")).alias("n_keys_seen_before"),
        )
    )
    return (
        row_stats.join(message_counts, "event_date")
        .join(key_counts, "event_date")
        .select(
            "event_date",
            "n_rows",
            "n_runs",
            "n_messages",
            "n_keys",
            "n_keys_seen_before",
            *map(column, null_checks),
        )
    )


def summarize_runs(table_df: DataFrame) -> DataFrame:
    """Summarize the rows each run wrote to a table, identifying runs only by ``processed_at``.

    ``n_landed_before`` counts the run's messages already ingested by an earlier run; ``is_repeat`` is true if all were.
    Rows are first aggregated per message and run, so no window partition has more rows than there are runs.
    """
    first_processed_at = F.min("processed_at").over(
        Window.partitionBy(*PARTITION_OFFSET_COLUMNS)
    )
    return (
        table_df.groupBy(*PARTITION_OFFSET_COLUMNS, "processed_at")
        .agg(
            count("*").alias("n_rows"),
            F.min("kafka_timestamp").alias("kafka_timestamp"),
        )
        .withColumn("was_landed", first_processed_at < col("processed_at"))
        .groupBy("processed_at")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_messages"),
            count_if("was_landed").alias("n_landed_before"),
            every("was_landed").alias("is_repeat"),
            F.min("kafka_timestamp").alias("first_timestamp"),
            F.max("kafka_timestamp").alias("last_timestamp"),
        )
    )


def reconcile_with_log(
    table_df: DataFrame, messages: DataFrame, spec: JobSpec
) -> DataFrame:
    """Reconcile a table with its source log, counting events ingested zero, one or multiple times per ``event_date``.

    An event is identified by its dedup key, or by partition and offset if the spec has none, and is counted under
    its earliest date on either side. ``n_not_in_log`` counts events found only in the table, such as those
    deleted from the log by retention.
    """
    key_names = [
        name
        for name in spec.dedup_keys or PARTITION_OFFSET_COLUMNS
        if name != "processed_at"
    ]
    event_key = struct(*map(column, key_names)).alias("event")
    source_events = decode_keyed_rows(messages, spec).select(
        event_key, "event_date", lit(False).alias("is_row")
    )
    return (
        source_events.union(table_df.select(event_key, "event_date", lit(True)))
        .groupBy("event")
        .agg(
            F.min("event_date").alias("event_date"),
            count_if("is_row").alias("n_rows"),
            some(~col("is_row")).alias("is_sent"),
        )
        .groupBy("event_date")
        .agg(
            expr("count_if(is_sent) AS n_events"),
            expr("count_if(is_sent AND n_rows = 0) AS n_never_landed"),
            expr("count_if(is_sent AND n_rows = 1) AS n_landed_once"),
            expr("count_if(is_sent AND n_rows > 1) AS n_landed_again"),
            expr("count_if(NOT is_sent) AS n_not_in_log"),
        )
    )
