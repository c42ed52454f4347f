"""Batch ingestion queries for Kafka topics."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from landfall.functions.names import sql_literal
from landfall.functions.times import WINDOW_MS, epoch_ms, timestamp_literal
from landfall.jobs import archive, backfill, ingest, topics
from landfall.queries.dataset import (
    ACTIVITY_SPEC,
    DEVICE_SPEC,
    NEW_ORDER_FIELDS,
    ORDER_SPEC,
    PROFILE_SPEC,
    Dataset,
    get_landed_columns,
)
from landfall.queries.shared_sql import (
    ACTIVITY_COLUMNS,
    ACTIVITY_ROWS_CTE,
    DEVICE_FIELDS,
    DEVICE_ROWS_CTE,
    EARLIEST_FIRST,
    MESSAGES_CTE,
    OLD_ORDERS_CTE,
    ORDER_COLUMNS,
    ORDER_CTES,
    PROFILE_ROWS_CTE,
    first_row_per_key,
    log_time_between,
    order_run_sql,
)
from landfall.session import create_config_df
from landfall.sinks import SESSION_CATALOG, open_table
from landfall.spec import LINEAGE_COLUMNS, JobSpec


def _land_in_new_table(
    data: Dataset, spec: JobSpec, start_ms: int | None = None, end_ms: int | None = None
) -> DataFrame:
    table = data.new_table("landed")
    ingest.ingest_window(
        data.spark, data.log, spec.to_json(), start_ms, end_ms, table=table
    )
    return data.read_back(table, spec)


def ingest_window(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the order topic from Monday 06:00 to Sunday 18:00 into a new table in a single run."""
    bounds = epoch_ms("2024-05-13 06:00"), epoch_ms("2024-05-19 18:00")
    return _land_in_new_table(Dataset(spark, folder), ORDER_SPEC, *bounds)


INGEST_WINDOW_SQL = f"""
WITH {ORDER_CTES} SELECT {ORDER_COLUMNS} FROM {order_run_sql(log_time_between("2024-05-13 06:00:00", "2024-05-19 18:00:00"))}
"""


def ingest_scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Append three consecutive ten-minute batches to the order table without deduplicating against existing rows."""
    dataset = Dataset(spark, folder)
    table = dataset.order_table()
    log = replace(dataset.log, index=dataset.scratch / "archive_index")
    for start_ms in range(
        epoch_ms("2024-05-18 02:30"), epoch_ms("2024-05-18 03:00"), WINDOW_MS
    ):
        ingest.ingest_window(
            spark, log, ORDER_SPEC, start_ms, start_ms + WINDOW_MS, table=table
        )
    return dataset.read_back(table, ORDER_SPEC)


INGEST_SCHEDULED_RUNS_SQL = f"""
WITH {ORDER_CTES}, {OLD_ORDERS_CTE}
SELECT {ORDER_COLUMNS} FROM old_orders
UNION ALL
SELECT {ORDER_COLUMNS} FROM {order_run_sql(log_time_between("2024-05-18 02:30:00", "2024-05-18 03:00:00"), "window_start")}
"""


def ingest_with_loss_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the week's orders in three runs and report missing offsets per run and partition."""
    dataset = Dataset(spark, folder)
    table, run_dfs = dataset.new_table("orders"), []
    bounds = pairwise(epoch_ms(f"2024-05-{day}") for day in (13, 15, 18, 20))
    for run_no, (start_ms, end_ms) in enumerate(bounds, start=1):
        report = ingest.ingest_window(
            spark,
            dataset.log,
            ORDER_SPEC,
            start_ms,
            end_ms,
            table=table,
            processed_at=end_ms,
        )
        losses_df = report.losses.by_partition().drop("topic")
        run_dfs.append(
            losses_df.select(
                timestamp_literal(end_ms).alias("processed_at"),
                lit(run_no).alias("run_no"),
                "*",
            )
        )
    offset_ranges_df = reduce(DataFrame.union, run_dfs)
    join_keys = ["processed_at", "kafka_partition"]
    written_counts_df = (
        (table.read() if table.exists() else offset_ranges_df)
        .groupBy(join_keys)
        .count()
    )
    n_written = coalesce("count", lit(0)).alias("n_written")
    return offset_ranges_df.join(written_counts_df, join_keys, "left").select(
        *offset_ranges_df.columns[1:], n_written
    )


INGEST_WITH_LOSS_WARNINGS_SQL = f"""
WITH {ORDER_CTES},
steps AS (
    SELECT *, CAST(1 + (log_time >= '2024-05-15')::INT + (log_time >= '2024-05-18')::INT AS INTEGER) AS run_no,
           lead(kafka_offset, 1, kafka_offset + 1) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS next
    FROM order_rows
),
reads AS (
    SELECT *, order_id IS NOT NULL
              AND row_number() OVER (PARTITION BY run_no, order_id, event_type ORDER BY {EARLIEST_FIRST}) = 1 AS lands
    FROM steps WHERE {log_time_between("2024-05-13 00:00:00", "2024-05-20 00:00:00")}
)
SELECT run_no, kafka_partition, min(kafka_offset) AS from_offset, max(next) AS until_offset, count(*) AS n_read,
       CAST(sum(next - kafka_offset - 1) AS BIGINT) AS n_lost, count(*) FILTER (next > kafka_offset + 1) AS n_gaps,
       min(kafka_offset + 1) FILTER (next > kafka_offset + 1) AS first_lost, count(*) FILTER (lands) AS n_written
FROM reads GROUP BY run_no, kafka_partition
"""


def ingest_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the orders through three entry points in sequence, all writing to the spec's fully qualified table.

    This uses Spark's session catalog, so the table is Parquet. With an Iceberg catalog, the same calls write Iceberg.
    """
    dataset = Dataset(spark, folder)
    namespace = f"{SESSION_CATALOG}.raw_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {sql_literal(dataset.scratch / 'raw')}"
    )
    spec = replace(ORDER_SPEC, table=f"{namespace}.order_events")
    wednesday_ms = epoch_ms("2024-05-15")
    friday_ms = epoch_ms("2024-05-17")
    ingest.ingest_window(spark, dataset.log, spec.to_json(), None, wednesday_ms)
    topics.ingest_topics(
        spark, dataset.log, {"orders": spec.to_json()}, wednesday_ms, friday_ms
    )
    backfill.backfill_windows(spark, dataset.log, spec, spec.table, friday_ms, None)
    return dataset.read_back(open_table(spark, spec.table), spec)


INGEST_CATALOG_TABLE_SQL = f"""
WITH {ORDER_CTES}
SELECT {ORDER_COLUMNS} FROM {order_run_sql("log_time < '2024-05-17'", per="log_time < '2024-05-15'")}
UNION ALL
SELECT {ORDER_COLUMNS} FROM {order_run_sql("log_time >= '2024-05-17'", per="window_start")}
"""


def ingest_minimal_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every profile message with a fields-only spec, including malformed messages and tombstones."""
    return _land_in_new_table(Dataset(spark, folder), PROFILE_SPEC)


INGEST_MINIMAL_SPEC_SQL = f"WITH {MESSAGES_CTE}, {PROFILE_ROWS_CTE} SELECT id, name, {EARLIEST_FIRST}, event_date FROM profile_rows"


def ingest_all_types(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the device topic, whose spec uses all twelve field types, partitioned by measurement date."""
    readings_df = _land_in_new_table(Dataset(spark, folder), DEVICE_SPEC)
    return readings_df.withColumn("frame", F.hex("frame")).withColumnRenamed(
        "frame", "frame_hex"
    )


INGEST_ALL_TYPES_SQL = f"""
WITH {MESSAGES_CTE}, {DEVICE_ROWS_CTE}
SELECT {DEVICE_FIELDS}, {EARLIEST_FIRST}, event_date
FROM device_rows WHERE device_id IS NOT NULL {first_row_per_key("device_id, seq")}
"""


def ingest_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the activity topic with a custom timestamp format, writing late events to their event-date partitions."""
    return _land_in_new_table(Dataset(spark, folder), ACTIVITY_SPEC)


INGEST_BY_EVENT_TIME_SQL = f"""
WITH {MESSAGES_CTE}, {ACTIVITY_ROWS_CTE}
SELECT {ACTIVITY_COLUMNS} FROM activity_rows WHERE event_id IS NOT NULL {first_row_per_key("event_id")}
"""


def append_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """Append orders with an evolved schema that adds two fields and drops ``status``; the table keeps all columns."""
    dataset = Dataset(spark, folder)
    table = dataset.order_table()
    evolved_spec = ORDER_SPEC.with_fields(*NEW_ORDER_FIELDS, without=["status"])
    ingest.ingest_window(spark, dataset.log, evolved_spec, None, None, table=table)
    return dataset.read_back(
        table, ORDER_SPEC, **{field.name: field.type for field in NEW_ORDER_FIELDS}
    )


APPEND_EVOLVING_SQL = f"""
WITH {ORDER_CTES}, {OLD_ORDERS_CTE}
SELECT {ORDER_COLUMNS}, currency, discount
FROM (SELECT * FROM old_orders UNION ALL BY NAME SELECT * EXCLUDE (status) FROM {order_run_sql()})
"""


def ingest_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the full topic for each configured spec and report its outcome, row counts and table statistics."""
    dataset = Dataset(spark, folder)
    results = topics.ingest_topics(
        spark,
        dataset.log,
        dataset.job_configs(),
        None,
        None,
        table_for=lambda spec: dataset.new_table("landed"),
    )
    run_rows = []
    event_date_dfs = [create_config_df(spark, [], "spec_id bigint, event_date date")]
    for spec_id, result in results.items():
        table_created = result.table is not None and result.table.exists()
        counts = [
            getattr(result.report, name, None)
            for name in ("n_read", "n_null_key", "n_duplicate")
        ]
        run_rows.append((spec_id, result.outcome, table_created, *counts))
        if table_created:
            event_date_dfs.append(
                result.table.read().select(lit(spec_id), "event_date")
            )
    table_stats_df = (
        reduce(DataFrame.union, event_date_dfs)
        .groupBy("spec_id")
        .agg(
            count("*").alias("n_written"),
            count_distinct(struct("event_date")).alias("n_dates"),
        )
    )
    schema = "spec_id long, outcome string, table_created boolean, n_read long, n_null_key long, n_duplicate long"
    default_count = when(col("outcome") != "rejected", 0)
    return (
        create_config_df(spark, run_rows, schema)
        .join(table_stats_df, "spec_id", "left")
        .withColumns(
            {name: coalesce(name, default_count) for name in ("n_written", "n_dates")}
        )
    )


def backfill_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the full order topic in one job, producing the same rows as scheduled ten-minute runs."""
    dataset = Dataset(spark, folder)
    table = dataset.new_table("orders")
    backfill.backfill_windows(
        spark, dataset.log, ORDER_SPEC, table, None, None, store_window=True
    )
    orders_df = dataset.read_back(table, ORDER_SPEC, window_start="timestamp")
    return orders_df.select("window_start", *get_landed_columns(ORDER_SPEC))


BACKFILL_WINDOWS_SQL = f"""WITH {ORDER_CTES} SELECT window_start, {ORDER_COLUMNS} FROM {order_run_sql(per="window_start")}"""


def archive_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the raw messages from all topics in one table partitioned by topic and date."""
    dataset = Dataset(spark, folder)
    table = dataset.new_table("archive", partition_by=("topic", "event_date"))
    archive.archive_raw_messages(dataset.log.read(), table)
    return table.read().select(
        "topic", *LINEAGE_COLUMNS, "event_date", "payload_text", "n_bytes"
    )


ARCHIVE_RAW_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, {EARLIEST_FIRST}, message_date AS event_date, payload_text, CAST(octet_length(msg_value) AS INTEGER) AS n_bytes
FROM messages
"""


def daily_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the order topic, then aggregate event counts, distinct users and amounts by date and event type."""
    return (
        _land_in_new_table(Dataset(spark, folder), ORDER_SPEC)
        .groupBy("event_date", "event_type")
        .agg(
            count("*").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
            F.sum((col("amount") * 100).cast("long")).alias("amount_cents"),
        )
    )


DAILY_ORDER_REPORT_SQL = f"""
WITH {ORDER_CTES}
SELECT event_date, event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       CAST(sum(amount) * 100 AS BIGINT) AS amount_cents
FROM {order_run_sql()} GROUP BY ALL
"""
