"""Retry, restart and recovery scenarios for the order ingestion job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit, octet_length, unix_millis

from landfall.functions.times import epoch_ms, now_ms
from landfall.jobs import backfill, ingest, quarantine
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.queries.dataset import ORDER_SPEC, Dataset
from landfall.queries.shared_sql import (
    EARLIEST_FIRST,
    ORDER_COLUMNS,
    ORDER_CTES,
    RUN_JOIN_CONDITION,
    first_row_per_key,
    log_time_between,
    order_run_sql,
    to_utc,
)
from landfall.sinks import Table


def _with_run_no(data: Dataset, table: Table, run_times_ms: Sequence[int]) -> DataFrame:
    """Read the table, replacing ``processed_at`` with ``run_no``, its 1-based position in ``run_times_ms``."""
    run_no = array_position(lit(list(run_times_ms)), unix_millis("processed_at")).cast(
        "int"
    )
    return (
        data.read_back(table, ORDER_SPEC, processed_at="timestamp")
        .withColumn("run_no", run_no)
        .drop("processed_at")
    )


def rerun_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest two overlapping windows idempotently, then rerun the second, which adds no rows."""
    data = Dataset(spark, folder)
    table, run_times_ms = data.new_table("orders"), []
    for start, end in (
        ("2024-05-13", "2024-05-17"),
        ("2024-05-15", "2024-05-20"),
        ("2024-05-15", "2024-05-20"),
    ):
        bounds = (epoch_ms(start), epoch_ms(end))
        started_ms = now_ms()
        ingest.ingest_window(
            spark,
            data.log,
            ORDER_SPEC,
            *bounds,
            table=table,
            guarded=True,
            processed_at=started_ms,
        )
        run_times_ms.append(started_ms)
    return _with_run_no(data, table, run_times_ms)


RERUN_GUARDED_SQL = f"""
WITH {ORDER_CTES}, first_run AS {order_run_sql(log_time_between("2024-05-13", "2024-05-17"))}
SELECT {ORDER_COLUMNS}, 1 AS run_no FROM first_run
UNION ALL
SELECT {ORDER_COLUMNS}, 2 FROM {order_run_sql(log_time_between("2024-05-15", "2024-05-20"))}
ANTI JOIN first_run USING (kafka_partition, kafka_offset)
"""


def resume_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest orders from before Thursday, then resume using only the offsets stored in the table."""
    data = Dataset(spark, folder)
    table = data.new_table("orders")
    first_ms = now_ms()
    ingest.ingest_window(
        spark,
        data.log,
        ORDER_SPEC,
        None,
        epoch_ms("2024-05-16"),
        table=table,
        processed_at=first_ms,
    )
    second_ms = now_ms()
    backfill.resume_from_table(
        data.order_messages(), ORDER_SPEC, table, processed_at=second_ms
    )
    return _with_run_no(data, table, [first_ms, second_ms])


RESUME_FROM_TABLE_SQL = f"""
WITH {ORDER_CTES}, first_run AS {order_run_sql("log_time < TIMESTAMP '2024-05-16'")},
positions AS (SELECT kafka_partition, max(kafka_offset) AS last_landed FROM first_run GROUP BY ALL)
SELECT {ORDER_COLUMNS}, 1 AS run_no FROM first_run
UNION ALL
SELECT {ORDER_COLUMNS}, 2 FROM order_rows LEFT JOIN positions USING (kafka_partition)
WHERE order_id IS NOT NULL AND (last_landed IS NULL OR kafka_offset > last_landed) {first_row_per_key("order_id, event_type")}
"""


def rebuild_from_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the week's rows in the order table exactly as the recorded runs wrote them."""
    data = Dataset(spark, folder)
    table = data.new_table("orders")
    backfill.rebuild_from_run_history(
        data.order_messages(), data.runs(), ORDER_SPEC, table, store_run_id=True
    )
    rebuilt_df = data.read_back(
        table, ORDER_SPEC, run_id="bigint", processed_at="timestamp"
    )
    return rebuilt_df.select("run_id", *ORDER_SPEC.columns)


REBUILD_FROM_RUN_HISTORY_SQL = f"""
WITH {ORDER_CTES}
SELECT run_id, {ORDER_COLUMNS}, {to_utc("started_at")} AS processed_at
FROM order_rows m JOIN batch_runs r ON {RUN_JOIN_CONDITION}
WHERE run_state = 'success' AND order_id IS NOT NULL {first_row_per_key("run_id, order_id, event_type")}
"""


def recover_missed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill order messages not covered by a successful run, treating each window as a separate run."""
    data = Dataset(spark, folder)
    table = data.new_table("orders")
    recovered_ranges_table = data.new_table("recovered_ranges", partition_by=())
    backfill.recover_missed_windows(
        data.order_messages(),
        data.runs(),
        ORDER_SPEC,
        table,
        recovered_ranges_table,
        store_window=True,
    )
    recovered_df = data.read_back(table, ORDER_SPEC, window_start="timestamp")
    return recovered_df.select("window_start", *recovered_df.columns[:-1])


RECOVER_MISSED_WINDOWS_SQL = f"""
WITH {ORDER_CTES}
SELECT window_start, {ORDER_COLUMNS} FROM order_rows m
WHERE order_id IS NOT NULL AND NOT EXISTS (FROM batch_runs r WHERE run_state = 'success' AND {RUN_JOIN_CONDITION})
{first_row_per_key("window_start, order_id, event_type")}
"""


def ingest_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the order topic and return every quarantined message with its rejection reason."""
    data = Dataset(spark, folder)
    quarantine_table = data.new_table("quarantine")
    quarantine.land_with_quarantine(
        data.order_messages(), ORDER_SPEC, data.new_table("orders"), quarantine_table
    )
    n_bytes = octet_length("msg_value").alias("n_bytes")
    return quarantine_table.read().select(
        *PARTITION_OFFSET_COLUMNS,
        "kafka_timestamp",
        "reason",
        n_bytes,
        "kept_partition",
        "kept_offset",
    )


INGEST_WITH_QUARANTINE_SQL = f"""
WITH {ORDER_CTES},
judged AS (
    SELECT *, first(kafka_partition) OVER by_key AS first_partition, first(kafka_offset) OVER by_key AS first_offset,
           CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'unreadable'
                WHEN order_id IS NULL THEN 'null_key' WHEN row_number() OVER by_key > 1 THEN 'duplicate' END AS reason
    FROM order_rows WINDOW by_key AS (PARTITION BY order_id, event_type ORDER BY {EARLIEST_FIRST})
)
SELECT kafka_partition, kafka_offset, kafka_timestamp, reason, CAST(octet_length(msg_value) AS INTEGER) AS n_bytes,
       CASE WHEN reason = 'duplicate' THEN first_partition END AS kept_partition,
       CASE WHEN reason = 'duplicate' THEN first_offset END AS kept_offset
FROM judged WHERE reason IS NOT NULL
"""


def redrive_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine orders with a null ``order_id``, then recover those that use ``orderId`` or ``ORDER_ID`` instead."""
    data = Dataset(spark, folder)
    table = data.new_table("orders")
    quarantine_table = data.new_table("quarantine")
    quarantine.land_with_quarantine(
        data.order_messages(), ORDER_SPEC, table, quarantine_table, reasons=["null_key"]
    )
    return quarantine.redrive_quarantine(
        ORDER_SPEC, table, quarantine_table, ["orderId", "ORDER_ID"]
    )


REDRIVE_QUARANTINE_SQL = f"""
WITH {ORDER_CTES},
held AS (
    SELECT {EARLIEST_FIRST}, coalesce(doc ->> 'orderId', doc ->> 'ORDER_ID') AS order_id, event_type
    FROM order_rows WHERE doc IS NOT NULL AND order_rows.order_id IS NULL
)
SELECT kafka_partition, kafka_offset, order_id, event_type,
       CASE WHEN order_id IS NULL THEN 'still_bad'
            WHEN EXISTS (FROM order_rows o WHERE o.order_id = held.order_id
                         AND o.event_type IS NOT DISTINCT FROM held.event_type) THEN 'already_landed'
            WHEN row_number() OVER (PARTITION BY order_id, event_type ORDER BY {EARLIEST_FIRST}) = 1 THEN 'inserted'
            ELSE 'duplicate' END AS outcome
FROM held
"""
