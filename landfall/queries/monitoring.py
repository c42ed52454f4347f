"""Monitoring queries for the topic log, ingestion runs and the landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.times import DAY_MS, HOUR_MS
from landfall.jobs.backfill import rebuild_from_run_history
from landfall.plans import backfill
from landfall.queries.dataset import ORDER_SPEC, WEEK_END_MS, WEEK_START_MS, Dataset
from landfall.queries.shared_sql import (
    MESSAGES_CTE,
    OLD_ORDERS_CTE,
    ORDER_CTES,
    RUN_JOIN_CONDITION,
    first_row_per_key,
    to_epoch_millis,
    to_utc,
)
from landfall.reports import landed, offsets, runs, traffic

RUN_INTERVALS_MINUTES = (5, 10, 30, 60, 360, 1440)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offset ranges missing from the log, which ingestion runs skip."""
    return offsets.offset_gaps(Dataset(spark, folder).log.read())


OFFSET_GAPS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, kafka_partition, lag(kafka_offset) OVER by_offset + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - first_missing AS n_missing,
       lag(kafka_timestamp) OVER by_offset AS before_timestamp, kafka_timestamp AS after_timestamp
FROM messages WINDOW by_offset AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY n_missing > 0
"""


def window_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset range of each ten-minute window per partition."""
    return offsets.window_offset_ranges(Dataset(spark, folder).log.read())


WINDOW_OFFSET_RANGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, kafka_partition, window_start, min(kafka_offset) AS from_offset,
       coalesce(lead(min(kafka_offset)) OVER (PARTITION BY topic, kafka_partition ORDER BY window_start),
                max(kafka_offset) + 1) AS until_offset,
       count(*) AS n_messages, count(*) FILTER (kafka_timestamp < window_start) AS n_older
FROM messages GROUP BY topic, kafka_partition, window_start
"""


def out_of_window_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-order messages that are read in a later window than the one containing their Kafka timestamp."""
    return offsets.out_of_window_messages(Dataset(spark, folder).log.read())


OUT_OF_WINDOW_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, log_time,
       time_bucket(INTERVAL 10 MINUTE, kafka_timestamp) AS stamp_window, window_start AS read_window,
       min(kafka_offset) OVER (PARTITION BY topic, kafka_partition, log_time) AS ahead_offset
FROM messages QUALIFY stamp_window <> read_window
"""


def retention_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages lost to retention and those pending ingestion, per partition of the order topic."""
    dataset = Dataset(spark, folder)
    return offsets.compute_retention_loss(
        dataset.order_messages(), dataset.landed_orders()
    )


RETENTION_LOSS_SQL = """
SELECT kafka_partition, last_landed, min(msg_offset) AS first_retained, max(msg_offset) AS last_retained,
       CASE WHEN first_retained <= last_landed THEN 0 ELSE first_retained - last_landed - 1 END AS n_lost,
       count(msg_offset) FILTER (last_landed IS NULL OR msg_offset > last_landed) AS n_pending
FROM (SELECT kafka_partition, max(kafka_offset) AS last_landed FROM landed_orders GROUP BY ALL)
FULL JOIN (SELECT msg_partition AS kafka_partition, msg_offset FROM topic_log WHERE topic = 'order-events')
USING (kafka_partition)
GROUP BY kafka_partition, last_landed
"""


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows read, dropped and written by each scheduled run of the order job, and flag empty windows."""
    return runs.compute_stage_counts(
        Dataset(spark, folder).order_messages(), ORDER_SPEC, WEEK_START_MS, WEEK_END_MS
    )


STAGE_COUNTS_SQL = f"""
WITH {ORDER_CTES}
SELECT window_start, count(kafka_offset) AS n_read, n_read - count(order_id) AS n_null_key,
       count(order_id) - count(DISTINCT (order_id, event_type)) FILTER (order_id IS NOT NULL) AS n_duplicate,
       n_read - n_null_key - n_duplicate AS n_written, n_read = 0 AS is_empty
FROM order_rows
FULL JOIN range(TIMESTAMP '2024-05-13', TIMESTAMP '2024-05-20', INTERVAL 10 MINUTE) s(window_start) USING (window_start)
GROUP BY window_start
"""


def schedule_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare run, row and duplicate counts for the order topic at run intervals from five minutes to one day."""
    return runs.compare_run_intervals(
        Dataset(spark, folder).order_messages(), ORDER_SPEC, RUN_INTERVALS_MINUTES
    )


SCHEDULE_TRADEOFF_SQL = f"""
WITH {ORDER_CTES},
landed AS (
    SELECT DISTINCT interval_minutes, floor(log_ms / (interval_minutes * 60000)) AS run, order_id, event_type
    FROM (SELECT *, unnest({list(RUN_INTERVALS_MINUTES)}) AS interval_minutes FROM order_rows)
    WHERE order_id IS NOT NULL
)
SELECT interval_minutes, count(DISTINCT run) AS n_runs, count(*) AS n_written,
       n_written - count(DISTINCT (order_id, event_type)) AS n_repeats, max(run_size) AS largest_run
FROM (SELECT *, count(*) OVER (PARTITION BY interval_minutes, run) AS run_size FROM landed)
GROUP BY interval_minutes
"""


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that were never read and those read more than once, per topic and window."""
    dataset = Dataset(spark, folder)
    return runs.compute_run_coverage(dataset.log.read(), dataset.runs())


RUN_COVERAGE_SQL = f"""
WITH {MESSAGES_CTE},
covered AS (
    SELECT m.topic, window_start, count(run_id) AS runs, count(*) FILTER (run_state = 'success') AS reads
    FROM messages m LEFT JOIN batch_runs r ON {RUN_JOIN_CONDITION}
    GROUP BY m.topic, window_start, kafka_partition, kafka_offset
)
SELECT topic, window_start, count(*) AS n_messages, count(*) FILTER (reads = 0) AS n_unread,
       count(*) FILTER (reads > 1) AS n_read_again, count(*) FILTER (reads = 0 AND runs > 0) AS n_attempted
FROM covered GROUP BY ALL
"""


def landing_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ingestion backlog and the oldest pending message's timestamp at each full hour of the week."""
    dataset = Dataset(spark, folder)
    return runs.compute_landing_backlog(
        dataset.log.read(), dataset.runs(), WEEK_START_MS + HOUR_MS, WEEK_END_MS
    )


LANDING_BACKLOG_SQL = f"""
WITH {MESSAGES_CTE},
spans AS (
    SELECT m.topic, kafka_timestamp, octet_length(msg_value) AS n_bytes, {to_utc("min(ended_at)")} AS done_at
    FROM messages m LEFT JOIN batch_runs r ON run_state = 'success' AND {RUN_JOIN_CONDITION}
    GROUP BY m.topic, kafka_partition, kafka_offset, kafka_timestamp, n_bytes
),
hours AS (
    SELECT topic,
           unnest(generate_series(TIMESTAMP '2024-05-13 01:00:00', TIMESTAMP '2024-05-20', INTERVAL 1 HOUR)) AS as_of
    FROM (SELECT DISTINCT topic FROM topic_log)
)
SELECT h.topic, as_of, count(kafka_timestamp) AS n_waiting, CAST(coalesce(sum(n_bytes), 0) AS BIGINT) AS waiting_bytes,
       min(kafka_timestamp) AS oldest_waiting
FROM hours h
LEFT JOIN spans s ON s.topic = h.topic AND kafka_timestamp < as_of AND coalesce(done_at, 'infinity') > as_of
GROUP BY h.topic, as_of
"""


def fit_run_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of run duration on message count for each topic."""
    dataset = Dataset(spark, folder)
    return runs.fit_run_duration(dataset.log.read(), dataset.runs())


FIT_RUN_DURATION_SQL = f"""
WITH {MESSAGES_CTE},
points AS (
    SELECT r.topic, count(kafka_offset) AS x, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS y
    FROM batch_runs r LEFT JOIN messages m ON {RUN_JOIN_CONDITION}
    WHERE run_state = 'success' AND ended_at IS NOT NULL GROUP BY run_id, r.topic, y
)
SELECT topic, count(*) AS n_runs,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS fixed_seconds,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS seconds_per_message,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY topic
"""


def plan_backfill_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split each topic's history into backfill batches of up to 5% of its messages, never splitting a window."""
    return backfill.plan_backfill_batches(Dataset(spark, folder).log.read())


PLAN_BACKFILL_BATCHES_SQL = f"""
WITH RECURSIVE {MESSAGES_CTE},
windows AS MATERIALIZED (
    SELECT topic, epoch_ms(window_start) AS start_ms, count(*) AS n,
           sum(n) OVER (PARTITION BY topic ORDER BY start_ms) AS so_far,
           ceil(sum(n) OVER (PARTITION BY topic) / 20) AS cap
    FROM messages GROUP BY topic, start_ms
),
batches AS (
    SELECT DISTINCT topic, 0 AS batch_no, CAST(0 AS HUGEINT) AS low, CAST(0 AS HUGEINT) AS high FROM windows
    UNION ALL
    SELECT topic, batch_no + 1, high, max(so_far) FROM batches JOIN windows USING (topic)
    WHERE so_far > high AND (so_far - high <= cap OR so_far - n = high) GROUP BY topic, batch_no, high
)
SELECT topic, batch_no, min(start_ms) AS start_ts_ms, max(start_ms) + 600000 AS end_ts_ms, count(*) AS n_windows,
       CAST(sum(n) AS BIGINT) AS n_messages
FROM batches JOIN windows USING (topic) WHERE so_far > low AND so_far <= high GROUP BY topic, batch_no
"""


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each topic's partition skew and identify the most frequent key in each partition."""
    return traffic.compute_partition_skew(Dataset(spark, folder).log.read())


PARTITION_SKEW_SQL = f"""
WITH loads AS (
    SELECT topic, msg_partition, count(*) AS n_messages, count(*) - count(msg_key) AS n_keyless,
           CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes
    FROM topic_log GROUP BY ALL
),
top_keys AS (
    SELECT topic, msg_partition, msg_key, count(*) AS n FROM topic_log WHERE msg_key IS NOT NULL
    GROUP BY topic, msg_partition, msg_key {first_row_per_key("topic, msg_partition", "n DESC, msg_key")}
)
SELECT topic, msg_partition AS kafka_partition, n_messages, payload_bytes,
       n_messages / avg(n_messages) OVER (PARTITION BY topic) AS load_ratio,
       hex(msg_key) AS top_key_hex, coalesce(n, 0) AS top_key_messages, n_keyless
FROM loads LEFT JOIN top_keys USING (topic, msg_partition)
"""


def split_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find message keys that appear in more than one partition of their topic."""
    return traffic.find_multi_partition_keys(Dataset(spark, folder).log.read())


SPLIT_KEYS_SQL = """
SELECT topic, hex(msg_key) AS key_hex, count(*) AS n_partitions, CAST(sum(n) AS BIGINT) AS n_messages,
       first(msg_partition ORDER BY n DESC, msg_partition) AS main_partition, n_messages - max(n) AS n_elsewhere
FROM (SELECT topic, msg_key, msg_partition, count(*) AS n FROM topic_log WHERE msg_key IS NOT NULL GROUP BY ALL)
GROUP BY topic, msg_key HAVING n_partitions > 1
"""

_HOURLY = f"""
hourly AS (
    SELECT topic, hour_start, count(msg_offset) AS n_messages
    FROM (SELECT topic, unnest(range(TIMESTAMP '2024-05-13', TIMESTAMP '2024-05-20', INTERVAL 1 HOUR)) AS hour_start
          FROM (SELECT DISTINCT topic FROM topic_log))
    LEFT JOIN (SELECT topic, date_trunc('hour', {to_utc("msg_timestamp")}) AS hour_start, msg_offset FROM topic_log)
    USING (topic, hour_start)
    GROUP BY topic, hour_start
)"""


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag spikes and drops in each topic's hourly message volume over the week."""
    return traffic.detect_volume_anomalies(
        Dataset(spark, folder).log.read(), WEEK_START_MS, WEEK_END_MS
    )


VOLUME_ANOMALIES_SQL = f"""
WITH {_HOURLY}
SELECT h.topic, h.hour_start, h.n_messages, median(o.n_messages) AS usual,
       CASE WHEN h.n_messages > 2 * usual + 10 THEN 'spike' WHEN usual > 2 * h.n_messages + 10 THEN 'drop'
            ELSE 'normal' END AS flag
FROM hourly h
JOIN hourly o ON o.topic = h.topic AND hour(o.hour_start) = hour(h.hour_start) AND o.hour_start <> h.hour_start
GROUP BY h.topic, h.hour_start, h.n_messages
"""


def forecast_topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each topic's hourly message volume for the last day of the week from the previous six days."""
    return traffic.forecast_volume(
        Dataset(spark, folder).log.read(), WEEK_END_MS - DAY_MS
    )


MEDIAN_FORECAST_SQL = f"""
WITH {_HOURLY}, training AS (FROM hourly WHERE hour_start < '2024-05-19')
SELECT h.topic, h.hour_start, h.n_messages AS actual, median(t.n_messages) AS baseline
FROM hourly h JOIN training t ON t.topic = h.topic AND hour(t.hour_start) = hour(h.hour_start)
WHERE h.hour_start >= '2024-05-19' AND h.topic IN (SELECT topic FROM training WHERE n_messages > 0)
GROUP BY ALL
"""


def landing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report the latency from Kafka timestamp to first ingestion for each date partition of the order table."""
    return landed.landing_latency(Dataset(spark, folder).landed_orders())


LANDING_LATENCY_SQL = f"""
WITH latencies AS (
    SELECT event_date, {to_epoch_millis("processed_at")} - {to_epoch_millis("kafka_timestamp")} AS ms
    FROM landed_orders {first_row_per_key("kafka_partition, kafka_offset", "processed_at")}
),
dates AS (
    SELECT event_date, count(*) AS n, list(ms ORDER BY ms) AS sorted, count(*) FILTER (ms > 1200000) AS n_overdue
    FROM latencies GROUP BY event_date
)
SELECT event_date, n AS n_messages, sorted[(n * 50 + 99) // 100] AS p50_ms, sorted[(n * 95 + 99) // 100] AS p95_ms,
       sorted[(n * 99 + 99) // 100] AS p99_ms, sorted[n] AS max_ms, n_overdue
FROM dates
"""


def landed_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each date partition of the order table for duplicate rows, keys seen on earlier dates and null fields."""
    return landed.audit_partitions(Dataset(spark, folder).landed_orders(), ORDER_SPEC)


LANDED_PARTITION_AUDIT_SQL = f"""
WITH {OLD_ORDERS_CTE}
SELECT event_date, count(*) AS n_rows, count(DISTINCT processed_at) AS n_runs,
       count(DISTINCT (kafka_partition, kafka_offset)) AS n_messages, count(DISTINCT (order_id, event_type)) AS n_keys,
       count(DISTINCT (order_id, event_type)) FILTER (first_date < event_date) AS n_keys_seen_before,
       n_rows - count(user_id) AS null_user_id, n_rows - count(event_type) AS null_event_type,
       n_rows - count(amount) AS null_amount, n_rows - count(status) AS null_status,
       n_rows - count(ordered_at) AS null_ordered_at
FROM (SELECT *, min(event_date) OVER (PARTITION BY order_id, event_type) AS first_date FROM old_orders)
GROUP BY event_date
"""


def landed_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's writes to the order table and flag runs that wrote only previously ingested messages."""
    return landed.summarize_runs(Dataset(spark, folder).landed_orders())


LANDED_RUN_REPORT_SQL = f"""
WITH {OLD_ORDERS_CTE}
SELECT processed_at, count(*) AS n_rows, count(DISTINCT (kafka_partition, kafka_offset)) AS n_messages,
       count(DISTINCT (kafka_partition, kafka_offset)) FILTER (first_run < processed_at) AS n_landed_before,
       n_landed_before = n_messages AS is_repeat,
       min(kafka_timestamp) AS first_timestamp, max(kafka_timestamp) AS last_timestamp
FROM (SELECT *, min(processed_at) OVER (PARTITION BY kafka_partition, kafka_offset) AS first_run FROM old_orders)
GROUP BY processed_at
"""


def reconcile_with_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the week's recorded runs into the order table, then reconcile the table against the log."""
    dataset = Dataset(spark, folder)
    table = dataset.order_table()
    rebuild_from_run_history(
        dataset.order_messages(), dataset.runs(), ORDER_SPEC, table
    )
    return landed.reconcile_with_log(table.read(), dataset.order_messages(), ORDER_SPEC)


RECONCILE_WITH_LOG_SQL = f"""
WITH {ORDER_CTES},
sightings AS (
    SELECT order_id, event_type, event_date, false AS is_row FROM order_rows
    UNION ALL SELECT order_id, event_type, event_date, true FROM landed_orders
    UNION ALL SELECT order_id, event_type, event_date, true
              FROM (SELECT * FROM order_rows m JOIN batch_runs r ON run_state = 'success' AND {RUN_JOIN_CONDITION}
                    {first_row_per_key("run_id, order_id, event_type")})
),
events AS (
    SELECT min(event_date) AS event_date, count(*) FILTER (is_row) AS n_rows, count(*) > n_rows AS is_sent
    FROM sightings WHERE order_id IS NOT NULL GROUP BY order_id, event_type
)
SELECT event_date, count(*) FILTER (is_sent) AS n_events, count(*) FILTER (n_rows = 0) AS n_never_landed,
       count(*) FILTER (is_sent AND n_rows = 1) AS n_landed_once,
       count(*) FILTER (is_sent AND n_rows > 1) AS n_landed_again, count(*) FILTER (NOT is_sent) AS n_not_in_log
FROM events GROUP BY event_date
"""
