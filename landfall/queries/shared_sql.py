"""Shared CTEs and SQL fragments for the DuckDB queries. Payloads are parsed as strict JSON only."""

from __future__ import annotations


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def to_epoch_millis(timestamp_expr: str) -> str:
    """Return SQL that floors a timestamp to epoch milliseconds; DuckDB would otherwise round to the nearest."""
    return f"epoch_ms(date_trunc('millisecond', {to_utc(timestamp_expr)}))"


def strip_scheme(path_expr: str) -> str:
    """Return SQL that strips the URI scheme from a path."""
    return f"regexp_replace({path_expr}, '^[A-Za-z][A-Za-z0-9+.-]*:/+', '')"


def _extract_json_integer(name: str, sql_type: str = "BIGINT") -> str:
    return f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> '{name}' AS {sql_type}) END"""


def _extract_json_float(name: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (doc ->> '{name}') = 'NaN'
                    THEN CAST(doc ->> '{name}' AS {sql_type}) END"""


EARLIEST_FIRST = "kafka_timestamp, kafka_partition, kafka_offset"
LATEST_FIRST = "kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC"
ORDER_COLUMNS = f"order_id, user_id, event_type, amount, status, ordered_at, {EARLIEST_FIRST}, event_date"
ACTIVITY_COLUMNS = (
    f"event_id, user_id, action, occurred_at, props, {EARLIEST_FIRST}, event_date"
)


def first_row_per_key(keys: str, order_by: str = EARLIEST_FIRST) -> str:
    """Return a QUALIFY clause that keeps the first row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def order_run_sql(condition: str = "true", per: str = "") -> str:
    """Return a subquery for the rows one order ingestion run writes from messages matching ``condition``."""
    keys = f"{per}, order_id, event_type" if per else "order_id, event_type"
    return f"(SELECT * FROM order_rows WHERE order_id IS NOT NULL AND ({condition}) {first_row_per_key(keys)})"


def log_time_between(start: str, end: str) -> str:
    """Return a predicate for the messages a run reads: those with ``log_time`` in ``[start, end)``."""
    return f"log_time >= TIMESTAMP '{start}' AND log_time < TIMESTAMP '{end}'"


MESSAGES_CTE = f"""
messages AS (
    SELECT topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset, timestamp_type, msg_key, msg_value,
           {to_utc("msg_timestamp")} AS kafka_timestamp,
           CAST(kafka_timestamp AS DATE) AS message_date,
           max({to_utc("msg_timestamp")}) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS log_time,
           {to_epoch_millis("log_time")} AS log_ms,
           time_bucket(INTERVAL 10 MINUTE, log_time) AS window_start,
           try(decode(msg_value)) AS payload_text,
           CASE WHEN json_type(TRY_CAST(payload_text AS JSON)) = 'OBJECT' THEN TRY_CAST(payload_text AS JSON) END AS doc
    FROM topic_log
)"""

ORDER_ROWS_CTE = f"""
order_rows AS (
    SELECT *,
           doc ->> 'order_id' AS order_id,
           {_extract_json_integer("user_id")} AS user_id,
           doc ->> 'event_type' AS event_type,
           TRY_CAST(doc ->> 'amount' AS DECIMAL(12, 2)) AS amount,
           doc ->> 'status' AS status,
           try_strptime(doc ->> 'ordered_at', '%Y-%m-%dT%H:%M:%S') AS ordered_at,
           doc ->> 'currency' AS currency,
           TRY_CAST(doc ->> 'discount' AS DECIMAL(12, 2)) AS discount,
           message_date AS event_date
    FROM messages WHERE topic = 'order-events'
)"""

ACTIVITY_ROWS_CTE = f"""
activity_rows AS (
    SELECT *,
           {_extract_json_integer("event_id")} AS event_id,
           {_extract_json_integer("user_id")} AS user_id,
           doc ->> 'action' AS action,
           replace(doc ->> 'occurred_at', 'Z', '+00:00') AS zoned_text,
           {to_utc("try_strptime(zoned_text, '%Y/%m/%d %H:%M:%S.%g%z')")} AS occurred_at,
           doc ->> 'props' AS props,
           CAST(occurred_at AS DATE) AS event_date
    FROM messages WHERE topic = 'app-activity'
)"""

DEVICE_ROWS_CTE = f"""
device_rows AS (
    SELECT *,
           doc ->> 'device_id' AS device_id,
           {_extract_json_integer("seq")} AS seq,
           {_extract_json_integer("uptime_s", "INTEGER")} AS uptime_s,
           {_extract_json_integer("rssi", "SMALLINT")} AS rssi,
           {_extract_json_integer("battery")} AS charge,
           TRY_CAST(CASE WHEN charge BETWEEN 128 AND 255 THEN charge - 256 ELSE charge END AS TINYINT) AS battery,
           {_extract_json_float("temperature", "DOUBLE")} AS temperature,
           {_extract_json_float("humidity", "FLOAT")} AS humidity,
           CASE WHEN json_type(doc, 'online') = 'BOOLEAN' THEN (doc ->> 'online') = 'true' END AS online,
           regexp_replace(doc ->> 'measured_at', '(T[0-9:.]+)$', '\\1Z') AS zoned_text,
           coalesce(make_timestamp({_extract_json_integer("measured_at")} * 1000000),
                    {to_utc("TRY_CAST(zoned_text AS TIMESTAMPTZ)")}) AS measured_at,
           TRY_CAST(split_part(doc ->> 'calibrated_on', 'T', 1) AS DATE) AS calibrated_on,
           CASE WHEN json_type(doc, 'frame') = 'VARCHAR' THEN hex(try(from_base64(doc ->> 'frame'))) END AS frame_hex,
           TRY_CAST(doc ->> 'energy_kwh' AS DECIMAL(10, 3)) AS energy_kwh,
           CAST(measured_at AS DATE) AS event_date
    FROM messages WHERE topic = 'device-readings'
)"""
DEVICE_FIELDS = (
    "device_id, seq, uptime_s, rssi, battery, temperature, humidity, online, measured_at, calibrated_on, frame_hex, "
    "energy_kwh"
)

PROFILE_ROWS_CTE = """
profile_rows AS (
    SELECT *, doc ->> 'id' AS id, doc ->> 'name' AS name, message_date AS event_date
    FROM messages WHERE topic = 'user-profiles'
)"""

ORDER_CTES = f"{MESSAGES_CTE}, {ORDER_ROWS_CTE}"
ALL_TOPIC_CTES = (
    f"{ORDER_CTES}, {ACTIVITY_ROWS_CTE}, {DEVICE_ROWS_CTE}, {PROFILE_ROWS_CTE}"
)

OLD_ORDERS_CTE = f"""
old_orders AS (
    SELECT * REPLACE ({to_utc("ordered_at")} AS ordered_at, {to_utc("kafka_timestamp")} AS kafka_timestamp,
                      {to_utc("processed_at")} AS processed_at)
    FROM landed_orders
)"""

DAMAGED_WEEK_CTE = OLD_ORDERS_CTE.replace("old_orders", "week").replace(
    "landed_orders", "landed_week"
)

RUN_JOIN_CONDITION = (
    "r.topic = m.topic AND m.log_ms >= r.start_ts_ms AND m.log_ms < r.end_ts_ms"
)

OBJECTS_CTE = f"""
objects AS (
    SELECT {strip_scheme("object_path")} AS plain_path, size_bytes, {to_utc("modified_at")} AS modified_at
    FROM storage_listing {first_row_per_key("plain_path", "modified_at DESC, size_bytes DESC")}
)"""

MAINTENANCE_TIME = "TIMESTAMP '2024-05-20 03:00:00'"
