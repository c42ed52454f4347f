"""Payload and key profiling queries, used to write topic specs and choose their options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from landfall.operators import bloom, dedup
from landfall.operators.decode import decode, drop_null_key
from landfall.queries.dataset import (
    ACTIVITY_SPEC,
    DEVICE_SPEC,
    ORDER_SPEC,
    STANDARD_SPECS,
    Dataset,
)
from landfall.queries.shared_sql import (
    ACTIVITY_ROWS_CTE,
    ALL_TOPIC_CTES,
    DEVICE_ROWS_CTE,
    MESSAGES_CTE,
    ORDER_COLUMNS,
    ORDER_CTES,
    first_row_per_key,
    to_epoch_millis,
)
from landfall.reports import duplicates, lateness, payloads, traffic, triage
from landfall.scratch import materialize, write_and_read
from landfall.sources.specs import parse_valid_specs

DEDUP_CANDIDATES = (
    ("order_id",),
    ("order_id", "event_type"),
    ("order_id", "event_type", "amount"),
    ("order_id", "event_type", "event_date"),
)


def dedup_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest order message and message count per user, event type and date, with no primary key set."""
    orders_df = decode(Dataset(spark, folder).order_messages(), ORDER_SPEC).drop(
        "processed_at"
    )
    return dedup.dedup_by_keys(
        orders_df, ["user_id", "event_type", "event_date"], count_as="n_messages"
    )


DEDUP_BY_KEYS_SQL = f"""
WITH {ORDER_CTES}
SELECT {ORDER_COLUMNS}, count(*) OVER (PARTITION BY user_id, event_type, event_date) AS n_messages
FROM order_rows {first_row_per_key("user_id, event_type, event_date")}
"""


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate order events, how many remain after dedup per ten-minute run, and whether values conflict."""
    return duplicates.duplicate_key_report(
        Dataset(spark, folder).order_messages(), ORDER_SPEC
    )


DUPLICATE_KEY_REPORT_SQL = f"""
WITH {ORDER_CTES}
SELECT order_id, event_type, count(*) AS n_messages, count(DISTINCT window_start) AS n_windows,
       count(DISTINCT kafka_partition) AS n_partitions,
       count(DISTINCT (user_id, amount, status, ordered_at)) AS n_variants,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM order_rows WHERE order_id IS NOT NULL GROUP BY ALL HAVING n_messages > 1
"""


def compare_dedup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compare four candidate dedup keys by order messages dropped and groups that would lose distinct values."""
    return duplicates.compare_dedup_keys(
        Dataset(spark, folder).order_messages(), ORDER_SPEC, DEDUP_CANDIDATES
    )


COMPARE_DEDUP_KEYS_SQL = f"WITH {ORDER_CTES}" + " UNION ALL ".join(f"""
    SELECT '{keys}' AS dedup_keys, count(*) AS n_kept, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_dropped,
           coalesce(max(n), 0) AS largest_group, count(*) FILTER (n_variants > 1) AS n_lossy_groups
    FROM (SELECT count(*) AS n,
                 count(DISTINCT (order_id, user_id, event_type, amount, status, ordered_at)) AS n_variants
          FROM order_rows WHERE order_id IS NOT NULL GROUP BY {keys})
    """ for keys in map(",".join, DEDUP_CANDIDATES))

_EVENTS = f"""
{MESSAGES_CTE}, {ACTIVITY_ROWS_CTE}, {DEVICE_ROWS_CTE},
timed_events AS (
    SELECT topic, kafka_timestamp, message_date, event_date, occurred_at AS event_time FROM activity_rows
    UNION ALL
    SELECT topic, kafka_timestamp, message_date, event_date, measured_at FROM device_rows
)"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report how long each date partition keeps receiving rows, for topics partitioned by event time."""
    return lateness.summarize_late_arrivals(
        Dataset(spark, folder).log.read(), [ACTIVITY_SPEC, DEVICE_SPEC]
    )


LATE_ARRIVALS_SQL = f"""
WITH {_EVENTS}
SELECT topic, event_date, count(*) AS n_rows, count(*) FILTER (message_date > event_date) AS n_late,
       count(*) FILTER (message_date < event_date) AS n_early,
       list(kafka_timestamp ORDER BY kafka_timestamp)[(n_rows * 99 + 99) // 100] AS settled_at,
       max(kafka_timestamp) AS last_arrival
FROM timed_events GROUP BY topic, event_date
"""


def approx_event_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the delay between event time and Kafka timestamp."""
    return lateness.estimate_event_delay(
        Dataset(spark, folder).log.read(), [ACTIVITY_SPEC, DEVICE_SPEC]
    )


EVENT_DELAYS_SQL = f"""
WITH {_EVENTS}
SELECT topic, {to_epoch_millis("kafka_timestamp")} - {to_epoch_millis("event_time")} AS delay_ms
FROM timed_events WHERE event_time IS NOT NULL
"""


def field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that are populated, missing or nulled by a type mismatch, per declared field and day."""
    return payloads.profile_field_quality(
        Dataset(spark, folder).log.read(), STANDARD_SPECS
    )


FIELD_QUALITY_SQL = f"WITH {ALL_TOPIC_CTES}" + " UNION ALL ".join(
    f"""
    SELECT topic, message_date, '{name}' AS field_name, count(*) - count(doc) AS n_unreadable,
           count(doc) - count(doc ->> '{name}') AS n_missing,
           count(doc ->> '{name}') - count({name.replace("frame", "frame_hex")}) AS n_unfit,
           count({name.replace("frame", "frame_hex")}) AS n_filled
    FROM {cte_name} GROUP BY topic, message_date
    """
    for cte_name, spec in zip(
        ("order_rows", "activity_rows", "device_rows", "profile_rows"), STANDARD_SPECS
    )
    for name in spec.field_names
)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report undeclared payload fields and declared fields that never appear, for each valid spec."""
    data = Dataset(spark, folder)
    return payloads.detect_schema_drift(
        data.log.read(), parse_valid_specs(data.job_configs())
    )


SENT_FIELDS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, field_name, count(*) AS n_messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM (SELECT topic, kafka_timestamp, unnest(list_distinct(json_keys(doc))) AS field_name FROM messages) GROUP BY ALL
"""


def infer_spec_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Infer field names and types from the payloads, write a draft spec per topic, and return the fields."""
    data = Dataset(spark, folder)
    fields_df = materialize(payloads.infer_fields(data.log.read()))
    payloads.write_draft_specs(fields_df, data.scratch / "draft_specs")
    return fields_df


INFER_SPEC_FIELDS_SQL = f"""
WITH {MESSAGES_CTE},
sent AS (
    SELECT topic, n_readable, key AS field_name,
           CASE WHEN type = 'BOOLEAN' THEN 'boolean'
                WHEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'long'
                WHEN type IN ('UBIGINT', 'DOUBLE') THEN 'double' WHEN type <> 'NULL' THEN 'string' END AS value_type
    FROM (SELECT topic, doc, count(doc) OVER (PARTITION BY topic) AS n_readable FROM messages), json_each(doc)
)
SELECT topic, field_name,
       CASE WHEN bool_and(value_type = 'boolean') THEN 'boolean' WHEN bool_and(value_type = 'long') THEN 'long'
            WHEN bool_and(value_type IN ('long', 'double')) THEN 'double' ELSE 'string' END AS field_type,
       count(value_type) < max(n_readable) AS nullable, count(value_type) AS n_values
FROM sent GROUP BY topic, field_name
"""


def sample_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample twenty messages per topic, day and payload kind (readable, unreadable, tombstone)."""
    data = Dataset(spark, folder)
    return payloads.sample_messages(data.log.read(), data.scratch / "sample")


STRATA_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, kafka_partition, kafka_offset, message_date,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'unreadable'
            ELSE 'readable' END AS payload_kind,
       count(*) OVER (PARTITION BY topic, message_date, payload_kind) AS stratum_size
FROM messages
"""


def cluster_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster unreadable and null-key payloads, returning a count and an example per cluster."""
    return triage.cluster_bad_payloads(
        Dataset(spark, folder).log.read(), STANDARD_SPECS
    )


BAD_PAYLOAD_COUNTS_SQL = f"""
WITH {ALL_TOPIC_CTES}
SELECT failure, count(*) AS n_messages FROM (
    SELECT 'unreadable' AS failure FROM messages WHERE msg_value IS NOT NULL AND doc IS NULL
    UNION ALL SELECT 'keyless' FROM order_rows WHERE doc IS NOT NULL AND order_id IS NULL
    UNION ALL SELECT 'keyless' FROM activity_rows WHERE doc IS NOT NULL AND event_id IS NULL
    UNION ALL SELECT 'keyless' FROM device_rows WHERE doc IS NOT NULL AND device_id IS NULL
) GROUP BY failure
"""


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each topic's daily and cumulative distinct message key counts from persisted daily sketches."""
    data = Dataset(spark, folder)
    sketches_df = write_and_read(
        traffic.build_daily_key_sketches(data.log.read()), data.scratch / "key_sketches"
    )
    return traffic.estimate_distinct_keys(sketches_df)


DISTINCT_KEYS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, message_date, count(*) AS n_messages, count(DISTINCT msg_key) AS day_keys,
       sum(count(DISTINCT msg_key) FILTER (message_date = first_date)) OVER (PARTITION BY topic ORDER BY message_date)
           AS keys_to_date
FROM (SELECT *, min(message_date) OVER (PARTITION BY topic, msg_key) AS first_date FROM messages)
GROUP BY topic, message_date
"""


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the keys that account for at least 1% of a topic's messages, using bounded memory."""
    return traffic.find_hot_keys(Dataset(spark, folder).log.read())


KEY_COUNTS_SQL = """
SELECT topic, hex(msg_key) AS key_hex, count(*) AS n_messages, sum(n_messages) OVER (PARTITION BY topic) AS n_keyed
FROM topic_log WHERE msg_key IS NOT NULL GROUP BY topic, msg_key
"""


def approx_already_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Check the week's order events against a persisted Bloom filter of the order table's keys."""
    data = Dataset(spark, folder)
    keys = ORDER_SPEC.dedup_keys
    bloom_filter_df = write_and_read(
        bloom.build_bloom_filter(data.landed_orders(), keys),
        data.scratch / "landed_keys",
    )
    orders_df = drop_null_key(
        decode(data.order_messages(), ORDER_SPEC.narrowed(*keys)),
        ORDER_SPEC.primary_key,
    )
    key_counts_df = orders_df.groupBy(*keys).agg(count("*").alias("n_messages"))
    return bloom.probe_bloom_filter(
        key_counts_df, keys, bloom_filter_df, "maybe_landed"
    )


ALREADY_LANDED_SQL = f"""
WITH {ORDER_CTES}
SELECT *, EXISTS (FROM landed_orders o WHERE o.order_id = k.order_id AND o.event_type IS NOT DISTINCT FROM k.event_type)
              AS is_landed
FROM (SELECT order_id, event_type, count(*) AS n_messages FROM order_rows WHERE order_id IS NOT NULL GROUP BY ALL) k
"""
