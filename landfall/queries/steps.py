"""Queries that run each ingestion step in isolation to show its effect on a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from landfall import sources
from landfall.functions.times import epoch_ms
from landfall.jobs import ingest
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators import decode, log_time
from landfall.queries.dataset import (
    ACTIVITY_SPEC,
    DEVICE_SPEC,
    ORDER_SPEC,
    PROFILE_SPEC,
    WEEK_END_MS,
    Dataset,
    get_landed_columns,
)
from landfall.queries.shared_sql import (
    ACTIVITY_ROWS_CTE,
    DEVICE_FIELDS,
    DEVICE_ROWS_CTE,
    EARLIEST_FIRST,
    MESSAGES_CTE,
    OLD_ORDERS_CTE,
    ORDER_COLUMNS,
    ORDER_CTES,
    PROFILE_ROWS_CTE,
    log_time_between,
    order_run_sql,
)
from landfall.session import concurrently, create_config_df
from landfall.sources.specs import parse_valid_specs
from landfall.spec import LINEAGE_COLUMNS


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Read every message in the order topic, with its key and payload hex-encoded."""
    messages_df = sources.read_topic(
        spark, Dataset(spark, folder).log, ORDER_SPEC.topic
    )
    return messages_df.select(
        "topic",
        *LINEAGE_COLUMNS,
        "timestamp_type",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


READ_TOPIC_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, {EARLIEST_FIRST}, timestamp_type, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM messages WHERE topic = 'order-events'
"""


def slice_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages from all topics in the run window from Monday 06:00 to Sunday 18:00."""
    messages_df = Dataset(spark, folder).log.read()
    window_df = log_time.slice_window(
        messages_df, epoch_ms("2024-05-13 06:00"), epoch_ms("2024-05-19 18:00")
    )
    return window_df.select("topic", *LINEAGE_COLUMNS)


SLICE_WINDOW_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, {EARLIEST_FIRST} FROM messages WHERE {log_time_between("2024-05-13 06:00:00", "2024-05-19 18:00:00")}
"""


def skip_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each valid spec's run over the full log would be skipped because its topic is empty."""
    data = Dataset(spark, folder)
    specs = parse_valid_specs(data.job_configs())
    topics = sorted({spec.topic for spec in specs.values()})
    messages_by_topic = dict(
        zip(topics, concurrently(spark, ingest.skip_empty, map(data.log.read, topics)))
    )
    runs = [
        (spec_id, spec.topic, messages_by_topic[spec.topic] is None)
        for spec_id, spec in specs.items()
    ]
    topic_counts_df = (
        data.log.read().groupBy("topic").agg(count("*").alias("n_messages"))
    )
    return (
        create_config_df(
            spark, runs, "spec_id bigint, topic string, is_skipped boolean"
        )
        .join(topic_counts_df, "topic", "left")
        .select(
            "spec_id",
            "topic",
            "is_skipped",
            coalesce("n_messages", lit(0)).alias("n_messages"),
        )
    )


def payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every payload as text, returning null for tombstones and invalid UTF-8."""
    return decode.payload_text(Dataset(spark, folder).log.read()).select(
        "topic", *PARTITION_OFFSET_COLUMNS, "payload_text"
    )


PAYLOAD_TEXT_SQL = f"WITH {MESSAGES_CTE} SELECT topic, kafka_partition, kafka_offset, payload_text FROM messages"


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the device readings, which cover all twelve field types, without dropping any rows."""
    parsed_df = decode.decode_json(
        Dataset(spark, folder).log.read(DEVICE_SPEC.topic), DEVICE_SPEC.fields
    )
    readings_df = parsed_df.select(
        *PARTITION_OFFSET_COLUMNS,
        col("payload").isNotNull().alias("is_readable"),
        "payload.*",
    )
    return readings_df.withColumn("frame", F.hex("frame")).withColumnRenamed(
        "frame", "frame_hex"
    )


DECODE_JSON_SQL = f"""
WITH {MESSAGES_CTE}, {DEVICE_ROWS_CTE}
SELECT kafka_partition, kafka_offset, doc IS NOT NULL AS is_readable, {DEVICE_FIELDS} FROM device_rows
"""


def flatten_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the declared fields of each activity message into columns, leaving timestamps unparsed."""
    parsed_df = decode.decode_json(
        Dataset(spark, folder).log.read(ACTIVITY_SPEC.topic), ACTIVITY_SPEC.fields
    )
    return decode.flatten_payload(
        parsed_df.select("payload", *PARTITION_OFFSET_COLUMNS)
    )


FLATTEN_PAYLOAD_SQL = f"""
WITH {MESSAGES_CTE}, {ACTIVITY_ROWS_CTE}
SELECT event_id, user_id, action, doc ->> 'occurred_at' AS occurred_at, props, kafka_partition, kafka_offset
FROM activity_rows
"""


def attach_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return every profile message with its lineage columns: Kafka timestamp, partition and offset."""
    parsed_df = decode.decode_json(
        Dataset(spark, folder).log.read(PROFILE_SPEC.topic), PROFILE_SPEC.fields
    )
    return decode.flatten_payload(decode.attach_lineage(parsed_df))


ATTACH_LINEAGE_SQL = f"WITH {MESSAGES_CTE}, {PROFILE_ROWS_CTE} SELECT id, name, {EARLIEST_FIRST} FROM profile_rows"


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order message's raw ``ordered_at`` string and the timestamp parsed with the spec's format."""
    parsed_df = decode.decode_json(
        Dataset(spark, folder).order_messages(),
        ORDER_SPEC.narrowed("ordered_at").fields,
    )
    orders_df = parsed_df.select(
        *PARTITION_OFFSET_COLUMNS,
        col("payload.ordered_at").alias("ordered_at_text"),
        "payload.ordered_at",
    )
    return decode.parse_timestamp(orders_df, "ordered_at", ORDER_SPEC.timestamp_format)


PARSE_TIMESTAMP_SQL = f"""
WITH {ORDER_CTES}
SELECT kafka_partition, kafka_offset, doc ->> 'ordered_at' AS ordered_at_text, ordered_at FROM order_rows
"""


def derive_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Derive two partition dates per device reading: one from event time and one from the Kafka timestamp."""
    messages_df = Dataset(spark, folder).log.read(DEVICE_SPEC.topic)
    readings_df = decode.decode_json(
        messages_df, DEVICE_SPEC.narrowed("measured_at").fields
    ).select(*LINEAGE_COLUMNS, "payload.*")
    with_message_date_df = decode.derive_event_date(readings_df).withColumnRenamed(
        "event_date", "message_date"
    )
    return decode.derive_event_date(with_message_date_df, "measured_at")


DERIVE_EVENT_DATE_SQL = f"""
WITH {MESSAGES_CTE}, {DEVICE_ROWS_CTE} SELECT {EARLIEST_FIRST}, measured_at, message_date, event_date FROM device_rows
"""


def stamp_processed_at(spark: SparkSession, folder: str) -> DataFrame:
    """Add a constant ``processed_at`` timestamp, set to the end of the week, to every message."""
    return decode.stamp_processed_at(
        Dataset(spark, folder).log.read().select("topic", *LINEAGE_COLUMNS), WEEK_END_MS
    )


STAMP_PROCESSED_AT_SQL = f"""
WITH {MESSAGES_CTE} SELECT topic, {EARLIEST_FIRST}, TIMESTAMP '2024-05-20' AS processed_at FROM messages
"""


def drop_null_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return decoded order messages with a non-null ``order_id``, including duplicates."""
    orders_df = decode.decode(Dataset(spark, folder).order_messages(), ORDER_SPEC)
    return decode.drop_null_key(orders_df, ORDER_SPEC.primary_key).select(
        *get_landed_columns(ORDER_SPEC)
    )


DROP_NULL_KEY_SQL = f"WITH {ORDER_CTES} SELECT {ORDER_COLUMNS} FROM order_rows WHERE order_id IS NOT NULL"


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate the order table, then call ``ensure`` with a narrower schema, which is a no-op."""
    data = Dataset(spark, folder)
    orders_df = data.landed_orders()
    table = data.new_table("orders")
    table.ensure(orders_df.schema)
    table.append(orders_df)
    table.ensure(orders_df.select("order_id", "event_date").schema)
    return table.read().select(*ORDER_SPEC.columns)


ENSURE_TABLE_SQL = (
    f"WITH {OLD_ORDERS_CTE} SELECT {ORDER_COLUMNS}, processed_at FROM old_orders"
)


def append_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Append the week's cleaned orders to the order table by column name, and return all its rows."""
    data = Dataset(spark, folder)
    table = data.order_table()
    table.append(ingest.clean(data.order_messages(), ORDER_SPEC))
    return table.read().select(*get_landed_columns(ORDER_SPEC))


APPEND_PARTITIONED_SQL = f"""
WITH {ORDER_CTES}, {OLD_ORDERS_CTE}
SELECT {ORDER_COLUMNS} FROM old_orders UNION ALL SELECT {ORDER_COLUMNS} FROM {order_run_sql()}
"""
