"""Data sources: live and archived Kafka topics, data lake inventories and folder listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.archive import ArchivedLog
from landfall.sources.kafka import KafkaLog

MessageSource = ArchivedLog | KafkaLog


def open_source(spark: SparkSession, source: MessageSource | str) -> MessageSource:
    """Resolve a source. ``kafka://host:port,host:port`` specifies live brokers; any other string is an archive path."""
    if not isinstance(source, str):
        return source
    if source.startswith("kafka://"):
        return KafkaLog(spark, source.removeprefix("kafka://"))
    return ArchivedLog(spark, source)


def read_topic(
    spark: SparkSession,
    source: MessageSource | str,
    topic: str,
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> DataFrame:
    """Read messages from ``topic`` with a log time in [start_ms, end_ms). A bound of None means unbounded."""
    return open_source(spark, source).read(topic, start_ms, end_ms)
