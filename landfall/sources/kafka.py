"""Source for live topics, using Spark's Kafka connector (``spark-sql-kafka-0-10``, which the cluster must provide)."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

_COLUMN_MAPPING = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_timestamp",
    "timestampType": "timestamp_type",
}

# The connector's sentinel value for a partition's earliest retained offset.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka source. ``extra_options`` (e.g. security or ``minPartitions``) are passed through to the connector."""

    spark: SparkSession
    servers: str
    extra_options: Mapping[str, str] = field(default_factory=dict)
    max_task_messages: int = 1_000_000

    def options(
        self, topic: str | None, start_ms: int | None = None, end_ms: int | None = None
    ) -> dict[str, str]:
        """Build the connector options for a read.

        Offsets lost to retention are skipped, a partition with no messages after the start is treated as empty rather
        than an error, and high-volume partitions are split across multiple tasks.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(self.max_task_messages),
        }
        options |= {"subscribePattern": ".*"} if topic is None else {"subscribe": topic}
        if start_ms is None:
            options["startingOffsets"] = "earliest"
        else:
            options |= {
                "startingTimestamp": str(start_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if end_ms is not None:
            options["endingTimestamp"] = str(end_ms)
        return options | dict(self.extra_options)

    def read(
        self,
        topic: str | None = None,
        start_ms: int | None = None,
        end_ms: int | None = None,
    ) -> DataFrame:
        """Read messages from ``topic`` (all topics by default) with a log time in [start_ms, end_ms).

        Offsets are resolved again on every scan, so multi-pass jobs such as backfills need an ``end_ms`` in the past.
        """
        return from_connector(
            self.spark.read.format("kafka")
            .options(**self.options(topic, start_ms, end_ms))
            .load()
        )

    def after(
        self, topic: str, last_offsets: Mapping[int, int], n_partitions: int = 0
    ) -> KafkaLog:
        """Return a copy that resumes ``topic`` after ``last_offsets``. Other partitions start at the earliest offset.

        The connector does not support filter pushdown and fails unless every partition has a starting offset. Pass
        ``n_partitions`` if the topic has partitions beyond the highest one in ``last_offsets``.
        """
        partitions = range(max(n_partitions, max(last_offsets, default=-1) + 1))
        starting_offsets = {
            partition: (
                last_offsets[partition] + 1
                if partition in last_offsets
                else _EARLIEST_OFFSET
            )
            for partition in partitions
        }
        options = (
            {"startingOffsets": json.dumps({topic: starting_offsets})}
            if starting_offsets
            else {}
        )
        return replace(self, extra_options=options | dict(self.extra_options))

    def stream(self, topic: str | None = None) -> DataFrame:
        """Read ``topic`` (all topics by default) as a stream. A new checkpoint starts at the earliest offsets."""
        return from_connector(
            self.spark.readStream.format("kafka").options(**self.options(topic)).load()
        )


def from_connector(df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the message schema."""
    return df.withColumnsRenamed(_COLUMN_MAPPING)
