"""Streaming ingestion with cross-batch deduplication. Neither job's per-batch cost grows with the table size."""

from __future__ import annotations

import json
from collections.abc import Sequence
from statistics import median_low

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, pmod, row_number, unix_millis, xxhash64
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.times import epoch_ms, timestamp_literal, now_ms, utc_date
from landfall.jobs.archive import append_raw_messages
from landfall.jobs.ingest import land
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import decode_keyed_rows
from landfall.operators.lookups import anti_join_on_keys
from landfall.session import settings
from landfall.sinks import Table
from landfall.spec import JobSpec, SpecError
from landfall.streaming.batches import MicroBatch, cached, start
from landfall.streaming.ingest import of_topic

# Table properties used by watermark-based deduplication. Both are set together after a batch completes.
RECENT_TIMESTAMPS_PROPERTY = "landfall.dedup.recent-stamps-ms"
LAST_BATCH_PROPERTY = "landfall.dedup.last-batch"

_MIN_STREAM_TIME_MS = epoch_ms("0001-01-02")
_MIN_STAMPS, _MAX_STAMPS = 3, 63

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_NUM_SALT_BUCKETS = 1024


def _require_dedup_keys(spec: JobSpec) -> None:
    if not spec.dedup_keys:
        raise SpecError(f"{spec.app_name} has no dedup_keys")


def drop_duplicates_salted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on salted keys first to reduce skew, since streaming ``dropDuplicates`` shuffles every input row."""
    keys = list(dict.fromkeys(keys))
    salted_df = df.withColumn(
        "__salt", pmod(xxhash64(*PARTITION_OFFSET_COLUMNS), _NUM_SALT_BUCKETS)
    )
    return (
        salted_df.dropDuplicates([*keys, "__salt"]).drop("__salt").dropDuplicates(keys)
    )


def dedup_unbounded(
    stream: DataFrame,
    spec: JobSpec,
    table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate with no time limit, writing one message per dedup key from the first batch that contains it.

    Keys never expire from the state store. The number of state partitions is fixed by the session's shuffle partition
    count at first start, and RocksDB is used unless the session configures another provider. The table is read only
    when a batch is retried, to skip keys written by the previous attempt.
    """
    _require_dedup_keys(spec)
    decoded_df = decode_keyed_rows(of_topic(stream, spec), spec)
    table.prepare(decoded_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        table.append(
            anti_join_on_keys(batch.rows, table.read(), spec.dedup_keys)
            if batch.is_retry
            else batch.rows
        )

    spark = stream.sparkSession
    with settings(
        spark,
        {
            _STATE_STORE_PROVIDER_CONF: spark.conf.get(
                _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
            )
        },
    ):
        return start(
            drop_duplicates_salted(decoded_df, spec.dedup_keys),
            process_batch,
            checkpoint,
            every,
        )


def dedup_within_watermark(
    stream: DataFrame,
    spec: JobSpec,
    table: Table,
    late_table: Table,
    delay_ms: int,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write each dedup key once within the watermark delay, using the table's recent rows as deduplication state.

    The watermark is the stream time minus ``delay_ms``. Keys written with an earlier timestamp expire, so messages
    older than the watermark cannot be deduplicated and are written unchanged to ``late_table``. Spark's built-in
    watermark would drop them silently, and one bad timestamp could advance it permanently. Here, stream time is the
    median timestamp of the last few dozen messages across batches, capped at the current time. Each batch uses the
    earlier of the stream times before and after it, so the watermark can move back once most timestamps are correct.
    """
    _require_dedup_keys(spec)

    def process_batch(batch: MicroBatch) -> None:
        properties = table.properties() if table.exists() else {}
        if batch.is_retry and properties.get(LAST_BATCH_PROPERTY) == str(batch.id):
            return
        with cached(batch.rows) as messages:
            previous_timestamps = json.loads(
                properties.get(RECENT_TIMESTAMPS_PROPERTY, "[]")
            )
            recent_timestamps = [*_get_tail_timestamps(messages), *previous_timestamps][
                :_MAX_STAMPS
            ]
            watermark = timestamp_literal(
                max(
                    min(
                        map(
                            _estimate_stream_time,
                            (previous_timestamps, recent_timestamps),
                        )
                    )
                    - delay_ms,
                    _MIN_STREAM_TIME_MS,
                )
            )
            is_on_time = col("kafka_timestamp") >= watermark
            existing_df = table.read().filter(is_on_time) if table.exists() else None
            if existing_df is not None and spec.is_dated_by_stamp:
                existing_df = existing_df.filter(
                    col("event_date") >= utc_date(watermark)
                )
            land(messages.filter(is_on_time), spec, table, skip_keys_of=existing_df)
            append_raw_messages(
                messages.filter(~is_on_time), late_table, guarded=batch.is_retry
            )
        if table.exists():
            table.set_properties(
                {
                    RECENT_TIMESTAMPS_PROPERTY: json.dumps(recent_timestamps),
                    LAST_BATCH_PROPERTY: batch.id,
                }
            )

    return start(of_topic(stream, spec), process_batch, checkpoint, every)


def _get_tail_timestamps(messages: DataFrame) -> list[int]:
    """Return the timestamps of the highest-offset messages, ordered by distance from the end of their partition."""
    offset_rank = row_number().over(
        Window.partitionBy("kafka_partition").orderBy(desc("kafka_offset"))
    )
    ranked_df = messages.select(
        unix_millis("kafka_timestamp").alias("ms"),
        offset_rank.alias("rank"),
        *PARTITION_OFFSET_COLUMNS,
    )
    tail_df = ranked_df.filter(col("rank") <= _MAX_STAMPS).orderBy(
        "rank", xxhash64(*PARTITION_OFFSET_COLUMNS)
    )
    return [row.ms for row in tail_df.take(_MAX_STAMPS)]


def _estimate_stream_time(timestamps: Sequence[int]) -> int:
    return (
        min(median_low(timestamps), now_ms())
        if len(timestamps) >= _MIN_STAMPS
        else _MIN_STREAM_TIME_MS
    )
