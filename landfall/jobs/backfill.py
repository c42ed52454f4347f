"""Backfill jobs that ingest many runs' worth of messages at once, producing the same rows as the individual runs."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from landfall.functions.times import DAY_MS, WINDOW_MS, epoch_ms, timestamp_literal
from landfall.jobs.ingest import RunReport, validate_spec, land
from landfall.messages import TOPIC_PARTITION_COLUMNS
from landfall.operators.decode import decode_keyed_rows
from landfall.operators.dedup import dedup_by_keys
from landfall.operators.log_time import with_window_start
from landfall.operators.offset_ranges import OffsetRanges, get_last_landed_offsets
from landfall.operators.runs import SEGMENT_COLUMNS, RunSegments, is_successful_run
from landfall.scratch import broadcast_if_small, checkpoint_with_metrics
from landfall.sinks import Table, open_table
from landfall.sources import MessageSource, read_topic
from landfall.spec import JobSpec

logger = logging.getLogger(__name__)


def backfill_windows(
    spark: SparkSession,
    source: MessageSource | str,
    spec: JobSpec | str,
    table: Table | str,
    start_ms: int | None,
    end_ms: int | None,
    width_ms: int = WINDOW_MS,
    *,
    store_window: bool = False,
    guarded: bool = False,
) -> RunReport:
    """Backfill [start_ms, end_ms) as consecutive runs of ``width_ms`` would, deduplicating keys within each window.

    Windows are aligned to ``start_ms``, or to the epoch if it is None. With ``store_window``, each row's
    ``window_start`` is also written to the table.
    """
    if width_ms <= 0:
        raise ValueError("the window width must be positive")
    spec = validate_spec(spark, spec)
    windowed_df = with_window_start(
        read_topic(spark, source, spec.topic, start_ms, end_ms), width_ms, start_ms or 0
    )
    extra_columns = ["window_start"] if store_window else []
    return land(
        windowed_df,
        spec,
        open_table(spark, table),
        run=col("window_start"),
        keep=extra_columns,
        guarded=guarded,
    )


def rebuild_from_run_history(
    messages: DataFrame,
    runs: DataFrame,
    spec: JobSpec,
    table: Table,
    *,
    store_run_id: bool = False,
) -> RunReport:
    """Replay the successful ``runs``, using each run's ``started_at`` as its processing time.

    A message read by two runs is ingested twice, and a message that no run read is skipped.
    """
    segments = RunSegments(
        messages, runs.filter(is_successful_run() & (col("topic") == spec.topic))
    )
    segment_runs = broadcast_if_small(
        segments.readers().select(*SEGMENT_COLUMNS, "run_id", "started_at")
    )
    run_messages = segments.messages().join(segment_runs, list(SEGMENT_COLUMNS))
    extra_columns = ["run_id"] if store_run_id else []
    return land(
        run_messages,
        spec,
        table,
        run=col("run_id"),
        keep=extra_columns,
        processed_at=col("started_at"),
    )


def recover_missed_windows(
    messages: DataFrame,
    runs: DataFrame,
    spec: JobSpec,
    table: Table,
    recovery_log: Table,
    *,
    until_ms: int | None = None,
    store_window: bool = False,
) -> RunReport:
    """Ingest, per window, the messages that no successful run read, and record their ranges in ``recovery_log``.

    Ranges in ``recovery_log`` (an unpartitioned table) count as processed, so recovery is idempotent. Messages
    already in the table are skipped, in case an earlier attempt failed before writing the log. On a live topic,
    set ``until_ms`` to leave ranges that end after it to future runs.
    """
    processed_ranges = runs.filter(is_successful_run()).select(
        "topic", "start_ts_ms", "end_ts_ms"
    )
    if recovery_log.exists():
        processed_ranges = processed_ranges.unionByName(recovery_log.read())
    segments = RunSegments(
        messages, processed_ranges.filter(col("topic") == spec.topic)
    )
    missed_segments = segments.segments().join(
        segments.readers(), list(SEGMENT_COLUMNS), "left_anti"
    )
    if until_ms is not None:
        missed_segments = missed_segments.filter(col("segment_end_ms") <= until_ms)
    missed_segments = broadcast_if_small(missed_segments)

    missed_messages = segments.messages().join(
        missed_segments, list(SEGMENT_COLUMNS), "left_semi"
    )
    missed_messages = missed_messages.withColumn(
        "window_start", segments.window_start()
    )
    extra_columns = ["window_start"] if store_window else []
    report = land(
        missed_messages,
        spec,
        table,
        run=col("window_start"),
        keep=extra_columns,
        guarded=True,
    )
    recovery_log.append_evolving(
        missed_segments.selectExpr(
            "topic", "segment_ms AS start_ts_ms", "segment_end_ms AS end_ts_ms"
        )
    )
    return report


@dataclass(frozen=True)
class ResumeResult:
    """Result of a resumed run. ``positions`` holds the ``start_offset`` of each non-empty ``kafka_partition``."""

    report: RunReport
    positions: DataFrame


def resume_from_table(
    messages: DataFrame, spec: JobSpec, table: Table, *, processed_at: int | None = None
) -> ResumeResult:
    """Resume ingestion after the table's highest offset in each Kafka partition, using only the table as state.

    Assumes all earlier offsets have been ingested. If an append to a Parquet table may have failed after writing
    only some date partitions, first repeat that run with ``guarded=True``.
    """
    existing_df = table.read() if table.exists() else messages.limit(0)
    start_offsets, metrics = checkpoint_with_metrics(
        messages.groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(F.min("kafka_offset").alias("first_retained"))
        .join(get_last_landed_offsets(existing_df), "kafka_partition", "left")
        .selectExpr(
            *TOPIC_PARTITION_COLUMNS,
            "coalesce(last_landed + 1, first_retained) AS start_offset",
        ),
        n_partitions=count("*"),
    )
    logger.info(
        "%s: resuming %d partitions from %s",
        spec.app_name,
        metrics["n_partitions"],
        table.name,
    )
    ranges = start_offsets.selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "start_offset AS from_offset",
        "bigint(NULL) AS until_offset",
    )
    return ResumeResult(
        land(
            OffsetRanges(ranges).select(messages),
            spec,
            table,
            processed_at=processed_at,
        ),
        start_offsets,
    )


def reload_dates(
    messages: DataFrame, spec: JobSpec, table: Table, dates: Collection[date]
) -> None:
    """Overwrite the partitions for ``dates`` by reprocessing all their messages in one run, including late arrivals.

    Deduplication spans the selected dates only. A partition with no resulting rows is emptied.
    """
    if not dates:
        return
    if spec.is_dated_by_stamp:
        kafka_ts = col("kafka_timestamp")
        messages = messages.filter(
            (kafka_ts >= timestamp_literal(epoch_ms(min(dates))))
            & (kafka_ts < timestamp_literal(epoch_ms(max(dates)) + DAY_MS))
        )
    partitions = [(day.isoformat(),) for day in dates]
    deduped_df = dedup_by_keys(
        decode_keyed_rows(messages, spec).filter(table.in_partitions(partitions)),
        spec.dedup_keys,
    )
    table.prepare(deduped_df.schema)
    table.replace_partitions(deduped_df, partitions)
