"""Reports that compare the message log with the schedule and run history."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from landfall.functions.names import quoted
from landfall.functions.payloads import payload_bytes
from landfall.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    WINDOW_MS,
    bucket_ms,
    floor_to,
    time_sequence_ms,
)
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import decode, drop_null_key, has_null_key
from landfall.operators.log_time import with_window_start
from landfall.operators.runs import SEGMENT_COLUMNS, RunSegments, is_successful_run
from landfall.spec import JobSpec


def compute_stage_counts(
    messages: DataFrame,
    spec: JobSpec,
    start_ms: int,
    end_ms: int,
    width_ms: int = WINDOW_MS,
) -> DataFrame:
    """Count the rows each window's run would read, drop and write, without writing anything.

    Returns one row per scheduled window in [start_ms, end_ms), plus any other window that contains messages.
    """
    windowed = with_window_start(messages, width_ms, start_ms).withColumnRenamed(
        "window_start", "__window"
    )
    decoded = decode(windowed, spec.narrowed(*spec.key_columns), keep=["__window"])
    is_key_null = has_null_key(spec.primary_key)
    dedup_key = when(
        ~is_key_null, struct(*map(quoted, spec.dedup_keys or PARTITION_OFFSET_COLUMNS))
    )
    counts = decoded.groupBy(col("__window").alias("window_start")).agg(
        count("*").alias("n_read"),
        count_if(is_key_null).alias("n_null_key"),
        count_distinct(dedup_key).alias("n_written"),
    )
    schedule = messages.sparkSession.range(start_ms, end_ms, width_ms, 1)
    return (
        schedule.select(timestamp_millis("id").alias("window_start"))
        .join(counts, "window_start", "full")
        .fillna(0)
        .selectExpr(
            "window_start",
            "n_read",
            "n_null_key",
            "n_read - n_null_key - n_written AS n_duplicate",
            "n_written",
            "n_read = 0 AS is_empty",
        )
    )


def compare_run_intervals(
    messages: DataFrame, spec: JobSpec, intervals_minutes: Sequence[int]
) -> DataFrame:
    """Simulate ingesting a topic at each run interval. Longer intervals give larger runs but remove more duplicates.

    ``n_runs`` counts the runs that write rows, and ``n_repeats`` counts the rows whose key an earlier run already
    wrote. Keys are shuffled once for all intervals: a key is written again whenever its previous message falls in an
    earlier run.
    """
    step_ms = math.gcd(*intervals_minutes) * MINUTE_MS
    dedup_keys = [quoted(name) for name in spec.dedup_keys or PARTITION_OFFSET_COLUMNS]
    decoded = decode(
        with_window_start(messages, step_ms),
        spec.narrowed(*spec.key_columns),
        keep=["window_start"],
    )
    key_window = Window.partitionBy(xxhash64(*dedup_keys), *dedup_keys).orderBy(
        "step_ms"
    )
    return (
        drop_null_key(decoded, spec.primary_key)
        .select(*dedup_keys, unix_millis("window_start").alias("step_ms"))
        .distinct()
        .withColumn("previous_ms", lag("step_ms").over(key_window))
        .groupBy("step_ms", "previous_ms")
        .agg(count("*").alias("n"))
        .withColumn("interval_minutes", explode(lit(sorted(set(intervals_minutes)))))
        .withColumn(
            "run_ms", expr(f"step_ms - pmod(step_ms, interval_minutes * {MINUTE_MS}L)")
        )
        .filter("previous_ms IS NULL OR previous_ms < run_ms")
        .groupBy("interval_minutes", "run_ms")
        .agg(
            F.sum("n").alias("n_written"),
            expr("sum(IF(previous_ms IS NULL, 0, n)) AS n_repeats"),
        )
        .groupBy("interval_minutes")
        .agg(
            count("*").alias("n_runs"),
            F.sum("n_written").alias("n_written"),
            F.sum("n_repeats").alias("n_repeats"),
            F.max("n_written").alias("largest_run"),
        )
    )


def compute_run_coverage(
    messages: DataFrame, runs: DataFrame, width_ms: int = WINDOW_MS
) -> DataFrame:
    """Count the messages read by no successful run, and those read by more than one, per topic and window.

    ``n_attempted`` counts the unread messages covered by a failed or unfinished run.
    """
    segments = RunSegments(messages, runs, width_ms)
    read_counts = (
        segments.readers()
        .groupBy(*SEGMENT_COLUMNS)
        .agg(count_if(is_successful_run()).alias("reads"), count("*").alias("runs"))
    )
    return (
        segments.messages()
        .groupBy(*SEGMENT_COLUMNS)
        .agg(count("*").alias("n"))
        .join(read_counts, list(SEGMENT_COLUMNS), "left")
        .fillna(0)
        .groupBy("topic", segments.window_start().alias("window_start"))
        .agg(
            F.sum("n").alias("n_messages"),
            expr("sum(IF(reads = 0, n, 0)) AS n_unread"),
            expr("sum(IF(reads > 1, n, 0)) AS n_read_again"),
            expr("sum(IF(reads = 0 AND runs > 0, n, 0)) AS n_attempted"),
        )
    )


def compute_landing_backlog(
    messages: DataFrame,
    runs: DataFrame,
    first_ms: int,
    last_ms: int,
    step_ms: int = HOUR_MS,
) -> DataFrame:
    """Compute the ingestion backlog per topic and ``as_of`` time, from ``first_ms`` to ``last_ms`` inclusive.

    A message is pending from the first ``as_of`` after its Kafka timestamp to the last one before a successful run
    that read it ended. Messages are pre-aggregated by that range, so only the totals are exploded across it.
    """
    segments = RunSegments(
        messages, runs.filter(is_successful_run() & col("ended_at").isNotNull())
    )
    last_pending_ms = unix_millis(F.min("ended_at") - expr("INTERVAL 1 MICROSECOND"))
    ingested_segments = (
        segments.readers()
        .groupBy(*SEGMENT_COLUMNS)
        .agg(floor_to(last_pending_ms, step_ms, first_ms).alias("until_ms"))
    )
    from_ms = greatest(
        bucket_ms("kafka_timestamp", step_ms, first_ms) + step_ms, lit(first_ms)
    )
    backlog_aggs = [
        F.sum("n_waiting").alias("n_waiting"),
        F.sum("waiting_bytes").alias("waiting_bytes"),
        F.min("oldest_waiting").alias("oldest_waiting"),
    ]
    backlog = (
        segments.messages()
        .groupBy(*SEGMENT_COLUMNS, from_ms.alias("from_ms"))
        .agg(
            count("*").alias("n_waiting"),
            F.sum(payload_bytes("msg_value")).alias("waiting_bytes"),
            F.min("kafka_timestamp").alias("oldest_waiting"),
        )
        .join(ingested_segments, list(SEGMENT_COLUMNS), "left")
        .withColumn("until_ms", least("until_ms", lit(last_ms)))
        .filter("from_ms <= until_ms")
        .withColumn("as_of", explode(sequence("from_ms", "until_ms", lit(step_ms))))
        .groupBy("topic", "as_of")
        .agg(*backlog_aggs)
    )
    return (
        segments.topics()
        .withColumn("as_of", explode(time_sequence_ms(first_ms, last_ms + 1, step_ms)))
        .join(backlog, ["topic", "as_of"], "left")
        .fillna(0)
        .withColumn("as_of", timestamp_millis("as_of"))
    )


def fit_run_duration(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration in seconds on message count for each topic's successful runs."""
    successful_runs = runs.filter(is_successful_run() & col("ended_at").isNotNull())
    segments = RunSegments(messages, successful_runs)
    counts_by_segment = segments.messages().groupBy(*SEGMENT_COLUMNS).count()
    counts_by_run = (
        segments.readers()
        .join(counts_by_segment, list(SEGMENT_COLUMNS))
        .groupBy("run_id")
        .agg(F.sum("count").alias("n"))
    )
    x = coalesce("n", lit(0))
    y = (unix_micros("ended_at") - unix_micros("started_at")) / 1e6
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return (
        successful_runs.join(counts_by_run, "run_id", "left")
        .groupBy("topic")
        .agg(
            count("*").alias("n_runs"),
            when(x_varies, regr_intercept(y, x)).alias("fixed_seconds"),
            when(x_varies, regr_slope(y, x)).alias("seconds_per_message"),
            when(x_varies & y_varies, regr_r2(y, x)).alias("r_squared"),
        )
    )
