"""Match messages to the recorded runs that read them.

A run history has one row per attempt, in ``RUN_SCHEMA``. Bounds may be wide, unaligned, overlapping or reversed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
)

from landfall.functions.times import DAY_MS, WINDOW_MS, bucket_ms, floor_to
from landfall.operators.log_time import TimeBucketIndex
from landfall.scratch import broadcast_if_small

RUN_SCHEMA = (
    "run_id bigint, topic string, start_ts_ms bigint, end_ts_ms bigint, attempt int, run_state string, "
    "started_at timestamp, ended_at timestamp"
)
SEGMENT_COLUMNS = ("topic", "segment_ms")

# No timestamp is this far from the epoch, so bounds beyond it can be clamped without changing what they cover.
_MAX_TIME_BOUND_MS = 10**16

# Runs and segments use the start of the day as a join key. Very long runs use a sentinel that is never a day start.
_LONG_RUN_MS = 100 * DAY_MS
_ANY_DAY = 1


def is_successful_run() -> Column:
    """Return a predicate that is true for runs that wrote their rows successfully."""
    return col("run_state") == "success"


def _clamp_time_bound(bound_col: str) -> Column:
    return least(greatest(bound_col, lit(-_MAX_TIME_BOUND_MS)), lit(_MAX_TIME_BOUND_MS))


class RunSegments:
    """Splits log time into segments at every window start and run boundary.

    A run reads either all of a segment or none of it. Messages can therefore be counted per segment, and only the
    segments are range-joined to the runs. The number of segments depends on the schedule, not on message volume.
    """

    def __init__(self, messages: DataFrame, runs: DataFrame, width_ms: int = WINDOW_MS):
        self._messages = messages
        self._runs = runs
        self._width_ms = width_ms
        self._pieces = broadcast_if_small(self._pieces_of_cut_windows())
        timestamp_ms = unix_millis("kafka_timestamp")
        window_start_ms = bucket_ms("kafka_timestamp", width_ms)
        in_subinterval = (
            (col("topic") == col("piece_topic"))
            & (window_start_ms == col("piece_window"))
            & (timestamp_ms >= col("piece_start"))
            & (timestamp_ms < col("piece_end"))
        )
        self._index = TimeBucketIndex(
            messages.join(self._pieces, in_subinterval, "left"),
            coalesce("piece_start", window_start_ms),
        )

    def _pieces_of_cut_windows(self) -> DataFrame:
        """Return the subintervals of the windows that are split by a run's start or end."""
        window_spec = Window.partitionBy("piece_topic", "piece_window").orderBy(
            "piece_start"
        )
        return (
            self._runs.select(
                "topic",
                explode(
                    array(
                        _clamp_time_bound("start_ts_ms"), _clamp_time_bound("end_ts_ms")
                    )
                ).alias("cut"),
            )
            .withColumn("piece_window", floor_to(col("cut"), self._width_ms))
            .filter(col("cut") != col("piece_window"))
            .select(
                col("topic").alias("piece_topic"),
                "piece_window",
                explode(array("piece_window", "cut")).alias("piece_start"),
            )
            .withColumn(
                "piece_end",
                coalesce(
                    lead("piece_start").over(window_spec),
                    col("piece_window") + self._width_ms,
                ),
            )
            .filter(col("piece_start") < col("piece_end"))
        )

    def messages(self) -> DataFrame:
        """Return the messages with ``segment_ms``, the start of the segment containing their log time."""
        return self._index.attach(self._messages, "segment_ms")

    def window_start(self) -> Column:
        """Return the start of the window containing ``segment_ms``."""
        return timestamp_millis(floor_to(col("segment_ms"), self._width_ms))

    def topics(self) -> DataFrame:
        """Return the distinct topics that have messages."""
        return self._index.slots("segment_ms").select("topic").distinct()

    def segments(self) -> DataFrame:
        """Return the non-empty segments as ``topic``, ``segment_ms`` and ``segment_end_ms``."""
        is_subinterval = (col("topic") == col("piece_topic")) & (
            col("segment_ms") == col("piece_start")
        )
        end_ms = coalesce("piece_end", col("segment_ms") + self._width_ms)
        segments = self._index.slots("segment_ms").join(
            self._pieces, is_subinterval, "left"
        )
        return segments.select(*SEGMENT_COLUMNS, end_ms.alias("segment_end_ms"))

    def readers(self) -> DataFrame:
        """Return one row per run and non-empty segment it reads, with the run's columns and ``segment_ms``.

        The range join is bucketed by day. The rare run that spans months is joined to all segments of its topic.
        """
        start_ms = _clamp_time_bound("start_ts_ms")
        end_ms = _clamp_time_bound("end_ts_ms")
        segment_ms = col("segment_ms")
        run_days = when(end_ms - start_ms > _LONG_RUN_MS, array(lit(_ANY_DAY))).when(
            start_ms < end_ms,
            sequence(floor_to(start_ms, DAY_MS), end_ms - 1, lit(DAY_MS)),
        )
        segments = self._index.slots("segment_ms")
        return (
            segments.withColumn(
                "day", explode(array(floor_to(segment_ms, DAY_MS), lit(_ANY_DAY)))
            )
            .join(self._runs.withColumn("day", explode(run_days)), ["topic", "day"])
            .filter(
                (segment_ms >= col("start_ts_ms")) & (segment_ms < col("end_ts_ms"))
            )
            .drop("day")
        )
