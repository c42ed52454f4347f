"""Ingestion job: decode messages, drop null primary keys, keep the earliest row per dedup key, and append."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, xxhash64

from landfall.functions.names import quoted, select_named
from landfall.functions.times import now_ms, parse_utc
from landfall.operators.decode import decode, decode_keyed_rows, stamp_processed_at
from landfall.operators.dedup import dedup_by_keys, keep_earliest
from landfall.operators.lookups import (
    MessageBounds,
    flag_matching_offsets,
    filter_to_message_bounds,
)
from landfall.reports.offsets import OffsetCount, OffsetLosses, count_offsets
from landfall.sinks import Table, open_table
from landfall.sources import KafkaLog, MessageSource, open_source
from landfall.spec import DEFAULT_TIMESTAMP_FORMAT, LINEAGE_COLUMNS, JobSpec, SpecError

logger = logging.getLogger(__name__)

# Helper columns kept until the write: the row's run ID and processing time, the number of messages it represents,
# whether its primary key is null, and whether it already exists in the table.
_RUN = "__run"
_RUN_TIME = "__run_time"
_MESSAGES = "__messages"
_KEYLESS = "__keyless"
_HELD = "__held"

_IS_WRITTEN = f"NOT {_KEYLESS} AND NOT {_HELD}"
_COUNTS = {
    "n_read": f"sum({_MESSAGES})",
    "n_null_key": f"sum(IF({_KEYLESS}, {_MESSAGES}, 0))",
    "n_duplicate": f"sum(IF({_KEYLESS}, 0, {_MESSAGES} - 1))",
    "n_skipped": f"count_if(NOT {_KEYLESS} AND {_HELD})",
    "n_written": f"count_if({_IS_WRITTEN})",
}


@dataclass(frozen=True)
class RunReport:
    """Message counts for a run: n_read = n_null_key + n_duplicate + n_skipped + n_written.

    ``losses`` reports the offsets missing from an archive source. For live brokers, the Kafka connector logs them.
    """

    n_read: int = 0
    n_null_key: int = 0
    n_duplicate: int = 0
    n_skipped: int = 0
    n_written: int = 0
    losses: OffsetLosses | None = field(default=None, compare=False, repr=False)

    def counts(self) -> dict[str, int]:
        """Return the counts by name, including ``n_lost`` if it is known."""
        loss_counts = {} if self.losses is None else {"n_lost": self.losses.n_lost}
        return {name: getattr(self, name) for name in _COUNTS} | loss_counts


def ingest_window(
    spark: SparkSession,
    source: MessageSource | str,
    spec: JobSpec | str,
    start_ms: int | None,
    end_ms: int | None,
    *,
    topic: str | None = None,
    table: Table | str | None = None,
    guarded: bool = False,
    processed_at: int | None = None,
) -> RunReport:
    """Ingest a topic's messages with a Kafka timestamp in [start_ms, end_ms). Lost offsets only log a warning.

    Args:
        source: live brokers or an archived log; see ``open_source``.
        spec: a job spec or its JSON string. It is validated before any data is read.
        start_ms, end_ms: epoch milliseconds; None means unbounded.
        topic, table: override the values in the spec. The table name determines its format; see ``open_table``.
        guarded: skip messages that are already in the table, making the run idempotent.
        processed_at: fixed processing time for the run, in epoch milliseconds.
    """
    spec = validate_spec(spark, spec)
    source = open_source(spark, source)
    topic = topic or spec.topic
    table = open_table(spark, table or spec.table)
    run_range = RunRange(source, [topic], start_ms, end_ms)
    return run_range.land(
        topic, spec, table, guarded=guarded, processed_at=processed_at
    )


class RunRange:
    """A time range shared by several ``topics``. For an archive source, their offsets are resolved together.

    For an open-ended range, the pass that counts offsets also computes the timestamp bounds needed by guarded runs.
    """

    def __init__(
        self,
        source: MessageSource,
        topics: Collection[str],
        start_ms: int | None,
        end_ms: int | None,
    ):
        self._source = source
        self._bounds = (start_ms, end_ms)
        self._window = (
            None
            if isinstance(source, KafkaLog)
            else source.window(topics, start_ms, end_ms)
        )
        self._counts: dict[str, OffsetCount] = {}
        if self._window is not None:
            min_max_exprs = (
                {}
                if self._window.ranges is None
                else {"stamp": unix_micros("kafka_timestamp")}
            )
            if len(topics) > 1:
                min_max_exprs["file"] = xxhash64("_metadata.file_path")
            self._counts = count_offsets(
                self._window.messages, self._window.ranges, **min_max_exprs
            )

    def mixed_topics(self) -> list[dict[str, int]]:
        """Return the groups of topics found to share archive files, with the message count for each topic.

        Topics stored in the same files have the same min and max file path hash; topics stored separately do not.
        """
        groups = {}
        for topic, count in self._counts.items():
            if "file" in count.extremes:
                groups.setdefault(count.extremes["file"], {})[topic] = count.n_messages
        return [
            topic_counts for topic_counts in groups.values() if len(topic_counts) > 1
        ]

    def archived_messages(self) -> DataFrame:
        """Return the archived messages for all topics, with only the columns needed for ingestion."""
        return self._window.messages.select("topic", *LINEAGE_COLUMNS, "msg_value")

    def land(
        self,
        topic: str,
        spec: JobSpec,
        table: Table,
        staged_messages: DataFrame | None = None,
        **options,
    ) -> RunReport:
        """Ingest one topic, forwarding ``options`` to the module-level ``land``.

        Reads ``staged_messages``, a copy of the topic's ``archived_messages``, if given. The report doesn't depend on it.
        """
        if self._window is None:
            return land(self._source.read(topic, *self._bounds), spec, table, **options)
        window = self._window.of_topic(topic)
        count = self._counts.get(topic, OffsetCount())
        messages = window.messages if staged_messages is None else staged_messages
        bounds = (
            MessageBounds(topic, window.ranges, *count.extremes["stamp"])
            if "stamp" in count.extremes
            else None
        )
        report = land(
            messages, spec, table, is_empty=not count.n_offsets, span=bounds, **options
        )
        if n_lost := count.n_offsets - report.n_read:
            logger.warning(
                "%s: read past %d lost offsets of %s", spec.app_name, n_lost, topic
            )
        return replace(
            report, losses=OffsetLosses(n_lost, window.messages, window.ranges)
        )


def validate_spec(spark: SparkSession, spec: JobSpec | str) -> JobSpec:
    """Parse the spec if it is a JSON string, and validate its timestamp pattern with Spark."""
    if isinstance(spec, str):
        spec = JobSpec.from_json(spec)
    if (
        spec.parsed_field is not None
        and spec.timestamp_format != DEFAULT_TIMESTAMP_FORMAT
    ):
        try:
            spark.sql("VALUES ('')").select(
                parse_utc(col("col1"), spec.timestamp_format)
            ).first()
        except PySparkException as error:
            raise SpecError(
                f"timestamp_format {spec.timestamp_format!r} is not a valid pattern"
            ) from error
    return spec


def skip_empty(messages: DataFrame) -> DataFrame | None:
    """Return ``messages``, or None if it is empty."""
    # take(1) stops at the first non-empty partition, whereas isEmpty runs a task on each and shuffles the results.
    return messages if messages.select().take(1) else None


def clean(messages: DataFrame, spec: JobSpec) -> DataFrame:
    """Decode ``messages``, drop null primary keys and deduplicate, returning the rows a single run would write."""
    return dedup_by_keys(decode_keyed_rows(messages, spec), spec.dedup_keys)


def land(
    messages: DataFrame,
    spec: JobSpec,
    table: Table,
    *,
    run: Column | None = None,
    keep: Sequence[str] = (),
    processed_at: int | Column | None = None,
    guarded: bool = False,
    skip_keys_of: DataFrame | None = None,
    is_empty: bool | None = None,
    span: MessageBounds | None = None,
) -> RunReport:
    """Append the rows that ``clean`` would return to ``table``, creating it or evolving its schema as needed.

    Empty input does not create or modify the table. Payloads are parsed once: counts are carried in helper columns
    and aggregated in the write stage, where executor loss cannot cause a task to be counted twice.

    Args:
        run: expression identifying each message's run, when one call covers several. Deduplication is per run.
        keep: message columns to store alongside the decoded columns.
        processed_at: epoch milliseconds, or an expression that is constant within a run. Defaults to the current time.
        guarded: after deduplication, skip messages whose partition and offset are in the table. Duplicates stay dropped.
        skip_keys_of: after deduplication, skip messages whose dedup key appears in this DataFrame.
        is_empty: whether ``messages`` is empty, if already known.
        span: offset and timestamp bounds of ``messages``, if already known. Saves a guarded run an extra scan.
    """
    if skip_keys_of is not None and (guarded or run is not None or not spec.dedup_keys):
        raise ValueError(
            "skipping known keys is for a single, unguarded run of a spec with dedup_keys"
        )
    if is_empty is None:
        is_empty = skip_empty(messages) is None
    if is_empty:
        logger.info("%s: no messages, so %s is left alone", spec.app_name, table.name)
        return RunReport()

    run_columns = {} if run is None else {_RUN: run}
    if isinstance(processed_at, Column):
        run_columns[_RUN_TIME] = processed_at
        processed_at = col(_RUN_TIME)
    elif processed_at is None:
        processed_at = now_ms()
    decoded = decode(
        messages.withColumns(run_columns),
        spec,
        processed_at=processed_at,
        keep=[*keep, *run_columns],
    )
    columns = [*spec.columns, *keep]

    is_first_run = table.prepare(decoded.drop(*run_columns).schema)

    deduped_df = _deduplicate_with_counts(decoded, spec, skip_keys_of)
    if guarded and not is_first_run:
        existing_df = filter_to_message_bounds(
            table.read(), messages, spec.is_dated_by_stamp, span
        )
        deduped_df = flag_matching_offsets(deduped_df.drop(_HELD), existing_df, _HELD)

    observation = Observation()
    metrics = (F.expr(f"{expr} AS {name}") for name, expr in _COUNTS.items())
    output_df = (
        table.cluster(deduped_df).observe(observation, *metrics).filter(_IS_WRITTEN)
    )
    table.append_clustered(
        select_named(stamp_processed_at(output_df, processed_at), columns)
    )

    report = RunReport(**{name: count or 0 for name, count in observation.get.items()})
    logger.info("%s: landed in %s: %s", spec.app_name, table.name, report)
    if report.n_null_key:
        logger.warning(
            "%s: dropped %d messages without %s",
            spec.app_name,
            report.n_null_key,
            spec.primary_key,
        )
    return report


def _deduplicate_with_counts(
    rows: DataFrame, spec: JobSpec, known: DataFrame | None
) -> DataFrame:
    """Deduplicate and count the messages each row represents. Null primary keys are flagged, not dropped."""
    if "processed_at" not in spec.key_columns:
        # It is added back at write time. Dropping it lets runs in the same application reuse generated code.
        rows = rows.drop("processed_at")
    is_null_key = (
        "false" if spec.primary_key is None else f"{quoted(spec.primary_key)} IS NULL"
    )
    rows = rows.selectExpr(
        "*", f"1 AS {_MESSAGES}", f"{is_null_key} AS {_KEYLESS}", f"false AS {_HELD}"
    )
    if not spec.dedup_keys:
        return rows
    if known is not None:
        # Union existing keys as marker rows with null lineage, which sort before any message. This avoids a join.
        existing_keys = select_named(known, dict.fromkeys(spec.dedup_keys))
        markers = existing_keys.selectExpr(
            "*", f"0 AS {_MESSAGES}", f"false AS {_KEYLESS}", f"true AS {_HELD}"
        )
        rows = rows.unionByName(markers, allowMissingColumns=True)
    scope_columns = [name for name in (_RUN, _KEYLESS) if name in rows.columns]
    deduped_df = keep_earliest(
        rows, [*spec.dedup_keys, *scope_columns], **{_MESSAGES: F.sum(_MESSAGES)}
    )
    return deduped_df.filter(f"{_MESSAGES} > 0")
