"""Decode messages into typed rows. All steps are narrow transformations (no shuffles or actions) and never raise on bad values."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    explode_outer,
    lit,
    timestamp_millis,
    try_validate_utf8,
    unix_date,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampType

from landfall.functions.names import column, quoted, select_named
from landfall.functions.payloads import select_declared_fields, parse_payload
from landfall.functions.times import DAY_MS, timestamp_literal, parse_utc, utc_date
from landfall.spec import DEFAULT_TIMESTAMP_FORMAT, LINEAGE_COLUMNS, Field, JobSpec

logger = logging.getLogger(__name__)


def payload_text(messages: DataFrame) -> DataFrame:
    """Add ``payload_text``: the payload as a string, or null for tombstones and invalid UTF-8."""
    return messages.withColumn(
        "payload_text", try_validate_utf8(col("msg_value").cast("string"))
    )


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a one-row generator so that downstream filters reuse it instead of recomputing it."""
    return rows.select("*", explode(array(value)).alias(name))


def decode_json(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``payload``: a struct of the declared fields, or null if the message cannot be parsed."""
    parsed = messages.select(
        "*", explode_outer(parse_payload(col("msg_value"), fields)).alias("payload")
    )
    return parsed.withColumn("payload", select_declared_fields(col("payload"), fields))


def attach_lineage(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``payload``, the lineage columns and the columns in ``keep``."""
    return select_named(messages, ["payload", *LINEAGE_COLUMNS, *keep])


def flatten_payload(rows: DataFrame) -> DataFrame:
    """Flatten ``payload`` into top-level columns, placed first and in their declared order."""
    return rows.selectExpr(
        "payload.*", *(quoted(name) for name in rows.columns if name != "payload")
    )


def as_timestamp(value: Column, data_type: DataType, pattern: str) -> Column:
    """Convert ``value`` to a timestamp. Timestamps and dates convert directly; strings and numbers must match ``pattern``."""
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, DateType):
        return timestamp_millis(unix_date(value).cast("long") * DAY_MS)
    return parse_utc(value.cast("string"), pattern)


def parse_timestamp(
    rows: DataFrame, field: str | None, pattern: str = DEFAULT_TIMESTAMP_FORMAT
) -> DataFrame:
    """Replace ``field`` with its parsed timestamp, or null if parsing fails. No-op if ``field`` is None."""
    if field is None:
        return rows
    return rows.withColumn(
        field, as_timestamp(column(field), rows.schema[field].dataType, pattern)
    )


def derive_event_date(rows: DataFrame, source: str = "kafka_timestamp") -> DataFrame:
    """Set ``event_date`` to the UTC date of ``source``, a timestamp, date or ISO string column. Nulls are preserved.

    Numeric values are ambiguous and produce null. Declare epoch-second fields as timestamps instead.
    """
    data_type = rows.schema[source].dataType if source in rows.columns else None
    if isinstance(data_type, TimestampType):
        event_date = utc_date(column(source))
    elif isinstance(data_type, (DateType, StringType)):
        event_date = column(source).try_cast("date")
    else:
        logger.warning(
            "partition source %r holds no dates, so every event_date will be null",
            source,
        )
        event_date = lit(None).cast("date")
    return rows.withColumn("event_date", event_date)


def stamp_processed_at(rows: DataFrame, at: int | Column | None = None) -> DataFrame:
    """Add ``processed_at`` from ``at`` (epoch milliseconds or a column), defaulting to the query start time."""
    if at is None:
        at = current_timestamp()
    return rows.withColumn(
        "processed_at", timestamp_literal(at) if isinstance(at, int) else at
    )


def has_null_key(key: str | None) -> Column:
    """Check whether the primary key is null. Empty strings are valid keys. Always false if ``key`` is None."""
    return lit(False) if key is None else column(key).isNull()


def drop_null_key(rows: DataFrame, key: str | None) -> DataFrame:
    """Drop rows with a null primary key. No-op if ``key`` is None."""
    return rows.filter(~has_null_key(key))


def decode(
    messages: DataFrame,
    spec: JobSpec,
    *,
    processed_at: int | Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each message into one row with the spec's output columns, followed by the message columns in ``keep``."""
    return to_typed_rows(
        decode_json(messages, spec.fields), spec, processed_at=processed_at, keep=keep
    )


def to_typed_rows(
    parsed: DataFrame,
    spec: JobSpec,
    *,
    processed_at: int | Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the steps of ``decode`` that follow ``decode_json``, for callers that repair ``payload`` in between."""
    return (
        parsed.transform(attach_lineage, keep)
        .transform(flatten_payload)
        .transform(parse_timestamp, spec.parsed_field, spec.timestamp_format)
        .transform(stamp_processed_at, processed_at)
        .transform(derive_event_date, spec.partition_source)
        .transform(select_named, [*spec.columns, *keep])
    )


def decode_keyed_rows(
    messages: DataFrame, spec: JobSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode messages and drop rows with a null primary key."""
    return drop_null_key(decode(messages, spec, keep=keep), spec.primary_key)
