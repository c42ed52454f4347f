"""Quarantine messages dropped during ingestion and redrive the recoverable ones."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from landfall.functions.names import quoted
from landfall.functions.payloads import field_value, is_readable
from landfall.jobs.archive import append_raw_messages
from landfall.jobs.ingest import RunReport, land
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import (
    decode,
    decode_json,
    derive_event_date,
    has_null_key,
    to_typed_rows,
)
from landfall.operators.lookups import (
    filter_to_message_bounds,
    with_earliest_lineage,
    anti_join_on_offsets,
)
from landfall.scratch import materialize, temporarily_stored
from landfall.sinks import Table
from landfall.spec import LINEAGE_COLUMNS, JobSpec, SpecError

REASONS = ("tombstone", "unreadable", "null_key", "duplicate")
QUARANTINE_SCHEMA = (
    "topic string, kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint, msg_key binary, "
    "msg_value binary, reason string, kept_partition int, kept_offset bigint, event_date date"
)

_RAW_MESSAGE_COLUMNS = ("msg_key", "msg_value")


def _dedup_key(spec: JobSpec) -> Column:
    """Build the dedup key struct, falling back to Kafka partition and offset if the spec has no dedup keys."""
    key_columns = [
        name
        for name in spec.dedup_keys or PARTITION_OFFSET_COLUMNS
        if name != "processed_at"
    ]
    return struct(*map(quoted, key_columns)).alias("__key")


def land_with_quarantine(
    messages: DataFrame,
    spec: JobSpec,
    table: Table,
    quarantine: Table,
    reasons: Collection[str] = REASONS,
) -> RunReport:
    """Ingest ``messages`` and write the dropped ones, with their raw bytes, to the topic's ``quarantine`` table.

    ``reason`` is the first of ``REASONS`` that applies, and only the given ``reasons`` are quarantined. For a duplicate,
    ``kept_partition`` and ``kept_offset`` identify the retained message. Quarantined rows are derived from the table's
    actual contents, and both writes are idempotent, so a retry completes a run that failed between them.
    """
    is_first_run = quarantine.ensure(StructType.fromDDL(QUARANTINE_SCHEMA))
    report = land(messages, spec, table, guarded=True)
    if not report.n_read:
        return report
    landed = filter_to_message_bounds(table.read(), messages, spec.is_dated_by_stamp)
    dropped = _with_reasons(anti_join_on_offsets(messages, landed), spec).filter(
        col("reason").isin(*reasons)
    )
    if "duplicate" not in reasons:
        append_raw_messages(dropped.drop("__key"), quarantine, guarded=not is_first_run)
        return report
    with temporarily_stored(dropped) as dropped:
        retained_lineage = when(col("reason") == "duplicate", col("earliest"))
        entries = (
            with_earliest_lineage(
                dropped, landed.select(_dedup_key(spec), *LINEAGE_COLUMNS), "__key"
            )
            .withColumns(
                {
                    "kept_partition": retained_lineage["kafka_partition"],
                    "kept_offset": retained_lineage["kafka_offset"],
                }
            )
            .drop("__key", "earliest")
        )
        append_raw_messages(entries, quarantine, guarded=not is_first_run)
    return report


def _with_reasons(dropped: DataFrame, spec: JobSpec) -> DataFrame:
    """Add the quarantine reason and dedup key to each dropped message."""
    payload = col("msg_value")
    reason = (
        when(payload.isNull(), "tombstone")
        .when(~is_readable(payload), "unreadable")
        .when(has_null_key(spec.primary_key), "null_key")
        .otherwise("duplicate")
    )
    decoded = decode(
        dropped, spec.narrowed(*spec.key_columns), keep=_RAW_MESSAGE_COLUMNS
    )
    return decoded.select(
        lit(spec.topic).alias("topic"),
        *LINEAGE_COLUMNS,
        *_RAW_MESSAGE_COLUMNS,
        reason.alias("reason"),
        _dedup_key(spec),
    )


def redrive_quarantine(
    spec: JobSpec, table: Table, quarantine: Table, key_aliases: Sequence[str]
) -> DataFrame:
    """Reprocess quarantined null-key messages whose producer sent the primary key under one of ``key_aliases``.

    Returns each null-key message's partition, offset, key columns and ``outcome``: 'still_bad' if the key is still null,
    'already_landed' if the event is in the table, 'inserted' for an event's earliest message, otherwise 'duplicate'.
    Only 'still_bad' messages stay quarantined. The table is written first, so a failure causes no loss or duplicates.
    """
    quarantined = quarantine.read()
    decoded = _decode_with_aliases(
        quarantined.filter(col("reason") == "null_key"), spec, key_aliases
    )
    table.prepare(decoded.schema)
    is_null_key = has_null_key(spec.primary_key)
    with temporarily_stored(decoded.select("*", _dedup_key(spec))) as decoded:
        # Existing keys are unioned with null lineage, so they sort before any message.
        candidates = decoded.filter(~is_null_key).unionByName(
            table.read().select(_dedup_key(spec)), allowMissingColumns=True
        )
        outcome = (
            when(is_null_key, "still_bad")
            .when(col("earliest.kafka_offset").isNull(), "already_landed")
            .when(col("earliest") == struct(*LINEAGE_COLUMNS), "inserted")
            .otherwise("duplicate")
        )
        classified = materialize(
            with_earliest_lineage(decoded, candidates, "__key").withColumn(
                "__outcome", outcome
            )
        )

    table.append(
        classified.filter("__outcome = 'inserted'").select(*map(quoted, spec.columns))
    )
    resolved = classified.filter("__outcome != 'still_bad'")
    affected_partitions = quarantine.partitions_of(derive_event_date(resolved))
    quarantine.replace_partitions(
        anti_join_on_offsets(quarantined, resolved), affected_partitions
    )
    return classified.select(
        *map(quoted, dict.fromkeys([*PARTITION_OFFSET_COLUMNS, *spec.key_columns])),
        col("__outcome").alias("outcome"),
    )


def _decode_with_aliases(
    messages: DataFrame, spec: JobSpec, key_aliases: Sequence[str]
) -> DataFrame:
    key_field = next(
        (field for field in spec.fields if field.name == spec.primary_key), None
    )
    if key_field is None:
        raise SpecError("a redrive needs a primary_key that is a declared field")
    # Parse each alias separately, since a single struct cannot distinguish field names that differ only in case.
    alias_values = (
        field_value(col("msg_value"), replace(key_field, name=alias))
        for alias in key_aliases
    )
    patched_payload = col("payload").withField(
        quoted(key_field.name), coalesce(col("payload")[key_field.name], *alias_values)
    )
    return to_typed_rows(
        decode_json(messages, spec.fields).withColumn("payload", patched_payload), spec
    )
