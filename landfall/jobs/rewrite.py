"""Corrections to a landed table. Each is idempotent and rewrites only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
)

from landfall.functions.names import column, sql_identifier_list, quoted, select_named
from landfall.functions.times import parse_utc
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import decode_json, derive_event_date
from landfall.operators.dedup import keep_earliest
from landfall.operators.lookups import semi_join_on_offsets
from landfall.scratch import broadcast_if_small, materialize
from landfall.sinks import RowCountMismatch, Table
from landfall.sinks.table import Partition
from landfall.spec import LINEAGE_COLUMNS, Field, JobSpec, SpecError

_DEDUP_ORDER = (*LINEAGE_COLUMNS, "processed_at")


def dedup_table(table: Table, keys: Sequence[str]) -> DataFrame:
    """Deduplicate across all partitions, keeping the first ingested copy of the earliest message per key.

    Only the key and lineage columns are shuffled to find duplicate keys and affected partitions. Returns those columns
    for the retained row of each duplicate key, with ``n_removed``. Each partition is replaced atomically, so an
    interrupted run only leaves some duplicates for the next one.
    """
    df, keys = table.read(), list(dict.fromkeys(keys))
    duplicate_keys = materialize(find_duplicate_keys(df, keys, table.partition_by))
    affected_partitions = table.partitions_of(duplicate_keys.select(inline("__losing")))
    retained_versions = duplicate_keys.drop("__losing")
    if affected_partitions:
        key_expr = f"struct({sql_identifier_list(keys)}) AS __key"
        version_expr = f"struct({sql_identifier_list(_DEDUP_ORDER)})"
        lookup = broadcast_if_small(
            retained_versions.selectExpr(key_expr, f"{version_expr} AS __winner")
        )
        joined = (
            df.filter(table.in_partitions(affected_partitions))
            .selectExpr("*", key_expr)
            .join(lookup, "__key", "left")
        )
        unique_df = select_named(joined.filter("__winner IS NULL"), df.columns)
        earliest_df = select_named(
            joined.filter(f"__winner = {version_expr}"), df.columns
        )
        table.replace_partitions(
            unique_df.union(keep_earliest(earliest_df, keys, _DEDUP_ORDER)),
            affected_partitions,
        )
    return retained_versions


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Return each duplicate key with its earliest lineage, ``n_removed``, and the partitions holding its other rows."""
    order_columns = [name for name in _DEDUP_ORDER if name not in keys]
    partition_stats = df.groupBy(
        *map(quoted, keys), struct(*map(quoted, partition_by)).alias("__partition")
    ).agg(F.min(struct(*order_columns)).alias("__first"), count("*").alias("__n"))
    key_stats = partition_stats.groupBy(*map(quoted, keys)).agg(
        sort_array(collect_list(struct("__first", "__partition", "__n"))).alias(
            "__holdings"
        ),
        (F.sum("__n") - 1).alias("n_removed"),
    )
    affected_partitions_expr = (
        "filter(__holdings, (own, i) -> i > 0 OR own.__n > 1).__partition AS __losing"
    )
    lineage_exprs = (
        f"__holdings[0].__first.{name} AS {name}" for name in order_columns
    )
    return key_stats.filter("n_removed > 0").selectExpr(
        *map(quoted, keys), *lineage_exprs, "n_removed", affected_partitions_expr
    )


def roll_back_runs(table: Table, runs: DataFrame) -> list[Partition]:
    """Delete all rows written by ``runs``, identified by ``processed_at``. Returns the rewritten partitions."""
    run_timestamps = broadcast_if_small(runs.select("processed_at").distinct())
    df = table.read()
    affected_partitions = table.partitions_of(
        df.join(run_timestamps, "processed_at", "left_semi")
    )
    table.replace_partitions(
        df.join(run_timestamps, "processed_at", "left_anti"), affected_partitions
    )
    return affected_partitions


def repair_null_timestamps(
    table: Table, messages: DataFrame, spec: JobSpec, patterns: Sequence[str]
) -> DataFrame:
    """Backfill nulls in the spec's ``timestamp_field`` where the source message's value matches one of ``patterns``.

    Only the payloads of rows with a null timestamp are parsed. Returns the partition and offset of the repaired rows.
    """
    field = spec.parsed_field
    if field is None or field == spec.partition_source:
        raise SpecError(
            "a repair needs a timestamp_field that isn't the partition source; reload the dates instead"
        )
    df = table.read()
    null_timestamp_df = df.filter(column(field).isNull())
    raw_timestamp = col("payload")[field]
    repairs = broadcast_if_small(
        decode_json(
            semi_join_on_offsets(messages, null_timestamp_df), [Field(field, "string")]
        )
        .select(
            *PARTITION_OFFSET_COLUMNS,
            coalesce(
                *(parse_utc(raw_timestamp, pattern) for pattern in patterns)
            ).alias("__repair"),
        )
        .dropna()
    )
    affected_partitions = table.partitions_of(
        null_timestamp_df.join(repairs, list(PARTITION_OFFSET_COLUMNS), "left_semi")
    )
    repaired = df.join(repairs, list(PARTITION_OFFSET_COLUMNS), "left").withColumn(
        field, coalesce(column(field), "__repair")
    )
    table.replace_partitions(repaired.drop("__repair"), affected_partitions)
    return repairs.select(*PARTITION_OFFSET_COLUMNS)


def repartition_table(
    df: DataFrame, target: Table, partition_source: str, old_date_as: str | None = None
) -> None:
    """Copy the landed rows in ``df`` to the new table ``target``, deriving ``event_date`` from ``partition_source``.

    Rows are written to a staging table, which is renamed to the target only if its row count matches the source.
    ``old_date_as`` names a column that preserves each row's previous ``event_date``.
    """
    if target.exists():
        raise ValueError(f"{target.name} exists already")
    source_df = (
        df if old_date_as is None else df.withColumn(old_date_as, col("event_date"))
    )
    staging_table = target.under_name(f"{target.name}_draft_{uuid.uuid4().hex[:8]}")
    staging_table.append_evolving(derive_event_date(source_df, partition_source))
    n_copied = staging_table.read().count()
    n_expected = df.count()
    if n_copied != n_expected:
        raise RowCountMismatch(
            f"{staging_table.name} holds {n_copied} rows instead of {n_expected} and is not published"
        )
    staging_table.rename_to(target)
