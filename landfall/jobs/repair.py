"""Repair a corrupted table in place by reconciling it with the Kafka log."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from landfall.functions.names import sql_identifier_list, quoted
from landfall.functions.times import now_ms
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import decode, drop_null_key, has_null_key
from landfall.operators.dedup import keep_earliest
from landfall.operators.lookups import (
    semi_join_on_offsets,
    flag_matching_offsets,
    anti_join_on_offsets,
)
from landfall.scratch import materialize, temporarily_stored
from landfall.sinks import Table
from landfall.spec import JobSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """Counts of changed rows. ``changes`` lists each row's Kafka partition, offset, ``processed_at`` and ``outcome``."""

    n_inserted: int
    n_corrected: int
    n_deleted: int
    changes: DataFrame


def repair_from_log(
    messages: DataFrame, spec: JobSpec, table: Table, journal: Table
) -> RepairResult:
    """Reconcile each row with the message at its Kafka partition and offset, and insert missing events.

    Corrected rows keep their ``processed_at`` and move to the correct date partition. Rows whose message has a null
    primary key are deleted; rows whose message is no longer in the log are retained, as are existing duplicates. Only
    partitions that gain, lose or change a row are rewritten, and the repair is idempotent.

    Partitions are replaced one at a time, so a failure could leave a moved row in both its old and new partition.
    Changes are therefore written to the unpartitioned ``journal`` first, and the next call replays them before it starts.
    """
    if journal.exists():
        _apply_journal(journal, table)
    with temporarily_stored(decode(messages, spec, processed_at=now_ms())) as decoded:
        entries = _build_journal_entries(table.read(), decoded, spec)
    journal.prepare(entries.schema)
    journal.replace_all(entries)
    _apply_journal(journal, table)

    processed_at = coalesce("before", "after")["processed_at"].alias("processed_at")
    changes = entries.filter("outcome != 'kept'").select(
        *PARTITION_OFFSET_COLUMNS, processed_at, "outcome"
    )
    counts = dict(changes.groupBy("outcome").count().collect())
    logger.info("%s: repaired %s: %s", spec.app_name, table.name, counts)
    return RepairResult(
        *(counts.get(outcome, 0) for outcome in ("inserted", "corrected", "deleted")),
        changes,
    )


def _build_journal_entries(
    existing_df: DataFrame, decoded: DataFrame, spec: JobSpec
) -> DataFrame:
    """Return the ``before`` and ``after`` images and ``outcome`` of every row at an affected partition and offset."""
    restored_columns = [name for name in spec.columns if name != "processed_at"]
    row_struct = f"struct({sql_identifier_list(existing_df.columns)})"
    corrected_row = struct(
        *(
            col("truth" if name in restored_columns else "before")[name].alias(name)
            for name in existing_df.columns
        )
    )
    outcome = (
        when(col("is_keyless"), "deleted")
        .when(col("truth").isNull() | (corrected_row == col("before")), "kept")
        .otherwise("corrected")
    )
    expected_df = decoded.select(
        *PARTITION_OFFSET_COLUMNS,
        struct(*map(quoted, restored_columns)).alias("truth"),
        has_null_key(spec.primary_key).alias("is_keyless"),
    )

    def classify_rows(df: DataFrame) -> DataFrame:
        joined = df.selectExpr(
            *PARTITION_OFFSET_COLUMNS, f"{row_struct} AS before"
        ).join(expected_df, list(PARTITION_OFFSET_COLUMNS), "left")
        after_image = when(~col("is_keyless"), corrected_row)
        return joined.select(
            *PARTITION_OFFSET_COLUMNS,
            "before",
            after_image.alias("after"),
            outcome.alias("outcome"),
        )

    valid_df = flag_matching_offsets(
        drop_null_key(decoded, spec.primary_key), existing_df, "__landed"
    )
    events = keep_earliest(
        valid_df,
        spec.dedup_keys or PARTITION_OFFSET_COLUMNS,
        **{"__landed": F.max("__landed")},
    )
    missing_events = existing_df.limit(0).unionByName(
        events.filter("NOT __landed"), allowMissingColumns=True
    )
    inserts = missing_events.selectExpr(
        *PARTITION_OFFSET_COLUMNS,
        "NULL AS before",
        f"{row_struct} AS after",
        "'inserted' AS outcome",
    )
    return materialize(
        classify_rows(
            semi_join_on_offsets(
                existing_df, classify_rows(existing_df).filter("outcome != 'kept'")
            )
        ).union(inserts)
    )


def _apply_journal(journal: Table, table: Table) -> None:
    """Replace the rows at the journaled offsets, then clear the journal. Safe to retry after a partial attempt."""
    entries = journal.read()
    changes = entries.filter("outcome != 'kept'")

    def select_row_image(name: str, df: DataFrame) -> DataFrame:
        return df.filter(col(name).isNotNull()).select(f"{name}.*")

    affected_partitions = table.partitions_of(
        select_row_image("before", changes).union(select_row_image("after", changes))
    )
    if not affected_partitions:
        return
    # Append moved rows to their new partition before removing them from the old one, so readers never miss them.
    is_same_partition = " AND ".join(
        [
            "true",
            *(
                f"before.{name} <=> after.{name}"
                for name in map(quoted, table.partition_by)
            ),
        ]
    )
    table.append(
        select_row_image(
            "after",
            changes.filter(f"outcome = 'corrected' AND NOT ({is_same_partition})"),
        )
    )
    table.replace_partitions(
        anti_join_on_offsets(table.read(), entries).union(
            select_row_image("after", entries)
        ),
        affected_partitions,
    )
    journal.replace_all(entries.limit(0))
    journal.delete_replaced()
