"""Queries for file sizing, maintenance planning and lake audits, as of the night after the dataset's week ends."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from landfall.functions.payloads import payload_bytes
from landfall.functions.times import epoch_ms
from landfall.jobs import compact, ingest
from landfall.operators import ancestry
from landfall.operators.decode import derive_event_date
from landfall.plans import compaction, expiry, nightly, orphans
from landfall.queries.dataset import ACTIVITY_SPEC, MAINTENANCE_MS, Dataset
from landfall.queries.shared_sql import (
    ACTIVITY_ROWS_CTE,
    MAINTENANCE_TIME,
    MESSAGES_CTE,
    OBJECTS_CTE,
    first_row_per_key,
    strip_scheme,
    to_utc,
)
from landfall.reports import lake
from landfall.session import create_config_df
from landfall.sources.archive import to_archive_schema


def write_sized_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full log to a date-partitioned table in files of about 128 MiB and return per-partition statistics."""
    dataset = Dataset(spark, folder)
    table = dataset.new_table("messages")
    compact.write_sized_files(
        to_archive_schema(derive_event_date(dataset.log.read())), table
    )
    partition_stats = table.partition_sizes(
        payload_bytes=F.sum(payload_bytes("msg_value"))
    )
    return partition_stats.select(
        "event_date",
        "n_rows",
        "payload_bytes",
        "n_files",
        "total_bytes",
        "max_file_bytes",
    )


MESSAGES_PER_DATE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT message_date AS event_date, count(*) AS n_rows,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes
FROM messages GROUP BY ALL
"""


def ingest_and_maintain(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the activity topic in three runs, compact and clean up after each, and return per-partition statistics."""
    dataset = Dataset(spark, folder)
    table = dataset.new_table("activity")
    for start_ms, end_ms in pairwise(
        [None, epoch_ms("2024-05-15 03:00"), epoch_ms("2024-05-18 03:00"), None]
    ):
        ingest.ingest_window(
            spark, dataset.log, ACTIVITY_SPEC, start_ms, end_ms, table=table
        )
        if table.exists():
            compact.compact_files(table)
            table.delete_replaced()
    if not table.exists():
        schema = "event_date date, n_rows bigint, n_events bigint, n_runs bigint, n_files bigint, total_bytes bigint"
        return create_config_df(spark, [], schema)
    partition_stats = table.partition_sizes(
        n_events=count_distinct("event_id"), n_runs=count_distinct("processed_at")
    )
    return partition_stats.select(
        "event_date", "n_rows", "n_events", "n_runs", "n_files", "total_bytes"
    )


THREE_ACTIVITY_RUNS_SQL = f"""
WITH {MESSAGES_CTE}, {ACTIVITY_ROWS_CTE},
landed AS (
    SELECT event_date, event_id, [log_time >= '2024-05-15 03:00:00', log_time >= '2024-05-18 03:00:00'] AS run
    FROM activity_rows WHERE event_id IS NOT NULL {first_row_per_key("run, event_id")}
)
SELECT event_date, count(*) AS n_rows, count(DISTINCT event_id) AS n_events, count(DISTINCT run) AS n_runs
FROM landed GROUP BY ALL
"""

_EXPIRED = f"""
expired AS (
    SELECT table_id, snapshot_id, {to_utc("committed_at")} AS committed_at FROM table_snapshots s
    WHERE {to_utc("s.committed_at")} < {MAINTENANCE_TIME} - INTERVAL 7 DAY
      AND NOT EXISTS (FROM lake_tables WHERE current_snapshot_id = snapshot_id)
),
freeing AS (
    SELECT DISTINCT expired.*, file_path FROM expired JOIN snapshot_files USING (snapshot_id)
    WHERE file_path NOT IN (SELECT file_path FROM snapshot_files ANTI JOIN expired USING (snapshot_id))
)"""


def expire_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return snapshots past the seven-day retention period and the files they free, and write the remaining metadata."""
    dataset = Dataset(spark, folder)
    return expiry.expire_snapshots(
        dataset.lake(), MAINTENANCE_MS, dataset.scratch / "after_expiry"
    )


EXPIRE_SNAPSHOTS_SQL = f"""
WITH {_EXPIRED},
owners AS (SELECT snapshot_id, file_path FROM freeing {first_row_per_key("file_path", "committed_at DESC, snapshot_id DESC")})
SELECT expired.*, file_path, size_bytes
FROM expired LEFT JOIN owners USING (snapshot_id) LEFT JOIN data_files USING (file_path)
"""


def orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find objects in each table's data directory that are over three days old and not referenced by any snapshot."""
    return orphans.find_orphan_files(Dataset(spark, folder).lake(), MAINTENANCE_MS)


ORPHAN_FILES_SQL = f"""
WITH {OBJECTS_CTE}
SELECT table_id, objects.*
FROM objects JOIN lake_tables ON starts_with(plain_path, rtrim({strip_scheme("data_location")}, '/') || '/')
WHERE modified_at < {MAINTENANCE_TIME} - INTERVAL 3 DAY
  AND plain_path NOT IN (SELECT {strip_scheme("file_path")} FROM snapshot_files)
"""


def plan_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the small live files of each table and date to rewrite groups of at most 128 MiB."""
    return compaction.plan_compaction(Dataset(spark, folder).lake())


COMPACTION_CANDIDATES_SQL = """
SELECT t.table_id, event_date, file_path, size_bytes
FROM lake_tables t JOIN (SELECT DISTINCT * FROM snapshot_files) ON snapshot_id = current_snapshot_id
     JOIN data_files USING (file_path)
WHERE size_bytes < 134217728
QUALIFY count(*) OVER (PARTITION BY t.table_id, event_date) >= 2
"""


def daily_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nightly plan for compaction, snapshot expiry and orphan removal, and return per-table totals."""
    dataset = Dataset(spark, folder)
    lake_metadata = dataset.lake()
    return nightly.plan_maintenance(
        lake_metadata, dataset.scratch / "plan", MAINTENANCE_MS
    ).summary(lake_metadata)


DAILY_MAINTENANCE_SQL = f"""
WITH {_EXPIRED},
entries AS (
    SELECT table_id, 'compact' AS task, size_bytes FROM ({COMPACTION_CANDIDATES_SQL})
    UNION ALL SELECT table_id, 'expire', 0 FROM expired
    UNION ALL SELECT f.table_id, 'free', size_bytes
              FROM (SELECT DISTINCT table_id, file_path FROM freeing) f JOIN data_files USING (file_path)
    UNION ALL SELECT table_id, 'orphan', size_bytes FROM ({ORPHAN_FILES_SQL})
)
SELECT table_id,
       count(*) FILTER (task = 'compact') AS n_compact_files,
       CAST(coalesce(sum(size_bytes) FILTER (task = 'compact'), 0) AS BIGINT) AS compact_bytes,
       count(*) FILTER (task = 'expire') AS n_expired_snapshots,
       count(*) FILTER (task = 'free') AS n_freed_files,
       CAST(coalesce(sum(size_bytes) FILTER (task = 'free'), 0) AS BIGINT) AS freed_bytes,
       count(*) FILTER (task = 'orphan') AS n_orphans,
       CAST(coalesce(sum(size_bytes) FILTER (task = 'orphan'), 0) AS BIGINT) AS orphan_bytes
FROM lake_tables LEFT JOIN entries USING (table_id) GROUP BY table_id
"""


def apply_maintenance_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan nightly maintenance, apply snapshot expiry to the metadata, and return the objects eligible for deletion."""
    dataset = Dataset(spark, folder)
    lake_metadata = dataset.lake()
    plan = nightly.plan_maintenance(
        lake_metadata, dataset.scratch / "plan", MAINTENANCE_MS
    )
    _, deletions = nightly.apply_cleanup(
        lake_metadata, plan, dataset.scratch / "applied"
    )
    return deletions


APPLY_MAINTENANCE_PLAN_SQL = f"""
WITH {_EXPIRED}
(SELECT {strip_scheme("file_path")} AS plain_path FROM freeing UNION SELECT plain_path FROM ({ORPHAN_FILES_SQL}))
EXCEPT SELECT {strip_scheme("file_path")} FROM snapshot_files ANTI JOIN expired USING (snapshot_id)
"""


def missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files referenced by a snapshot that are missing from storage or have a size mismatch."""
    return lake.missing_files(Dataset(spark, folder).lake())


MISSING_FILES_SQL = f"""
WITH {OBJECTS_CTE},
needed AS (
    SELECT file_path, count(DISTINCT snapshot_id) AS n_snapshots,
           bool_or(EXISTS (FROM lake_tables WHERE current_snapshot_id = snapshot_id)) AS is_current
    FROM snapshot_files GROUP BY file_path
)
SELECT file_path, CASE WHEN o.size_bytes IS NULL THEN 'missing' ELSE 'size_differs' END AS problem,
       d.size_bytes AS expected_bytes, o.size_bytes AS stored_bytes, n_snapshots, is_current
FROM needed LEFT JOIN data_files d USING (file_path) LEFT JOIN objects o ON plain_path = {strip_scheme("file_path")}
WHERE o.size_bytes IS NULL OR o.size_bytes <> d.size_bytes
"""


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commit's added and removed file counts and its net change in records."""
    return lake.compute_snapshot_changes(Dataset(spark, folder).lake())


SNAPSHOT_CHANGES_SQL = """
WITH own AS (SELECT snapshot_id, file_path FROM snapshot_files),
inherited AS (
    SELECT s.snapshot_id, file_path FROM table_snapshots s JOIN snapshot_files f ON f.snapshot_id = s.parent_id
),
changes AS (
    SELECT *, 1 AS sign FROM (FROM own EXCEPT FROM inherited)
    UNION ALL
    SELECT *, -1 FROM (FROM inherited EXCEPT FROM own)
),
sums AS (
    SELECT snapshot_id, count(*) FILTER (sign = 1) AS n_added, count(*) FILTER (sign = -1) AS n_removed,
           CAST(coalesce(sum(sign * record_count), 0) AS BIGINT) AS record_change
    FROM table_snapshots LEFT JOIN changes USING (snapshot_id) LEFT JOIN data_files USING (file_path)
    WHERE parent_id IS NULL OR parent_id IN (SELECT snapshot_id FROM table_snapshots)
    GROUP BY snapshot_id
)
SELECT snapshot_id, table_id, commit_kind,
       (SELECT count(DISTINCT file_path) FROM own WHERE own.snapshot_id = s.snapshot_id) AS n_files,
       n_added, n_removed, record_change
FROM table_snapshots s LEFT JOIN sums USING (snapshot_id)
"""


def snapshot_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's distance from its table's current snapshot, or its branch point after a rollback."""
    lake_metadata = Dataset(spark, folder).lake()
    return ancestry.snapshot_ancestry(
        lake_metadata.lake_tables, lake_metadata.table_snapshots
    )


def retention_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the snapshots, files and bytes each table would keep with 0, 1, 3, 7 and 14 days of retention."""
    return lake.compare_retention_periods(Dataset(spark, folder).lake(), MAINTENANCE_MS)


RETENTION_TRADEOFF_SQL = f"""
WITH periods AS (SELECT table_id, current_snapshot_id, unnest([0, 1, 3, 7, 14]) AS retention_days FROM lake_tables),
kept AS (
    SELECT table_id, retention_days, snapshot_id FROM periods JOIN table_snapshots USING (table_id)
    WHERE snapshot_id = current_snapshot_id OR {to_utc("committed_at")} >= {MAINTENANCE_TIME} - to_days(retention_days)
),
entries AS (
    FROM kept
    UNION ALL BY NAME
    SELECT DISTINCT kept.table_id, retention_days, file_path, size_bytes
    FROM kept JOIN snapshot_files USING (snapshot_id) LEFT JOIN data_files USING (file_path)
)
SELECT table_id, retention_days, count(snapshot_id) AS n_snapshots, count(file_path) AS n_files,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS kept_bytes
FROM periods LEFT JOIN entries USING (table_id, retention_days) GROUP BY table_id, retention_days
"""


def fit_file_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each table's bytes per record and the number of records per 128 MiB file."""
    return lake.fit_file_size(Dataset(spark, folder).lake().data_files)


FIT_FILE_SIZE_SQL = """
SELECT table_id, count(*) AS n_files,
       CASE WHEN count(DISTINCT record_count) > 1 THEN regr_intercept(size_bytes, record_count) END AS overhead_bytes,
       CASE WHEN count(DISTINCT record_count) > 1 THEN regr_slope(size_bytes, record_count) END AS bytes_per_record,
       CASE WHEN bytes_per_record > 0 THEN (134217728 - overhead_bytes) / bytes_per_record END AS records_per_file
FROM data_files GROUP BY table_id
"""
