"""Landfall: ingests JSON message logs into typed, date-partitioned tables and maintains those tables."""

from landfall.jobs.backfill import backfill_windows
from landfall.jobs.compact import compact_files
from landfall.jobs.ingest import RunReport, ingest_window, land
from landfall.jobs.maintenance import run_nightly_maintenance
from landfall.jobs.topics import ingest_topics
from landfall.sinks import IcebergTable, ParquetTable, Table, open_table
from landfall.sources import ArchivedLog, KafkaLog, read_topic
from landfall.spec import Field, JobSpec, SpecError
from landfall.streaming.ingest import ingest_incremental

__all__ = [
    "ArchivedLog",
    "Field",
    "IcebergTable",
    "JobSpec",
    "KafkaLog",
    "ParquetTable",
    "RunReport",
    "SpecError",
    "Table",
    "backfill_windows",
    "compact_files",
    "ingest_incremental",
    "ingest_topics",
    "ingest_window",
    "land",
    "open_table",
    "read_topic",
    "run_nightly_maintenance",
]
