"""Dataset folder access, the standard job specs for its topics, and the bounds of the week it covers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.functions.times import epoch_ms
from landfall.operators.decode import decode
from landfall.operators.runs import RUN_SCHEMA
from landfall.scratch import create_scratch_folder
from landfall.sinks import ParquetTable
from landfall.sources import ArchivedLog
from landfall.sources.lake import Lake
from landfall.sources.specs import read_job_configs
from landfall.spec import Field, JobSpec
from landfall.storage import OwnedFolder

WEEK_START_MS = epoch_ms("2024-05-13")
WEEK_END_MS = epoch_ms("2024-05-20")
MAINTENANCE_MS = epoch_ms("2024-05-20 03:00")

ORDER_SPEC = JobSpec(
    app_name="land-order-events",
    topic="order-events",
    table="raw.order_events",
    fields=(
        Field("order_id", "string", nullable=False),
        Field("user_id", "long"),
        Field("event_type", "string"),
        Field("amount", "decimal(12,2)"),
        Field("status", "string"),
        Field("ordered_at", "string"),
    ),
    primary_key="order_id",
    dedup_keys=("order_id", "event_type"),
    timestamp_field="ordered_at",
)
NEW_ORDER_FIELDS = (Field("currency", "string"), Field("discount", "decimal(12,2)"))

ACTIVITY_SPEC = JobSpec(
    app_name="land-app-activity",
    topic="app-activity",
    table="raw.app_activity",
    fields=(
        Field("event_id", "long", nullable=False),
        Field("user_id", "long"),
        Field("action", "string"),
        Field("occurred_at", "string"),
        Field("props", "string"),
    ),
    primary_key="event_id",
    dedup_keys=("event_id",),
    timestamp_field="occurred_at",
    timestamp_format="yyyy/MM/dd HH:mm:ss.SSSXXX",
    partition_source="occurred_at",
)

DEVICE_SPEC = JobSpec(
    app_name="land-device-readings",
    topic="device-readings",
    table="raw.device_readings",
    fields=(
        Field("device_id", "string", nullable=False),
        Field("seq", "long"),
        Field("uptime_s", "integer"),
        Field("rssi", "short"),
        Field("battery", "byte"),
        Field("temperature", "double"),
        Field("humidity", "float"),
        Field("online", "boolean"),
        Field("measured_at", "timestamp"),
        Field("calibrated_on", "date"),
        Field("frame", "binary"),
        Field("energy_kwh", "decimal(10,3)"),
    ),
    primary_key="device_id",
    dedup_keys=("device_id", "seq"),
    partition_source="measured_at",
)

PROFILE_SPEC = JobSpec(
    app_name="land-user-profiles",
    topic="user-profiles",
    table="raw.user_profiles",
    fields=(Field("id", "string", nullable=False), Field("name", "string")),
)

STANDARD_SPECS = (ORDER_SPEC, ACTIVITY_SPEC, DEVICE_SPEC, PROFILE_SPEC)

LANDED_ORDER_SCHEMA = (
    "order_id string, user_id bigint, event_type string, amount decimal(12,2), status string, ordered_at timestamp, "
    "kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint, event_date date, processed_at timestamp"
)


class Dataset:
    """The Parquet tables in a dataset folder, plus scratch space for run output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = ArchivedLog(spark, f"{folder}/topic_log.parquet")

    def order_messages(self) -> DataFrame:
        return self.log.read(ORDER_SPEC.topic)

    def runs(self) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(
            f"{self.folder}/batch_runs.parquet"
        )

    def landed_orders(self) -> DataFrame:
        return self.spark.read.schema(LANDED_ORDER_SCHEMA).parquet(
            f"{self.folder}/landed_orders.parquet"
        )

    def landed_week(self) -> DataFrame:
        return self.spark.read.schema(LANDED_ORDER_SCHEMA).parquet(
            f"{self.folder}/landed_week.parquet"
        )

    def job_configs(self) -> dict[int, str]:
        return read_job_configs(self.spark, f"{self.folder}/job_specs.parquet")

    def lake(self) -> Lake:
        return Lake.read(self.spark, self.folder)

    @cached_property
    def scratch(self) -> OwnedFolder:
        return create_scratch_folder(self.spark)

    def new_table(
        self, name: str, partition_by: Sequence[str] = ("event_date",)
    ) -> ParquetTable:
        """Return a handle to a uniquely named scratch table that doesn't exist yet."""
        unique_name = f"{name}_{uuid.uuid4().hex[:12]}"
        return ParquetTable(
            self.spark, unique_name, self.scratch / unique_name, partition_by
        )

    def order_table(self) -> ParquetTable:
        """Create a scratch copy of the order table as of the start of the week."""
        table = self.new_table("orders")
        table.append_evolving(self.landed_orders())
        return table

    def read_back(
        self, table: ParquetTable, spec: JobSpec, **extra_column_types: str
    ) -> DataFrame:
        """Read a table's landed columns plus the given extra columns.

        A run without messages creates no table or columns, so a missing table is read as empty and missing extra
        columns as null.
        """
        df = table.read() if table.exists() else decode(self.log.read().limit(0), spec)
        null_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in extra_column_types.items()
            if name not in df.columns
        }
        return df.withColumns(null_columns).select(
            *get_landed_columns(spec), *extra_column_types
        )


def get_landed_columns(spec: JobSpec) -> list[str]:
    """Return the spec's columns except ``processed_at``, which varies between runs."""
    return [name for name in spec.columns if name != "processed_at"]
