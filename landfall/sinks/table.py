"""Format-independent base class for target tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit
from pyspark.sql.types import StructField, StructType

from landfall.functions.names import column, quoted, sql_literal
from landfall.session import settings, get_config_bytes

TARGET_FILE_BYTES = 128 * 2**20

# Shuffle data is larger than the same rows in Parquet, so write tasks are sized above the target file size.
SHUFFLE_BYTES_PER_FILE_BYTE = 1.5
MIN_TASK_BYTES = 4 * 2**10

# Use enough shuffle partitions that two large dates rarely collide, which would halve their file sizes. However, tasks
# use the bypass-merge shuffle (writing straight to disk) only up to this many partitions, unless the application raises
# Spark's threshold. Above it, a task buffers all its rows uncompressed: at least one input row group, however large.
BYPASS_MERGE_THRESHOLD = 200
_BYPASS_MERGE_THRESHOLD_CONF = "spark.shuffle.sort.bypassMergeThreshold"

# A skewed date can be split only at map output boundaries, so each scan task reads a fraction of the target file size.
SCAN_TASKS_PER_FILE = 4
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# Concurrent writers (one open file per partition) let a task stream its rows instead of buffering and sorting them.
# Each writer has its own buffers, so a task that reaches this many partitions falls back to sorting the remaining rows.
MAX_OPEN_FILES = 16

# Partition values are stored as strings, which can also represent dates outside Python's supported range.
Partition = tuple[str | None, ...]


class SchemaConflict(ValueError):
    """Raised when the input schema is incompatible with the table schema. The table is left unchanged."""


class Table(ABC):
    """A handle to a catalog table that may not exist yet. If ``location`` is omitted, the catalog chooses one."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        partition_by: Sequence[str] = ("event_date",),
        target_file_bytes: int = TARGET_FILE_BYTES,
    ):
        self.spark = spark
        self.name = name
        self.sql_name = ".".join(map(quoted, name.split(".")))
        self.location = location
        self.partition_by = tuple(partition_by)
        self.target_file_bytes = target_file_bytes

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def read(self) -> DataFrame:
        """Refresh and read the table, so recent writes from other sessions (e.g. a streaming query) are visible."""
        self.spark.catalog.refreshTable(self.sql_name)
        return self.spark.table(self.sql_name)

    def create_statement(self, schema: StructType) -> str:
        """Build the CREATE TABLE statement that ``ensure`` runs if the table does not exist."""
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({_format_columns_ddl(schema.fields)})",
            self._format_clause(),
        ]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        if self.location is not None:
            clauses.append(f"LOCATION {sql_literal(self.location)}")
        return " ".join(clauses)

    def ensure(self, schema: StructType) -> bool:
        """Create the table and its namespace if they do not exist. Return True if the table is new and empty."""
        if self.exists():
            return False
        return self._create(schema)

    def _create(self, schema: StructType) -> bool:
        namespace = ".".join(map(quoted, self.name.split(".")[:-1]))
        if namespace:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        self.spark.sql(self.create_statement(schema))
        return True

    def evolve(self, schema: StructType) -> list[str]:
        """Add any new columns in ``schema`` to the table without rewriting data files, and return their names."""
        new_fields = self._new_columns(schema, self.spark.table(self.sql_name).schema)
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD COLUMNS ({_format_columns_ddl(new_fields)})"
            )
        return [field.name for field in new_fields]

    def prepare(self, schema: StructType) -> bool:
        """Create the table or evolve it to accept ``schema``. Return True if the table is new and empty."""
        is_new = self.ensure(schema)
        if not is_new:
            self.evolve(schema)
        return is_new

    def _new_columns(
        self, schema: StructType, table_schema: StructType
    ) -> list[StructField]:
        table_types = {
            field.name.lower(): field.dataType.simpleString() for field in table_schema
        }
        for field in schema:
            input_type = field.dataType.simpleString()
            if table_types.get(field.name.lower(), input_type) != input_type:
                raise SchemaConflict(
                    f"{self.name}.{field.name} is {table_types[field.name.lower()]}, not {input_type}"
                )
        return [field for field in schema if field.name.lower() not in table_types]

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table's column order by name, filling missing columns with nulls."""
        table_schema = self.spark.table(self.sql_name).schema
        if new_fields := self._new_columns(df.schema, table_schema):
            raise SchemaConflict(f"{self.name} has no column {new_fields[0].name}")
        input_columns = {name.lower() for name in df.columns}
        return df.selectExpr(
            *(
                (
                    quoted(field.name)
                    if field.name.lower() in input_columns
                    else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                )
                for field in table_schema
            )
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for writing, so small partitions produce one file each and large ones are split by size."""
        if not self.partition_by:
            return df.hint("rebalance")
        threshold = int(
            self.spark.conf.get(
                _BYPASS_MERGE_THRESHOLD_CONF, str(BYPASS_MERGE_THRESHOLD)
            )
        )
        n_partitions = max(
            BYPASS_MERGE_THRESHOLD,
            min(threshold, int(self.spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        return df.hint("rebalance", n_partitions, *self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Existing rows and the table schema are unchanged."""
        self.append_clustered(self.cluster(df))

    def append_clustered(self, df: DataFrame) -> None:
        """Append rows that have already been rebalanced by ``cluster``."""
        with self._sized_tasks(df.sparkSession):
            self._insert(self._aligned(df))

    def append_evolving(self, df: DataFrame) -> None:
        """Append with schema evolution, creating the table if needed. New columns are null for existing rows."""
        self.prepare(df.schema)
        self.append(df)

    def _sized_tasks(self, spark: SparkSession) -> AbstractContextManager:
        task_bytes = int(self.target_file_bytes * SHUFFLE_BYTES_PER_FILE_BYTE)
        conf_overrides = {
            "spark.sql.adaptive.enabled": True,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
            # Opening a file has a fixed cost, so even tiny date partitions are worth writing in parallel.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": min(
                MIN_TASK_BYTES, task_bytes
            ),
            "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES,
            _MAX_PARTITION_BYTES_CONF: min(
                ceil(self.target_file_bytes / SCAN_TASKS_PER_FILE),
                get_config_bytes(spark, _MAX_PARTITION_BYTES_CONF),
            ),
        }
        return settings(spark, conf_overrides)

    def partition_key(self) -> Column:
        """Return an array column with each row's ``Partition`` values."""
        values = array(*(column(name).cast("string") for name in self.partition_by))
        return values.cast("array<string>").alias("partition")

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions of ``df``. The result is no larger than the catalog's own partition list."""
        rows = (
            df.select(*map(quoted, self.partition_by))
            .distinct()
            .select(self.partition_key())
            .collect()
        )
        return [tuple(row.partition) for row in rows]

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate for ``partitions`` that uses only partition columns, to allow partition pruning."""
        if len(self.partition_by) != 1:
            return self.partition_key().isin(
                [lit(list(values)).cast("array<string>") for values in partitions]
            )
        partition_col = column(self.partition_by[0])
        predicate = partition_col.cast("string").isin(
            [value for (value,) in partitions if value is not None]
        )
        return (
            predicate | partition_col.isNull() if (None,) in partitions else predicate
        )

    def under_name(self, name: str) -> Table:
        """Return a handle with the same format, location and layout but a different name."""
        return type(self)(
            self.spark, name, self.location, self.partition_by, self.target_file_bytes
        )

    def rename_to(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} RENAME TO {target.sql_name}")

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog. Jobs use these to persist state across restarts."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect())

    def set_properties(self, properties: Mapping[str, object]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} SET TBLPROPERTIES ({format_properties(properties)})"
        )

    @abstractmethod
    def _format_clause(self) -> str:
        """Return the USING clause of the table DDL, including its options."""

    @abstractmethod
    def _insert(self, df: DataFrame) -> None:
        """Append rows that are already clustered and in the table's column order."""

    @abstractmethod
    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``. ``df`` may be read from this table."""

    @abstractmethod
    def replace_all(self, df: DataFrame) -> None:
        """Atomically overwrite an unpartitioned table with ``df``. ``df`` may be read from this table."""

    @abstractmethod
    def delete_replaced(self) -> None:
        """Delete replaced data written by this instance, unless the table format manages its own cleanup."""


def format_properties(properties: Mapping[str, object]) -> str:
    return ", ".join(
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )


def _format_columns_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
