"""Snappy-compressed Parquet tables in the session catalog.

Data is never overwritten in place. New files are written to a staging folder, then the catalog location is updated
one partition at a time. If the job is interrupted, each partition is either entirely old or entirely new.
Read these tables through the catalog rather than by path, and allow only one writer per table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from landfall import storage
from landfall.files import copy_files, data_files
from landfall.functions.names import quoted, sql_literal
from landfall.functions.paths import from_uri
from landfall.functions.times import now_ms
from landfall.sinks.ledger import Ledger
from landfall.sinks.table import Partition, Table
from landfall.storage import OwnedFolder

_REWRITES_FOLDER = "_rewrites"
_FILE_PREFIX_CONF = "mapreduce.output.basename"
_FILE_STATS_EXPRS = (
    "count(*) AS n_files",
    "sum(size_bytes) AS total_bytes",
    "max(size_bytes) AS max_file_bytes",
)

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class RowCountMismatch(RuntimeError):
    """Raised when rewritten files fail row count validation. The files are not published."""


class ParquetTable(Table):
    """A Parquet table that depends only on Spark. Each instance tracks the folders it created and deletes only those."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._own_root: OwnedFolder | None = None
        self._own_staged: dict[str, OwnedFolder] = {}
        self._own_replaced: dict[str, tuple[OwnedFolder, int]] = {}

    def _format_clause(self) -> str:
        return "USING parquet OPTIONS (compression 'snappy')"

    def _create(self, schema: StructType) -> bool:
        """Create the table, recovering any existing partitions at its location.

        A location with rewrites is rejected, because only the original catalog knows which files are live.
        """
        location_exists = self.location is not None and storage.exists(
            self.spark, self.location
        )
        if location_exists and storage.exists(
            self.spark, f"{self.location}/{_REWRITES_FOLDER}"
        ):
            raise ValueError(
                f"{self.location} holds a rewritten table, which only its own catalog can read"
            )
        if self.location is not None:
            self._own_root = (
                None if location_exists else OwnedFolder(self.spark, self.location)
            )
            self.location = storage.qualify_path(self.spark, self.location)
        super()._create(schema)
        if location_exists and self.partition_by:
            self.spark.catalog.recoverPartitions(self.sql_name)
        return not location_exists

    def _insert(self, df: DataFrame) -> None:
        with self._recorded_write() as prefix:
            statement = f"INSERT INTO {self.sql_name} WITH ('{_FILE_PREFIX_CONF}' = '{prefix}') TABLE {{rows}}"
            df.sparkSession.sql(statement, rows=df)

    @contextmanager
    def _recorded_write(self) -> Iterator[str]:
        """Yield a unique file name prefix and record it in the ledger once the write succeeds.

        Files that predate the ledger are also recorded as committed.
        """
        ledger = self.ledger()
        prefix = f"part-{uuid.uuid4()}"
        if not ledger.exists():
            ledger.note_committed(
                unquote(uri.rpartition("/")[2]) for uri in self.read().inputFiles()
            )
        yield prefix
        ledger.note_committed([prefix])

    def ledger(self) -> Ledger:
        return Ledger(self.spark, self.root())

    def root(self) -> str:
        """Return the root folder that contains all of the table's files."""
        if self._own_root is not None:
            return self._own_root.path
        details = dict(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name}")
            .drop("comment")
            .collect()
        )
        return re.sub(f"/{_REWRITES_FOLDER}/[0-9a-f]+$", "", details["Location"])

    def files(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """List the live data files in the folders of ``partitions``, or of all partitions by default.

        Returns the partition columns, ``file_path`` and ``size_bytes``.
        """
        table_schema = self.spark.table(self.sql_name).schema
        partition_cols = []
        for level, name in enumerate(
            self.partition_by, start=-len(self.partition_by) - 1
        ):
            raw_value = F.expr(
                f"nullif(substring_index(split_part(file_path, '/', {level}), '=', -1), '{_NULL_PARTITION_VALUE}')"
            )
            partition_cols.append(
                from_uri(raw_value).cast(table_schema[name].dataType).alias(name)
            )
        return data_files(self.spark, self._live_folders(partitions).values()).select(
            *partition_cols, "*"
        )

    def partition_sizes(self, **aggregates: Column) -> DataFrame:
        """Return ``n_rows``, ``n_files``, ``total_bytes``, ``max_file_bytes`` and ``aggregates`` per partition."""
        partition_cols = list(map(quoted, self.partition_by))
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        row_stats = (
            self.read()
            .groupBy(*partition_cols)
            .agg(count("*").alias("n_rows"), *agg_exprs)
        )
        file_stats = (
            self.files()
            .groupBy(self.partition_key())
            .agg(*map(F.expr, _FILE_STATS_EXPRS))
        )
        joined_df = row_stats.withColumn("partition", self.partition_key()).join(
            file_stats, "partition"
        )
        return joined_df.select(
            *partition_cols, "n_rows", *file_stats.columns[1:], *aggregates
        )

    def row_counts(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df`` per partition. For a Parquet scan, this reads only the file footers."""
        counts_df = (
            df.groupBy(*map(quoted, self.partition_by))
            .count()
            .select(self.partition_key(), "count")
        )
        return {tuple(partition): n_rows for partition, n_rows in counts_df.collect()}

    def replace_all(self, df: DataFrame) -> None:
        if self.partition_by:
            raise ValueError(f"{self.name} is partitioned; use replace_partitions")
        self.replace_clustered(self.cluster(df), [()])

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        if partitions:
            self.replace_clustered(
                self.cluster(df.filter(self.in_partitions(partitions))), partitions
            )

    def replace_clustered(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        expected_rows: Mapping[Partition, int] | None = None,
        retained_files: DataFrame | None = None,
        replaced_at_ms: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with already clustered rows.

        Args:
            expected_rows: row counts per partition. If given, nothing is published unless they match.
            retained_files: live files of those partitions to copy unchanged alongside ``df``.
            replaced_at_ms: start of the retention period for the replaced files. Defaults to now.
        """
        staging = self._stage(df)
        old_folders = self._live_folders(partitions)
        new_folders = {
            partition: "/".join([staging.path, *self._folder_names(partition)])
            for partition in partitions
        }
        for path in new_folders.values():
            storage.make_folder(self.spark, path)
        if retained_files is not None:
            copy_files(retained_files, staging.path, len(self.partition_by))
        if expected_rows is not None:
            counts = self.row_counts(
                self.spark.read.schema(df.schema).parquet(
                    storage.literal_path(staging.path)
                )
            )
            if counts != expected_rows:
                raise RowCountMismatch(
                    f"{self.name}: rewrote {counts} rows, expected {expected_rows}"
                )

        replaced_at_ms = now_ms() if replaced_at_ms is None else replaced_at_ms
        self.ledger().note_replaced(old_folders.values(), replaced_at_ms)
        for partition, path in new_folders.items():
            if partition in old_folders:
                self._note_replaced(old_folders[partition], replaced_at_ms)
            self._point_at(partition, path)

    def _stage(self, df: DataFrame) -> OwnedFolder:
        staging = OwnedFolder(
            self.spark, f"{self.root()}/{_REWRITES_FOLDER}/{uuid.uuid4().hex}"
        )
        self._own_staged[staging.path] = staging
        with self._sized_tasks(df.sparkSession), self._recorded_write() as prefix:
            writer = (
                self._aligned(df)
                .write.mode("append")
                .partitionBy(list(self.partition_by))
            )
            writer.option(_FILE_PREFIX_CONF, prefix).parquet(
                staging.path, compression="snappy"
            )
        return staging

    def _folder_names(self, partition: Partition) -> list[str]:
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return list(
            map(catalog_utils.getPartitionPathString, self.partition_by, partition)
        )

    def _live_folders(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, str]:
        """Map each of ``partitions`` (all by default) to its current folder, omitting those without files."""
        df = (
            self.read()
            if partitions is None
            else self.read().filter(self.in_partitions(partitions))
        )
        uris = {uri.rpartition("/")[0] for uri in df.inputFiles()}
        paths = (unquote(uri).replace(":///", ":/", 1) for uri in uris)
        return {self._partition_in(path): path for path in paths}

    def _partition_in(self, folder: str) -> Partition:
        match = re.search(
            "".join(["/[^/=]+=([^/]*)"] * len(self.partition_by)) + "$", folder
        )
        if match is None:
            raise ValueError(
                f"{self.name}: the folder {folder} is not named after its partition"
            )
        return tuple(
            None if value == _NULL_PARTITION_VALUE else unquote(value)
            for value in match.groups()
        )

    def _point_at(self, partition: Partition, path: str) -> None:
        partition_spec = (
            f"{quoted(name)} = {sql_literal(value)}"
            for name, value in zip(self.partition_by, partition)
        )
        clause = f"PARTITION ({', '.join(partition_spec)})" if partition else ""
        try:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} {clause} SET LOCATION {sql_literal(path)}"
            )
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_NOT_FOUND":
                raise
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD {clause} LOCATION {sql_literal(path)}"
            )

    def _note_replaced(self, path: str, replaced_at_ms: int) -> None:
        """Mark a folder that is about to be replaced for later cleanup, if this instance created it."""
        owner = self._own_staged.get(
            path.rsplit("/", len(self.partition_by))[0], self._own_root
        )
        if owner is not None and owner.holds(path) and path != self.root():
            self._own_replaced[path] = owner, replaced_at_ms

    def delete_replaced(self, until_ms: int | None = None) -> None:
        """Delete folders this instance created and later replaced, optionally only those replaced up to ``until_ms``.

        Replaced files from earlier applications are not deleted; use ``find_unreferenced_files`` to list them.
        """
        expired = [
            path
            for path, (_, replaced_at_ms) in self._own_replaced.items()
            if until_ms is None or replaced_at_ms <= until_ms
        ]
        # A folder marked as replaced is still live if the write was interrupted just before the catalog update.
        live_folders = (
            self._live_folders(set(map(self._partition_in, expired))) if expired else {}
        )
        for path in set(expired) - set(live_folders.values()):
            self._own_replaced.pop(path)[0].remove(path)
