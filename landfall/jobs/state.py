"""Maintain the latest row per key, with write cost proportional to the changes rather than the state size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from landfall.functions.names import select_named
from landfall.operators.dedup import keep_latest
from landfall.operators.lookups import prefilter_by_key_hash
from landfall.sinks import Table
from landfall.spec import LINEAGE_COLUMNS

# Table properties: the row count after the last compaction, and rows appended since. Only used to trigger compaction.
COMPACTED_ROWS_PROPERTY = "landfall.state.folded-rows"
APPENDED_ROWS_PROPERTY = "landfall.state.appended-rows"


@dataclass(frozen=True)
class KeyedState:
    """An unpartitioned merge-on-read table in which the latest version by ``order`` is the current row for each key.

    Changes are appended and deduplicated on read, so they may be late, out of order or duplicated, and a failed write
    leaves the previous state readable. Superseded versions are removed by compaction whenever the table doubles in
    size, at an amortized cost of at most two rewritten rows per change.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str] = LINEAGE_COLUMNS

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns are pushed down to the scan."""
        return keep_latest(self.table.read(), self.keys, self.order)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``. The result may also include other keys."""
        return keep_latest(
            prefilter_by_key_hash(self.table.read(), keys_df, self.keys),
            self.keys,
            self.order,
        )

    def append(self, changes: DataFrame) -> int:
        """Append the latest change per key without reading the table, and return the number of rows written."""
        return self._write(keep_latest(changes, self.keys, self.order))

    def merge(self, changes: DataFrame, outcome_as: str) -> int:
        """Like ``append``, but write only changes strictly newer than the state, labeled 'inserted' or 'updated'.

        Only the table's key and order columns are read.
        """
        candidates = changes.withColumn("__stored", lit(False))
        if self.table.exists():
            versions = select_named(
                self.table.read(), dict.fromkeys([*self.keys, *self.order])
            )
            existing_df = prefilter_by_key_hash(
                versions, changes, self.keys
            ).withColumn("__stored", lit(True))
            candidates = candidates.unionByName(existing_df, allowMissingColumns=True)
        latest = keep_latest(
            candidates,
            self.keys,
            [*self.order, "__stored"],
            **{"__known": F.max("__stored")},
        )
        outcome = when(col("__known"), "updated").otherwise("inserted")
        return self._write(
            latest.filter("NOT __stored")
            .withColumn(outcome_as, outcome)
            .drop("__stored", "__known")
        )

    def fold(self) -> None:
        """Compact the table by atomically replacing its contents with the latest version per key."""
        self.table.replace_all(self.read())
        self.table.set_properties(
            {
                COMPACTED_ROWS_PROPERTY: self.table.read().count(),
                APPENDED_ROWS_PROPERTY: 0,
            }
        )
        self.table.delete_replaced()

    def _write(self, versions: DataFrame) -> int:
        if self.table.partition_by:
            raise ValueError(f"{self.table.name} must be unpartitioned")
        self.table.prepare(versions.schema)
        observation = Observation()
        properties = self.table.properties()
        self.table.append_clustered(
            self.table.cluster(versions).observe(observation, count("*").alias("n"))
        )
        n_written = observation.get["n"]
        n_compacted = int(properties.get(COMPACTED_ROWS_PROPERTY, 0))
        n_appended = int(properties.get(APPENDED_ROWS_PROPERTY, 0)) + n_written
        if not n_compacted:
            self.table.set_properties({COMPACTED_ROWS_PROPERTY: n_written})
        elif n_appended > n_compacted:
            self.fold()
        else:
            self.table.set_properties({APPENDED_ROWS_PROPERTY: n_appended})
        return n_written
