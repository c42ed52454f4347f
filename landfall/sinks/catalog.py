"""Tables managed by a catalog plugin, which provides its own format and commits each write atomically."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from landfall.functions.names import column
from landfall.sinks.table import Partition, Table


class CatalogTable(Table):
    """A table named ``catalog.namespace.table``, created in the catalog's default format."""

    def _format_clause(self) -> str:
        return ""

    def _insert(self, df: DataFrame) -> None:
        df.writeTo(self.sql_name).append()

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        if partitions:
            partition_filter = reduce(
                or_, (self._equals(df, partition) for partition in partitions)
            )
            self._aligned(df.filter(partition_filter)).writeTo(self.sql_name).overwrite(
                partition_filter
            )

    def _equals(self, df: DataFrame, partition: Partition) -> Column:
        """Build a partition predicate. Overwrites accept only simple comparisons with literals of the column's type."""
        predicates = (
            (
                column(name).isNull()
                if value is None
                else column(name) == lit(value).cast(df.schema[name].dataType)
            )
            for name, value in zip(self.partition_by, partition)
        )
        return reduce(and_, predicates)

    def replace_all(self, df: DataFrame) -> None:
        self._aligned(df).writeTo(self.sql_name).overwrite(lit(True))

    def delete_replaced(self) -> None:
        """No-op: older snapshots reference the replaced files until those snapshots expire."""
