"""Read one offset range per partition, using predicate pushdown to skip files outside the ranges.

Only literal predicates are pushed down, so a join alone would scan a whole archive to find ten minutes of data.
File skipping relies on per-file min/max statistics, so it works best when each file holds a single partition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from copy import copy
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from landfall.functions.names import sql_literal
from landfall.messages import TOPIC_PARTITION_COLUMNS
from landfall.scratch import broadcast_if_small
from landfall.session import create_config_df

# Maximum number of clauses in the scan predicate, which keeps its generated code small enough to compile.
SCAN_CLAUSES = 16

# Maximum number of ranges collected to the driver to build the predicate. Above this, only a join is used.
MAX_LISTED_RANGES = 10_000

_LOWEST_OFFSET = -(2**63)
_HIGHEST_OFFSET = 2**63 - 1


def get_last_landed_offsets(rows: DataFrame) -> DataFrame:
    """Return the highest offset in each ``kafka_partition`` of a landed table, as ``last_landed``."""
    return rows.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("last_landed")
    )


class OffsetRanges:
    """One half-open range ``[from_offset, until_offset)`` per ``topic`` and ``kafka_partition``.

    A null bound means unbounded. The ranges are evaluated once, at construction.
    """

    def __init__(self, ranges: DataFrame):
        closed_ranges = ranges.selectExpr(
            "topic AS range_topic",
            "kafka_partition AS range_partition",
            f"coalesce(from_offset, {_LOWEST_OFFSET}L) AS range_low",
            f"coalesce(until_offset - 1, {_HIGHEST_OFFSET}L) AS range_high",
        )
        self._listed = _collect_ranges_if_small(closed_ranges)
        if self._listed is None:
            self._closed = broadcast_if_small(closed_ranges)
        else:
            self._closed = broadcast(
                create_config_df(
                    ranges.sparkSession, self._listed, closed_ranges.schema.toDDL()
                )
            )

    def of_topic(self, topic: str) -> OffsetRanges:
        """Return the ranges for one topic without rereading the log."""
        topic_ranges = copy(self)
        topic_ranges._closed = self._closed.filter(col("range_topic") == topic)
        if self._listed is None:
            topic_ranges._listed = _collect_ranges_if_small(topic_ranges._closed)
        else:
            topic_ranges._listed = [
                row for row in self._listed if row.range_topic == topic
            ]
        return topic_ranges

    def select(self, messages: DataFrame) -> DataFrame:
        """Filter messages to their partition's offset range, excluding partitions that have no range."""
        if self._listed is None:
            return _semi_join_on_ranges(messages, self._closed)
        candidates = messages.filter(_build_scan_predicate(self._listed))
        return (
            candidates
            if len(self._listed) <= SCAN_CLAUSES
            else _semi_join_on_ranges(candidates, self._closed)
        )

    @property
    def n_offsets(self) -> Counter[str] | None:
        """The number of offsets covered per topic, or None if the ranges weren't collected or any is open-ended."""
        if self._listed is None or any(
            row.range_high == _HIGHEST_OFFSET for row in self._listed
        ):
            return None
        totals = Counter()
        for row in self._listed:
            totals[row.range_topic] += max(row.range_high - row.range_low + 1, 0)
        return totals

    def ends(self) -> DataFrame:
        """Return ``until_offset`` for each partition whose range has an upper bound."""
        bounded_ranges = self._closed.filter(col("range_high") < _HIGHEST_OFFSET)
        return bounded_ranges.selectExpr(
            "range_topic", "range_partition", "range_high + 1"
        ).toDF(*TOPIC_PARTITION_COLUMNS, "until_offset")


def _collect_ranges_if_small(closed_ranges: DataFrame) -> list[Row] | None:
    rows = closed_ranges.take(MAX_LISTED_RANGES + 1)
    return rows if len(rows) <= MAX_LISTED_RANGES else None


def _build_scan_predicate(ranges: Sequence[Row]) -> str:
    """Build a SQL predicate that covers all ranges.

    It is exact for up to ``SCAN_CLAUSES`` ranges. Beyond that, ranges with neighbouring start offsets share a clause,
    so it may match extra rows.
    """
    if not ranges:
        return "false"
    sorted_ranges = sorted(ranges, key=lambda row: row.range_low)
    clauses = []
    for batch in batched(sorted_ranges, math.ceil(len(ranges) / SCAN_CLAUSES)):
        topics, partitions, lower_bounds, upper_bounds = zip(*batch)
        clauses.append(
            f"(kafka_partition IN ({', '.join(map(str, sorted(set(partitions))))})"
            f" AND kafka_offset >= {min(lower_bounds)}L AND kafka_offset <= {max(upper_bounds)}L"
            f" AND topic IN ({', '.join(map(sql_literal, sorted(set(topics))))}))"
        )
    return " OR ".join(clauses)


def _semi_join_on_ranges(messages: DataFrame, closed_ranges: DataFrame) -> DataFrame:
    in_range = expr(
        "topic = range_topic AND kafka_partition = range_partition"
        " AND kafka_offset >= range_low AND kafka_offset <= range_high"
    )
    return messages.join(closed_ranges, in_range, "left_semi")
