"""Incrementally maintain a summary of an ingested table from its newly appended rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from landfall.functions.names import column, quoted
from landfall.jobs.state import KeyedState
from landfall.operators.lookups import prefilter_by_key_hash
from landfall.scratch import temporarily_stored
from landfall.sinks import Table
from landfall.spec import LINEAGE_COLUMNS

# Summary table properties: the processing-time watermark, and the refresh currently in progress.
WATERMARK_PROPERTY = "landfall.totals.position-us"
UPDATE_STARTED_PROPERTY = "landfall.totals.begun"


@dataclass(frozen=True)
class RunningTotals:
    """Maintains the event count and sum of ``amount``, grouped by ``by``, in the unpartitioned ``summary`` table.

    Events in ``source`` are deduplicated on ``event_keys``, keeping the earliest message as it was first ingested, so
    a late-arriving row may move an event to another group. Each append to ``source`` must be complete before a refresh
    reads it, and must have a later ``processed_at`` than the rows already counted.
    """

    source: Table
    summary: Table
    event_keys: Sequence[str]
    by: str
    amount: str

    @property
    def _state(self) -> KeyedState:
        return KeyedState(self.summary, [self.by], ["position"])

    def read(self) -> DataFrame:
        """Return each non-empty group's ``n_events``, ``amount_sum`` and ``changed_in`` (last refresh to change it)."""
        return (
            self._state.read()
            .filter("n_events > 0")
            .select(column(self.by), "n_events", "amount_sum", "changed_in")
        )

    def refresh(self, refresh_id: int) -> int:
        """Aggregate the rows appended since the last refresh and return the number of groups written.

        A refresh records its range before writing, and each group records the range it already includes. An interrupted
        refresh is therefore completed by the next one without double counting.
        """
        df = self.source.read()
        agg_exprs = (
            "0L AS n_events",
            "0L AS n_amounts",
            f"sum({quoted(self.amount)}) AS amount_sum",
            "0 AS changed_in",
        )
        self.summary.ensure(
            df.groupBy(column(self.by))
            .agg(*map(expr, [*agg_exprs, "0L AS position"]))
            .schema
        )
        properties = self.summary.properties()
        n_written = 0
        watermark, pending = (
            json.loads(properties.get(name, "null"))
            for name in (WATERMARK_PROPERTY, UPDATE_STARTED_PROPERTY)
        )
        if pending is not None:
            n_written = self._advance(df, watermark, *pending)
            watermark = pending[0]
        (new_watermark,) = (
            df.filter(~_is_within_watermark(watermark))
            .agg(unix_micros(F.max("processed_at")))
            .first()
        )
        return (
            n_written
            if new_watermark is None
            else n_written + self._advance(df, watermark, new_watermark, refresh_id)
        )

    def _advance(
        self, df: DataFrame, watermark: int | None, new_watermark: int, refresh_id: int
    ) -> int:
        self.summary.set_properties(
            {UPDATE_STARTED_PROPERTY: json.dumps([new_watermark, refresh_id])}
        )
        new_df = df.filter(
            ~_is_within_watermark(watermark) & _is_within_watermark(new_watermark)
        )
        old_df = (
            df.limit(0)
            if watermark is None
            else prefilter_by_key_hash(
                df.filter(_is_within_watermark(watermark)), new_df, self.event_keys
            )
        )
        with temporarily_stored(self._differences(old_df, new_df)) as deltas:
            n_written = self._state.append(
                self._totals(deltas, new_watermark, refresh_id)
            )
        self.summary.set_properties(
            {WATERMARK_PROPERTY: new_watermark, UPDATE_STARTED_PROPERTY: "null"}
        )
        return n_written

    def _differences(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Compute per-group deltas: add new rows that survive deduplication and retract the old rows they replace."""
        row = struct(
            *LINEAGE_COLUMNS,
            "processed_at",
            column(self.by).alias("group"),
            column(self.amount).alias("amount"),
        )
        combined_df = old_df.withColumn("__is_old", lit(True)).union(
            new_df.withColumn("__is_old", lit(False))
        )
        events = combined_df.groupBy(*map(quoted, self.event_keys)).agg(
            F.min(when(col("__is_old"), row)).alias("__before"),
            F.min(row).alias("__after"),
        )
        changes = events.filter("NOT __before <=> __after").selectExpr(
            "stack(2, 1, __after, -1, __before) AS (sign, row)"
        )
        return (
            changes.dropna()
            .groupBy(col("row.group").alias(self.by))
            .agg(
                expr("sum(sign) AS more_events"),
                expr("sum(IF(row.amount IS NULL, 0, sign)) AS more_amounts"),
                expr("sum(IF(sign > 0, row.amount, -row.amount)) AS more_sum"),
            )
        )

    def _totals(
        self, deltas: DataFrame, new_watermark: int, refresh_id: int
    ) -> DataFrame:
        """Return updated totals for each changed group that does not already include this range."""
        sum_type = deltas.schema["more_sum"].dataType.simpleString()
        join_condition = column(self.by).eqNullSafe(col("was")[self.by])
        current_totals = self._state.lookup(deltas).select(struct("*").alias("was"))
        nonzero_deltas = deltas.filter(
            "more_events != 0 OR more_amounts != 0 OR more_sum != 0"
        )
        pending_deltas = nonzero_deltas.join(
            current_totals, join_condition, "left"
        ).filter(f"NOT was.position <=> {new_watermark}L")
        sum_expr = (
            f"CAST(coalesce(was.amount_sum, 0) + coalesce(more_sum, 0) AS {sum_type})"
        )
        return pending_deltas.selectExpr(
            quoted(self.by),
            "coalesce(was.n_events, 0) + more_events AS n_events",
            "coalesce(was.n_amounts, 0) + more_amounts AS n_amounts",
            f"IF(n_amounts > 0, {sum_expr}, NULL) AS amount_sum",
            f"IF(more_events = 0 AND amount_sum <=> was.amount_sum, was.changed_in, {refresh_id}) AS changed_in",
            f"{new_watermark}L AS position",
        )


def _is_within_watermark(watermark: int | None) -> Column:
    return (
        lit(False)
        if watermark is None
        else col("processed_at") <= timestamp_micros(lit(watermark))
    )
