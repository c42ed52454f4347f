"""Deduplicate to one complete row per key. Null keys compare equal, and the result is independent of input order.

Uses aggregation rather than window ranking to handle skew: partial aggregation emits one row per key from each task,
so a hot key with a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from landfall.functions.names import sql_identifier_list, quoted
from landfall.spec import LINEAGE_COLUMNS


def keep_earliest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LINEAGE_COLUMNS,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), plus ``aggregates`` computed over all rows for that key."""
    return _select_row_per_key(rows, keys, order, "min", aggregates)


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LINEAGE_COLUMNS,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order``, plus ``aggregates`` computed over all rows for that key."""
    return _select_row_per_key(rows, keys, order, "max", aggregates)


def dedup_by_keys(
    rows: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the earliest message per key, or all rows if ``keys`` is empty. ``count_as`` names an optional message count column."""
    if not keys:
        return (
            rows if count_as is None else rows.withColumn(count_as, lit(1).cast("long"))
        )
    return keep_earliest(
        rows, keys, **({} if count_as is None else {count_as: count("*")})
    )


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Literal["min", "max"],
    aggregates: dict[str, Column],
) -> DataFrame:
    keys = list(dict.fromkeys(keys))
    columns = [name for name in rows.columns if name not in aggregates]
    value_columns = [
        name for name in dict.fromkeys([*order, *columns]) if name not in keys
    ]
    # The aggregation sorts by its grouping keys. A leading hash short-circuits most comparisons, even for ids with a common prefix.
    aggregated = rows.groupBy(
        expr(f"xxhash64({sql_identifier_list(keys)})"), *map(quoted, keys)
    ).agg(
        expr(f"{agg_func}(struct({sql_identifier_list(value_columns)})) AS __row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.selectExpr(
        *(
            quoted(name) if name in keys else f"__row.{quoted(name)}"
            for name in columns
        ),
        *map(quoted, aggregates),
    )
