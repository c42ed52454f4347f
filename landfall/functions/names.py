"""SQL quoting helpers, needed because payload field names may contain dots, spaces or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_identifier_list(names: Iterable[str]) -> str:
    """Format ``names`` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def column(name: str) -> Column:
    """Return the top-level column with this exact name. Dots are not treated as nested field access."""
    return col(quoted(name))


def select_named(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select top-level columns by their exact names."""
    return rows.selectExpr(*map(quoted, names))


def sql_literal(value: object) -> str:
    """Format ``value`` as an escaped SQL string literal, or NULL if it is None."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
