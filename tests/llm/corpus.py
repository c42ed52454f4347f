"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.session import create_config_df

# Inputs every operator must handle: null, empty, whitespace-only, single-character and non-BMP Unicode text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Ünï ÇÖDÉ 𝒳 😀\u00a0İ ß",
    "1234 ?!",
]

SYLLABLES = {
    "north": ["ka", "ku", "kk", "tä", "ty", "yö", "nen", "ssa"],
    "south": ["la", "lo", "mi", "ro", "ño", "ra", "mo", "dé"],
    "east": ["жа", "ши", "ко", "ва", "ст", "ны", "ло", "ре"],
}


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns declared in the ``extra_schema`` DDL string."""
    return create_config_df(
        spark,
        list(rows),
        "doc_id long, text string" + (f", {extra_schema}" if extra_schema else ""),
    )


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns, plus one with a dot in its name."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in [*names, "a.b"]))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_query(folder: str, statement: str, *tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
