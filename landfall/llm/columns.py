"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def document_key() -> Column:
    """Return a join key that distinguishes documents even when their IDs are null or duplicated."""
    return F.struct("doc_id", xxhash64("text").alias("text_hash"))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, which Spark does not guarantee inside array functions."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan (such as running sums or maxima) in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        max_power = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_power), array, scan_step)

    return let(values, scan)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that is not a prefix of any column name in ``df``."""
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix = f"_{prefix}"
    return prefix


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "fields")
    extended_df = df.withColumn(temp_col, struct)
    names = extended_df.schema[temp_col].dataType.names
    return extended_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )
