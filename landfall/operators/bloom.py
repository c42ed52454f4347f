"""A Bloom filter stored as a table so that it can scale beyond one machine.

All bits for a key are in one 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler, 2007), so building takes
one aggregation and probing takes one equi-join. At four keys per word, the false positive rate is about 0.4%.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from landfall.functions.bits import single_bit
from landfall.functions.names import column, quoted

KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6


def _hash(keys: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    return xxhash64(
        lit(seed), *map(column, keys), *(column(key).isNull() for key in keys)
    )


def _word_index(keys: Sequence[str], n_words: int) -> Column:
    return pmod(_hash(keys, seed=1), lit(n_words))


def _with_mask(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bits = (
        single_bit(shiftright("__hash", 6 * index).bitwiseAND(63))
        for index in range(BITS_SET_PER_KEY)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return df.withColumn("__hash", _hash(keys, seed=2)).withColumn("__mask", mask)


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on ``keys`` with columns ``word``, ``bits`` and ``n_words``. Stores about three bytes per key."""
    n_keys = df.agg(approx_count_distinct(_hash(keys, seed=1))).first()[0]
    n_words = n_keys // KEYS_PER_WORD + 1
    return (
        _with_mask(df, keys)
        .groupBy(_word_index(keys, n_words).alias("word"))
        .agg(bit_or("__mask").alias("bits"))
        .withColumn("n_words", lit(n_words).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false if the key is definitely not in ``bloom_filter``. Key types must match the filter's."""
    header = bloom_filter.select("n_words").first()
    mask = col("__mask")
    return (
        _with_mask(df, keys)
        .withColumn("__word", _word_index(keys, header.n_words if header else 1))
        .join(
            bloom_filter.selectExpr("word AS __word", "bits AS __bits"),
            "__word",
            "left",
        )
        .select(
            *map(quoted, df.columns),
            mask.eqNullSafe(mask.bitwiseAND(col("__bits"))).alias(output_col),
        )
    )
