"""Bitmap helpers for integer sets, with one word per 32 consecutive values.

Words are stored in 64-bit columns so that arithmetic on them never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    length,
    lit,
    shiftright,
    when,
)

_WORD_SHIFT = 5
WORD_BITS = 1 << _WORD_SHIFT


def single_bit(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def word_index_of(value: Column) -> Column:
    """Return the index of the bitmap word that contains ``value``."""
    return shiftright(value, _WORD_SHIFT)


def bit_mask_of(value: Column) -> Column:
    """Return the bit mask for ``value`` within its word."""
    return single_bit(value.bitwiseAND(WORD_BITS - 1))


def clear_lowest_bit(bits: Column) -> Column:
    """Return ``bits`` with the lowest set bit cleared."""
    return bits.bitwiseAND(bits - 1)


def lowest_set_position(word_index: Column, bits: Column) -> Column:
    """Return the absolute bitmap position of a word's lowest set bit, or null if no bit is set."""
    return when(
        bits != 0, word_index * WORD_BITS + bit_count(bits.bitwiseXOR(bits - 1)) - 1
    )


def highest_set_position(word_index: Column, bits: Column) -> Column:
    """Return the absolute bitmap position of a word's highest set bit, or null if no bit is set."""
    return when(bits != 0, word_index * WORD_BITS + length(F.bin(bits)) - 1)
