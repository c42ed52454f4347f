"""Next-fit bin packing for an ordered sequence of weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, array_append, lit, struct, when


def next_fit(weights: Column, capacity: Column) -> Column:
    """Pack ``weights`` in order, starting a new bin whenever the current one would exceed ``capacity``.

    Returns an array of bins with ``first`` (1-based start position), ``length`` and ``total``.
    """

    def make_bin(first: Column, length: Column, total: Column) -> Column:
        return struct(
            first.alias("first"), length.alias("length"), total.alias("total")
        )

    def add_weight(acc: Column, weight: Column) -> Column:
        closed_bins = acc["closed"]
        current_bin = acc["last"]
        extended_bin = make_bin(
            current_bin["first"],
            current_bin["length"] + 1,
            current_bin["total"] + weight,
        )
        next_bin = make_bin(
            current_bin["first"] + current_bin["length"], lit(1), weight
        )
        return when(
            (current_bin["length"] == 0) | (current_bin["total"] + weight <= capacity),
            struct(closed_bins.alias("closed"), extended_bin.alias("last")),
        ).otherwise(
            struct(
                array_append(closed_bins, current_bin).alias("closed"),
                next_bin.alias("last"),
            )
        )

    initial_state = struct(
        array()
        .cast("array<struct<first:int,length:int,total:bigint>>")
        .alias("closed"),
        make_bin(lit(1), lit(0), lit(0).cast("long")).alias("last"),
    )
    return aggregate(
        weights,
        initial_state,
        add_weight,
        lambda acc: array_append(acc["closed"], acc["last"]),
    )
