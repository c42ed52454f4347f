"""Split a topic's history into evenly sized backfill batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    posexplode,
    sort_array,
    struct,
    unix_millis,
)

from landfall.functions.packing import next_fit
from landfall.functions.times import WINDOW_MS
from landfall.operators.log_time import with_window_start


def plan_backfill_batches(
    messages: DataFrame, target_batches: int = 20, width_ms: int = WINDOW_MS
) -> DataFrame:
    """Group each topic's consecutive windows into batches of at most ceil(total / ``target_batches``) messages.

    Windows are never split, so one that exceeds the limit becomes its own batch. Batching is inherently sequential,
    but it processes only one count per window, so its input is bounded by the time span rather than message volume.
    """
    windows = col("windows")
    first_index = col("batch.first")
    n_windows = col("batch.length")
    max_batch_size = expr(f"(n_messages + {target_batches - 1}) div {target_batches}")
    return (
        with_window_start(messages, width_ms)
        .groupBy("topic", unix_millis("window_start").alias("start_ms"))
        .count()
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("start_ms", "count"))).alias("windows"),
            F.sum("count").alias("n_messages"),
        )
        .select(
            "topic",
            "windows",
            posexplode(next_fit(windows["count"], max_batch_size)).alias(
                "index", "batch"
            ),
        )
        .select(
            "topic",
            (col("index") + 1).alias("batch_no"),
            element_at(windows, first_index)["start_ms"].alias("start_ts_ms"),
            (
                element_at(windows, first_index + n_windows - 1)["start_ms"] + width_ms
            ).alias("end_ts_ms"),
            n_windows.cast("long").alias("n_windows"),
            col("batch.total").alias("n_messages"),
        )
    )
