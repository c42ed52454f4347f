"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, when

from landfall.functions.times import floor_to
from landfall.scratch import broadcast_if_small


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute the named nearest-rank percentiles of ``value_col`` for each group.

    Percentile p is the k-th smallest value, where k = ceil(row count * p / 100). A histogram locates the bucket
    containing each k, and a second pass ranks only the values in those buckets. No task processes more than one
    group's buckets or one bucket's distinct values, so choose ``bucket_width`` near the square root of the value range.

    ``value_col`` must contain non-null integers. ``count_conditions`` maps output column names to conditions whose
    matching rows are also counted per group. ``df`` is read twice, so it should be materialized.
    """
    bucketed_df = df.withColumn("__bucket", floor_to(col(value_col), bucket_width))
    target_buckets = _find_target_buckets(
        bucketed_df, group_cols, sorted(set(percentiles.values())), count_conditions
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"__target_{name}"))
        for name in (*group_cols, "__bucket")
    ]
    percentile_aggs = (
        F.min(when(col("__percent") == p, col(value_col))).alias(name)
        for name, p in percentiles.items()
    )
    return (
        bucketed_df.select(*group_cols, "__bucket", value_col)
        .join(broadcast_if_small(target_buckets), join_conditions)
        .groupBy(*group_cols, *count_conditions, "__percent", "__rank", value_col)
        .agg(count("*").alias("__n"))
        .withColumn(
            "__reached",
            F.sum("__n").over(
                Window.partitionBy(*group_cols, "__percent").orderBy(value_col)
            ),
        )
        .filter("__reached >= __rank")
        .groupBy(*group_cols, *count_conditions)
        .agg(*percentile_aggs)
    )


def _find_target_buckets(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: list[int],
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """For each group and percentile, find the bucket containing the value and the value's rank within it."""
    group_window = Window.partitionBy(*group_cols)
    histogram = bucketed_df.groupBy(*group_cols, "__bucket").agg(
        count("*").alias("__n"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    window_sums = {
        "__before": F.sum("__n").over(group_window.orderBy("__bucket")) - col("__n"),
        "__total": F.sum("__n").over(group_window),
        **{name: F.sum(name).over(group_window) for name in count_conditions},
    }
    return (
        histogram.withColumns(window_sums)
        .withColumn("__percent", explode(lit(percentiles)))
        .withColumn("__rank", expr("(__total * __percent + 99) div 100 - __before"))
        .filter("__rank >= 1 AND __rank <= __n")
        .select(*group_cols, "__bucket", "__percent", "__rank", *count_conditions)
        .withColumnsRenamed(
            {name: f"__target_{name}" for name in (*group_cols, "__bucket")}
        )
    )
