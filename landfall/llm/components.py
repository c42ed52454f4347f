"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, when

from landfall.scratch import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
    materialize,
)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has the columns ``high`` and ``low``, with ``high > low``. The edge count never grows, and even long
    chains converge in a few iterations. Each step needs only a node's smallest neighbour, so the edges of a high-degree
    node are never collected in a single task.
    """
    edges = materialize(input_edges.distinct())
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("neighbour").alias("least"), count("*").alias("degree")
        )
        node_stats, metrics = broadcast_if_small_with_metrics(
            node_stats, n_inner=count_if(expr("least < node AND degree > 1"))
        )
        if not metrics["n_inner"]:
            return edges.select(col("high").alias("node"), col("low").alias("root"))

        large_star = edges.join(node_stats, col("low") == col("node")).select(
            "high", least("low", "least").alias("low")
        )
        min_neighbours = broadcast_if_small(
            large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        )
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = materialize(
            large_star.join(min_neighbours, "high")
            .select(new_high.alias("high"), col("lowest").alias("low"))
            .distinct()
        )
