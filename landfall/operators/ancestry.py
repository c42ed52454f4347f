"""Cycle-safe traversal of each table's snapshot ancestry via ``parent_id``, to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from landfall.scratch import checkpoint_with_metrics

_NODE_KEYS = ["table_id", "snapshot_id"]


def snapshot_ancestry(tables: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Locate each snapshot relative to its table's main lineage: the current snapshot and its ancestors.

    For snapshots in the lineage, ``steps_back`` is the distance from the current snapshot. For the others, ``fork_id`` is
    the nearest ancestor in the lineage, if any. Traversal stays within a table and stops at a null, unknown or visited id.

    Pointer jumping doubles the distance covered in each iteration, so a history of a million snapshots takes twenty
    iterations. Every join is keyed by snapshot, so no task has to hold a table's full history.
    """
    current = tables.selectExpr(
        "table_id", "current_snapshot_id AS snapshot_id", "true AS is_current"
    )
    nodes = snapshots.select(*_NODE_KEYS, "parent_id").join(current, _NODE_KEYS, "left")
    lineage = _find_main_lineage(nodes)
    forks = _find_fork_points(nodes.join(lineage, _NODE_KEYS, "left_anti"), lineage)
    return lineage.select("snapshot_id", "table_id", "steps_back").unionByName(
        forks, allowMissingColumns=True
    )


def _join_ancestor(
    pointers: DataFrame, targets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its ``ancestor`` in ``targets``, adding the matched row as the struct column ``there``."""
    ancestors = targets.select(
        "table_id", col("snapshot_id").alias("ancestor"), struct("*").alias("there")
    )
    return pointers.join(ancestors, ["table_id", "ancestor"], how)


def _find_main_lineage(nodes: DataFrame) -> DataFrame:
    """Return each table's current snapshot and its ancestors, with their ``steps_back``.

    Loop invariant: ``ancestor`` is ``jump_size`` steps back, and the lineage's first ``jump_size`` snapshots are resolved.
    """
    state = nodes.selectExpr(
        *_NODE_KEYS, "parent_id AS ancestor", "IF(is_current, 0, NULL) AS steps_back"
    )
    jump_size = 1
    while True:
        next_pointers = _join_ancestor(state, state).select(
            *_NODE_KEYS, "there.ancestor"
        )
        new_distances = state.dropna().select(
            "table_id",
            col("ancestor").alias("snapshot_id"),
            (col("steps_back") + jump_size).alias("steps_back"),
        )
        existing_nodes = state.select(
            *_NODE_KEYS, "steps_back", lit(True).alias("exists")
        )
        merged = (
            existing_nodes.unionByName(next_pointers, allowMissingColumns=True)
            .unionByName(new_distances, allowMissingColumns=True)
            .groupBy(*_NODE_KEYS)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("ancestor", "steps_back", "exists")
                )
            )
            .filter(col("exists"))
            .drop("exists")
        )
        state, metrics = checkpoint_with_metrics(merged, longest=F.max("steps_back"))
        jump_size *= 2
        if (metrics["longest"] or 0) < jump_size - 1:
            return state.select(*_NODE_KEYS, "steps_back").dropna()


def _find_fork_points(branches: DataFrame, lineage: DataFrame) -> DataFrame:
    """Find each branch snapshot's nearest ancestor in ``lineage``.

    Stops when an iteration resolves no new snapshots: any snapshot farther from the lineage would have a closer
    ancestor that the iteration had resolved.
    """
    parents = branches.select(*_NODE_KEYS, col("parent_id").alias("ancestor"))
    state = _join_ancestor(parents, lineage, "left").select(
        *_NODE_KEYS, "ancestor", col("there.snapshot_id").alias("fork_id")
    )
    n_found = 0
    while True:
        state, metrics = checkpoint_with_metrics(state, n_found=count("fork_id"))
        if metrics["n_found"] == n_found:
            return state.drop("ancestor")
        n_found = metrics["n_found"]
        is_unresolved = col("fork_id").isNull() & col("ancestor").isNotNull()
        next_pointers = _join_ancestor(
            state.filter(is_unresolved), state, "left"
        ).select(*_NODE_KEYS, "there.ancestor", "there.fork_id")
        state = state.filter(~is_unresolved).unionByName(next_pointers)
