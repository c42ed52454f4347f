"""Invariant checks and brute-force reference implementations shared across test modules."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from tests.comparing import to_records, run_sql, to_sorted_tuples


def assert_valid_bin_packing(plan, target_bytes: int) -> None:
    partitions = defaultdict(Counter)
    for row in to_records(plan):
        partitions[row["table_id"], row["event_date"]][row["group_no"]] += row[
            "size_bytes"
        ]
    for group_sizes in partitions.values():
        assert sorted(group_sizes) == list(range(1, len(group_sizes) + 1))
        assert max(group_sizes.values()) <= target_bytes
        assert all(
            size_a + size_b > target_bytes
            for size_a, size_b in combinations(group_sizes.values(), 2)
        )


def reference_snapshot_ancestry(folder: str) -> list[tuple]:
    snapshots = to_sorted_tuples(
        run_sql(folder, "SELECT table_id, snapshot_id, parent_id FROM table_snapshots")
    )
    parents = {
        (table_id, snapshot_id): parent_id
        for table_id, snapshot_id, parent_id in snapshots
    }
    current_snapshot_ids = dict(
        to_sorted_tuples(
            run_sql(folder, "SELECT table_id, current_snapshot_id FROM lake_tables")
        )
    )

    def get_ancestor_depths(table_id: int, node: int | None) -> dict[int, int]:
        depths = {}
        while (table_id, node) in parents and node not in depths:
            depths[node] = len(depths)
            node = parents[table_id, node]
        return depths

    ancestry = []
    for table_id, snapshot_id in parents:
        current_lineage = get_ancestor_depths(
            table_id, current_snapshot_ids.get(table_id)
        )
        fork_id = next(
            (
                node
                for node in get_ancestor_depths(table_id, snapshot_id)
                if node in current_lineage
            ),
            None,
        )
        ancestry.append(
            (
                snapshot_id,
                table_id,
                current_lineage.get(snapshot_id),
                None if snapshot_id in current_lineage else fork_id,
            )
        )
    return sorted(ancestry)
