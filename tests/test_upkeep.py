"""Test file sizing, compaction, orphan file detection and nightly maintenance planning."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import concat, count, lit

from landfall.functions.times import DAY_MS, now_ms
from landfall.jobs.compact import (
    FileSizeError,
    compact_files,
    plan_merges,
    write_sized_files,
)
from landfall.jobs.maintenance import clean_up, run_nightly_maintenance
from landfall.plans.compaction import plan_compaction
from landfall.plans.expiry import expire_snapshots
from landfall.plans.nightly import MaintenancePlan, apply_cleanup, plan_maintenance
from landfall.plans.orphans import find_unreferenced_files
from landfall.queries.dataset import MAINTENANCE_MS
from landfall.session import settings
from landfall.sources.lake import Lake
from tests.building import (
    day,
    files_by_date,
    roundtrip_single_file,
    insert_plans,
    uses_bypass_merge_shuffle,
    stopping_after,
)
from tests.comparing import assert_same_rows, to_records, to_sorted_tuples, values
from tests.laws import assert_valid_bin_packing

TARGET_FILE_BYTES = 256 * 1024


def make_date_skewed_df(spark, n_rows: int, text_expr: str = "sha2(string(id), 256)"):
    """Build a DataFrame with most rows on one date, a few on the next, and one with a null date."""
    date_expr = "CASE WHEN id % 100 > 0 THEN DATE '2024-05-13' WHEN id > 0 THEN DATE '2024-05-14' END"
    return spark.range(n_rows, numPartitions=16).selectExpr(
        f"{date_expr} AS event_date", f"{text_expr} AS text"
    )


def assert_file_sizes_near_target(table) -> None:
    for stats in to_records(table.partition_sizes()):
        assert stats["max_file_bytes"] <= 1.5 * TARGET_FILE_BYTES
        assert stats["n_files"] <= 1 + 2 * stats["total_bytes"] / TARGET_FILE_BYTES


@pytest.mark.parametrize(
    "text",
    ["sha2(string(id), 256)", "sha2(string(id % 997), 256)"],
    ids=["unique", "repeating"],
)
def test_file_sizes_are_near_target_regardless_of_compression_ratio(
    spark, new_table, text
):
    table = new_table(target_file_bytes=TARGET_FILE_BYTES)
    df = make_date_skewed_df(spark, 120_000, text)
    write_sized_files(df, table)
    assert_file_sizes_near_target(table)
    assert (
        table.read().select(df.columns).exceptAll(df).isEmpty()
        and table.read().count() == 120_000
    )


def test_large_partition_from_single_input_file_is_sized_without_sort_or_rewrite(
    spark, tmp_path, new_table
):
    table = new_table(target_file_bytes=TARGET_FILE_BYTES)
    df = roundtrip_single_file(make_date_skewed_df(spark, 30_000), f"{tmp_path}/batch")
    with insert_plans(table) as plans:
        write_sized_files(df, table, max_passes=0)
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_file_sizes_near_target(table)
    assert_same_rows(table.read().select(df.columns), df)


@pytest.mark.parametrize("session_width", [8, 2000])
def test_sized_write_does_not_buffer_row_group_in_memory(
    spark, tmp_path, new_table, session_width
):
    table = new_table(target_file_bytes=TARGET_FILE_BYTES)
    make_date_skewed_df(spark, 30_000).coalesce(1).write.parquet(f"{tmp_path}/batch")
    df = spark.read.parquet(f"{tmp_path}/batch")
    with settings(spark, {"spark.sql.shuffle.partitions": session_width}):
        assert uses_bypass_merge_shuffle(table.cluster(df))
        write_sized_files(df, table)
    assert_file_sizes_near_target(table)
    assert_same_rows(table.read().select(df.columns), df)


def test_large_partition_with_duplicate_rows_is_compacted_into_multiple_files(
    spark, new_table
):
    table = new_table(target_file_bytes=TARGET_FILE_BYTES)
    df = make_date_skewed_df(spark, 20_000)
    table.ensure(df.schema)
    for _ in range(2):
        table.append_clustered(df)
    compact_files(table)
    assert_file_sizes_near_target(table)
    assert len(files_by_date(table)[day(0)]) > 1
    assert_same_rows(table.read().select(df.columns), df.union(df))
    assert compact_files(table) == []


def list_local_files(table) -> list[Path]:
    return [
        Path(path.removeprefix("file:")) for path in values(table.files(), "file_path")
    ]


def append_files(table, n_files: int, rows_per_file: int) -> None:
    df = table.spark.range(n_files * rows_per_file, numPartitions=n_files)
    df = df.selectExpr(
        "DATE '2024-05-13' AS event_date", "id", "sha2(string(id), 256) AS text"
    )
    table.ensure(df.schema)
    table.append_clustered(df)


def test_compaction_rewrites_only_small_files(new_table, monkeypatch):
    table = new_table(target_file_bytes=50_000)
    rewrite_metrics = Observation()
    append_files(table, 10, 1000)
    full_size_files = {path.name: path.read_bytes() for path in list_local_files(table)}
    append_files(table, 10, 3)
    original_stage = table._stage
    monkeypatch.setattr(
        table,
        "_stage",
        lambda df: original_stage(df.observe(rewrite_metrics, count("*").alias("n"))),
    )
    assert compact_files(table) == [("2024-05-13",)] and rewrite_metrics.get["n"] == 30
    files_after = {path.name: path.read_bytes() for path in list_local_files(table)}
    assert (
        len(files_after) == 11
        and full_size_files.items() < files_after.items()
        and table.read().count() == 10_030
    )


@pytest.mark.parametrize("missing_bytes, groups", [(0, [1, 1, 1]), (1, [1, 1, 2])])
def test_small_files_form_one_group_only_if_total_size_fits_target(
    new_table, missing_bytes, groups
):
    table = new_table()
    append_files(table, 3, 10)
    target_bytes = (
        sum(path.stat().st_size for path in list_local_files(table)) - missing_bytes
    )
    assert values(plan_merges(table, table.files(), target_bytes), "group_no") == groups


def test_sized_write_raises_on_oversized_row_and_preserves_other_partitions(
    spark, new_table
):
    table = new_table(target_file_bytes=10_000)
    append_files(table, 3, 1)
    untouched_files = files_by_date(table)[day(0)]
    oversized_expr = "array_join(transform(sequence(1, 1000), n -> sha2(string(n), 256)), '') AS text"
    with pytest.raises(FileSizeError):
        write_sized_files(
            spark.sql(f"SELECT DATE '2024-05-14' AS event_date, {oversized_expr}"),
            table,
            max_passes=1,
        )
    assert files_by_date(table)[day(0)] == untouched_files and table.read().count() == 4


def test_nightly_maintenance_follows_plan_and_keeps_replaced_files_until_retention_expires(
    new_table, tmp_path
):
    table, run_time_ms = new_table(), now_ms()
    append_files(table, 5, 100)
    replaced_files = list_local_files(table)
    target_bytes = 5 * max(path.stat().st_size for path in replaced_files) // 2
    result = run_nightly_maintenance(
        [table], f"{tmp_path}/night", run_time_ms, target_bytes
    )[table.name]
    assert (
        values(result.plan, "group_no") == [1, 1, 2, 2, 3]
        and len(list_local_files(table)) == 3
    )
    assert clean_up(table, run_time_ms + 6 * DAY_MS).isEmpty() and all(
        path.exists() for path in replaced_files
    )
    assert clean_up(table, run_time_ms + 8 * DAY_MS).isEmpty() and not any(
        path.exists() for path in replaced_files
    )
    assert values(table.read(), "id") == list(range(500))


def test_uncommitted_data_file_is_reported_as_orphan_and_not_compacted(
    new_table, tmp_path
):
    table = new_table()
    append_files(table, 2, 5)
    uncommitted_file = shutil.copy(
        list_local_files(table)[0],
        list_local_files(table)[0].with_name("part-copy.parquet"),
    )
    result = run_nightly_maintenance(
        [table], f"{tmp_path}/night", now_ms() + 4 * DAY_MS
    )[table.name]
    assert (
        to_sorted_tuples(result.orphans, "object_path", "is_stray")
        == [(f"file:{uncommitted_file}", True)]
        and result.plan.isEmpty()
    )


def test_interrupted_compaction_resumes_without_data_loss(spark, new_table):
    table = new_table()
    df = make_date_skewed_df(spark, 300)
    appended_df = df.filter("event_date IS DISTINCT FROM DATE '2024-05-14'")
    table.append_evolving(df)
    table.append(appended_df)
    untouched_files = files_by_date(table)[day(1)]
    with stopping_after(table, "_point_at"):
        compact_files(table)
    assert_same_rows(table.read().select(df.columns), df.union(appended_df))
    assert len(compact_files(table)) == 1
    assert_same_rows(table.read().select(df.columns), df.union(appended_df))
    files = files_by_date(table)
    assert [len(paths) for paths in files.values()] == [1, 1, 1] and files[
        day(1)
    ] == untouched_files


def test_old_uncommitted_files_are_reported_as_orphans_but_not_deleted(
    spark, new_table
):
    table = new_table()
    table.append_evolving(make_date_skewed_df(spark, 300))
    folder = Path(table.root().removeprefix("file:")) / "event_date=2024-05-13"
    as_of_ms = now_ms() + 4 * DAY_MS
    old_files = [folder / ".hidden", folder / "_temporary/0/empty"]
    recent_file = folder / "_temporary/0/recent"
    recent_file.parent.mkdir(parents=True)
    for path in (*old_files, recent_file):
        path.touch()
    os.utime(recent_file, (as_of_ms / 1000,) * 2)
    assert values(find_unreferenced_files(table, as_of_ms), "object_path") == [
        f"file:{path}" for path in old_files
    ]
    assert all(path.exists() for path in old_files)


def test_files_replaced_by_compaction_become_orphans(spark, new_table):
    table = new_table()
    for _ in range(2):
        table.append_evolving(make_date_skewed_df(spark, 300))
    replaced_files = values(table.files(), "file_path")
    compact_files(table)
    orphan_files = values(
        find_unreferenced_files(table, now_ms() + 4 * DAY_MS), "object_path"
    )
    assert [
        path for path in orphan_files if not path.endswith(".crc")
    ] == replaced_files


def test_sharded_compaction_plan_satisfies_bin_packing_invariants(spark, folders):
    files_df = spark.range(3_000).selectExpr(
        "string(id) AS file_path",
        "date(NULL) AS event_date",
        "bigint(pow(pmod(hash(id), 1000) / 1000, 6) * 999) AS size_bytes",
    )
    lake = replace(
        Lake.read(spark, folders["empty"]),
        lake_tables=spark.sql("SELECT 1L AS table_id, 1L AS current_snapshot_id"),
        snapshot_files=files_df.selectExpr("1L AS snapshot_id", "file_path"),
        data_files=files_df,
    )
    plan = plan_compaction(lake, target_bytes=1000, shard_files=40).toArrow()
    assert values(plan, "file_path") == values(files_df, "file_path")
    assert_valid_bin_packing(plan, 1000)


def test_snapshot_expiry_preserves_files_of_retained_snapshots(spark, folder, tmp_path):
    lake = Lake.read(spark, folder)
    result = expire_snapshots(lake, MAINTENANCE_MS, str(tmp_path)).toArrow()
    expired_ids, freed_paths = (
        set(values(result, name)) for name in ("snapshot_id", "file_path")
    )
    snapshot_files_df, data_files_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("snapshot_files", "data_files")
    )
    assert to_sorted_tuples(snapshot_files_df) == [
        row
        for row in to_sorted_tuples(lake.snapshot_files)
        if row[0] not in expired_ids
    ]
    assert not freed_paths & set(values(snapshot_files_df, "file_path"))
    assert (
        set(values(data_files_df, "file_path"))
        == set(values(lake.data_files, "file_path")) - freed_paths
    )


def test_cleanup_with_stale_plan_skips_newly_referenced_files_and_snapshots(
    spark, folders, tmp_path
):
    lake = Lake.read(spark, folders["sample"])
    plan_maintenance(lake, f"{tmp_path}/plan", MAINTENANCE_MS)
    plan = MaintenancePlan.read(spark, f"{tmp_path}/plan")
    assert not plan.freed_files.isEmpty() and not plan.orphans.isEmpty()
    committed_df = plan.orphans.select(lit(-1), concat(lit("s3://"), "plain_path"))
    updated_lake = replace(
        lake,
        lake_tables=plan.snapshots_to_expire.selectExpr(
            "table_id", "snapshot_id AS current_snapshot_id"
        ),
        snapshot_files=lake.snapshot_files.union(committed_df),
    )
    cleaned_lake, deletions_df = apply_cleanup(
        updated_lake, plan, f"{tmp_path}/applied"
    )
    assert deletions_df.isEmpty()
    assert cleaned_lake.table_snapshots.count() == lake.table_snapshots.count()
