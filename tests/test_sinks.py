from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from landfall.functions.times import epoch_ms
from landfall.session import create_config_df, settings
from landfall.sinks import IcebergTable, ParquetTable, RowCountMismatch, SchemaConflict
from landfall.storage import OwnedFolder
from tests.building import day, files_by_date, stopping_after
from tests.comparing import to_sorted_tuples, values


def make_dated_df(spark, *rows: tuple):
    return create_config_df(spark, rows, "event_date date, id string")


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_table_is_created_once_as_date_partitioned_snappy_parquet(spark, new_table):
    table = new_table()
    df = make_dated_df(spark, (day(0), "a"), (day(0), "b"), (None, "c"))
    assert table.ensure(df.schema) and not table.ensure(df.select("event_date").schema)
    table.append(df)
    files = files_by_date(table)
    assert files.keys() == {day(0), None}
    (path,) = files[day(0)]
    assert local(path).parent.name == "event_date=2024-05-13"
    assert pq.read_metadata(local(path)).row_group(0).column(0).compression == "SNAPPY"


def test_partition_sizes_counts_file_with_multiple_splits_once(spark, new_table):
    table = new_table()
    with settings(
        spark, {"parquet.block.size": 8192, "spark.sql.files.maxPartitionBytes": 32768}
    ):
        table.append_evolving(
            spark.range(5_000).selectExpr(
                "DATE '2024-05-13' AS event_date", "md5(string(id)) AS id"
            )
        )
        (path,) = map(local, values(table.files(), "file_path"))
        assert pq.read_metadata(path).num_row_groups > 5
        assert to_sorted_tuples(table.partition_sizes()) == [
            (day(0), 5_000, 1, path.stat().st_size, path.stat().st_size)
        ]


def test_writes_one_file_per_date_when_dates_exceed_open_file_limit(spark, new_table):
    table = new_table()
    rows = [(day(n % 40), f"{n:03}") for n in range(200)]
    df = make_dated_df(spark, *rows).coalesce(1)
    table.ensure(df.schema)
    table.append_clustered(df)
    assert to_sorted_tuples(table.read(), "event_date", "id") == sorted(rows)
    assert table.files().count() == 40


def test_table_without_location_creates_missing_namespace(spark):
    table = ParquetTable(spark, "fresh_namespace.events")
    table.append_evolving(make_dated_df(spark, (day(0), "a")))
    assert values(spark.table("fresh_namespace.events"), "id") == ["a"]


def test_schema_evolution_matches_columns_by_name_without_rewrite(spark, new_table):
    table = new_table()
    table.append_evolving(
        create_config_df(
            spark, [("a", "old", day(0))], "id string, status string, event_date date"
        )
    )
    files_before = files_by_date(table)[day(0)]
    table.append_evolving(
        create_config_df(
            spark, [(day(0), 5, "b")], "event_date date, `a.b` long, id string"
        )
    )
    assert to_sorted_tuples(table.read(), "id", "status", "a.b") == [
        ("a", "old", None),
        ("b", None, 5),
    ]
    assert files_before < files_by_date(table)[day(0)]


def test_type_change_is_rejected_and_leaves_table_unchanged(spark, new_table):
    table = new_table()
    table.append_evolving(make_dated_df(spark, (day(0), "a")))
    with pytest.raises(SchemaConflict, match="id is string, not bigint"):
        table.append_evolving(
            create_config_df(
                spark, [("x", 1, day(0))], "extra string, id long, event_date date"
            )
        )
    assert to_sorted_tuples(table.read()) == [("a", day(0))]


def test_append_rejects_unknown_columns(spark, new_table):
    table = new_table()
    df = make_dated_df(spark, (day(0), "a"))
    table.ensure(df.schema)
    with pytest.raises(SchemaConflict, match="no column extra"):
        table.append(df.selectExpr("*", "1 AS extra"))


def test_replace_partitions_overwrites_only_specified_partitions(spark, new_table):
    table = new_table()
    table.append_evolving(
        make_dated_df(spark, (day(0), "kept"), (day(1), "emptied"), (None, "replaced"))
    )
    untouched_files = files_by_date(table)[day(0)]
    replacement_df = make_dated_df(
        spark, (day(0), "ignored"), (None, "new"), (day(2), "added")
    )
    table.replace_partitions(replacement_df, [(None,), (str(day(1)),), (str(day(2)),)])
    assert files_by_date(table)[day(0)] == untouched_files
    table.append(make_dated_df(spark, (None, "later"), (day(1), "later")))
    expected = [
        (None, "later"),
        (None, "new"),
        (day(0), "kept"),
        (day(1), "later"),
        (day(2), "added"),
    ]
    assert to_sorted_tuples(table.read(), "event_date", "id") == expected


def test_replace_partitions_handles_special_partition_values(spark, new_table):
    table = new_table(partition_by=["topic", "event_date"])
    rows = [("1", None, 1), ("a/b=c %+'\\", day(0), 1)]
    df = create_config_df(spark, rows, "topic string, event_date date, n int")
    table.append_evolving(df)
    table.replace_partitions(
        table.read().selectExpr("topic", "event_date", "2 AS n"),
        table.partitions_of(df),
    )
    table.delete_replaced()
    assert to_sorted_tuples(table.read(), *df.columns) == [
        (*row[:2], 2) for row in rows
    ]
    assert set(local(table.root()).rglob("*.parquet")) == set(
        map(local, values(table.files(), "file_path"))
    )


def test_rewrite_with_row_count_mismatch_is_not_committed(spark, new_table):
    table, partition = new_table(), (str(day(0)),)
    table.append_evolving(make_dated_df(spark, (day(0), "a"), (day(0), "b")))
    with pytest.raises(RowCountMismatch):
        table.replace_clustered(
            make_dated_df(spark, (day(0), "a")),
            [partition],
            expected_rows={partition: 2},
        )
    assert values(table.read(), "id") == ["a", "b"]


def test_failure_after_staging_preserves_existing_data(spark, new_table):
    table = new_table(partition_by=())
    table.append_evolving(make_dated_df(spark, (None, "old")))
    with stopping_after(table, "_stage"):
        table.replace_all(make_dated_df(spark, (None, "new")))
    assert values(table.read(), "id") == ["old"]


def test_delete_replaced_removes_only_files_written_by_same_instance(spark, new_table):
    original_table = new_table()
    original_table.append_evolving(make_dated_df(spark, (day(0), "a")))
    (preexisting_file,) = files_by_date(original_table)[day(0)]
    table = ParquetTable(spark, original_table.name)
    partitions = [(str(day(0)),)]
    table.replace_partitions(table.read(), partitions)
    (owned_file,) = files_by_date(table)[day(0)]
    table.replace_partitions(table.read(), partitions)
    table.delete_replaced()
    assert local(preexisting_file).exists() and not local(owned_file).exists()
    assert values(table.read(), "id") == ["a"]


def test_new_table_recovers_partitions_from_existing_location(spark, new_table):
    first_table = new_table()
    first_table.append_evolving(make_dated_df(spark, (day(0), "a")))
    second_table = ParquetTable(
        spark, f"{first_table.name}_again", first_table.location
    )
    second_table.append_evolving(make_dated_df(spark, (day(1), "b")))
    assert values(second_table.read(), "id") == ["a", "b"]


def test_owned_folder_rejects_existing_path_and_deletes_outside_root(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
    folder = OwnedFolder(spark, str(tmp_path / "own"))
    for outside_path in (folder / "..", f"{folder.path}2"):
        with pytest.raises(ValueError, match="lies outside"):
            folder.remove(outside_path)


def test_iceberg_ddl_sets_target_file_size_and_snapshot_retention(spark):
    schema = StructType.fromDDL("`a b` decimal(12,2), event_date date")
    assert IcebergTable(spark, "lake.raw.orders").create_statement(schema) == (
        "CREATE TABLE IF NOT EXISTS `lake`.`raw`.`orders` (`a b` decimal(12,2), `event_date` date) USING iceberg "
        "TBLPROPERTIES ('write.format.default' = 'parquet', 'write.parquet.compression-codec' = 'snappy', "
        "'write.target-file-size-bytes' = '134217728', 'history.expire.max-snapshot-age-ms' = '604800000') "
        "PARTITIONED BY (`event_date`)"
    )


def test_iceberg_maintenance_calls_system_procedures(spark):
    table = IcebergTable(spark, "lake.raw.orders")
    call = "CALL `lake`.system.{}(table => '`lake`.`raw`.`orders`', {})"
    assert [
        table.compaction_statement(),
        *table.cleanup_statements(epoch_ms("2024-05-20 03:00")),
    ] == [
        call.format(
            "rewrite_data_files",
            "options => map('target-file-size-bytes', '134217728')",
        ),
        call.format(
            "expire_snapshots",
            "older_than => TIMESTAMP '2024-05-13 03:00:00.000+00:00'",
        ),
        call.format(
            "remove_orphan_files",
            "older_than => TIMESTAMP '2024-05-17 03:00:00.000+00:00'",
        ),
    ]
