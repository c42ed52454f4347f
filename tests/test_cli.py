from __future__ import annotations

import json
import shlex
from dataclasses import replace

import pytest

from landfall import RunReport, ingest_topics
from landfall.cli import main, message_source, parse_arguments, session_settings
from landfall.jobs import ingest
from landfall.queries.dataset import MAINTENANCE_MS
from landfall.queries.monitoring import OFFSET_GAPS_SQL
from landfall.queries.upkeep import DAILY_MAINTENANCE_SQL
from landfall.session import create_config_df, settings
from landfall.sinks import CatalogTable, IcebergTable
from landfall.sources import ArchivedLog, KafkaLog
from tests.building import SPEC, Message, day, files_by_date, create_log_df, ms
from tests.comparing import assert_same_rows, run_sql, values

JOB_CONFIG_ARG = f"--job-config {shlex.quote(SPEC.to_json())}"
ICEBERG_CATALOG_CLASS = "org.apache.iceberg.spark.SparkCatalog"


def run(command: str) -> None:
    main(shlex.split(command))


def test_ingest_and_maintenance_commands_end_to_end(spark, tmp_path, new_table, capsys):
    table = new_table()
    ArchivedLog(spark, f"{tmp_path}/log").append(
        create_log_df(spark, *(Message(n, 5 * n, {"id": "a"}) for n in range(8)))
    )
    (tmp_path / "spec.json").write_text(SPEC.to_json())
    target_args = f"--table {table.name} --location {table.location}"
    job_args = (
        f"--archive {tmp_path}/log --job-config @{tmp_path}/spec.json {target_args}"
    )

    run(f"land {job_args} --start-ts-ms {ms(0)} --end-ts-ms {ms(10)}")
    counts = json.loads(capsys.readouterr().out)
    assert counts == {
        "n_read": 2,
        "n_null_key": 0,
        "n_duplicate": 1,
        "n_skipped": 0,
        "n_written": 1,
        "n_lost": 0,
    }
    run(f"backfill {job_args} --start-ts-ms {ms(0)} --end-ts-ms {ms(30)} --guarded")
    run(f"resume {job_args}")
    run(f"compact --table {table.name}")
    assert (
        values(table.read(), "kafka_offset") == [0, 2, 4, 5]
        and len(files_by_date(table)[day(0)]) == 1
    )
    run(f"reload {job_args} --dates {day(0)}")
    assert values(table.read(), "kafka_offset") == [0]
    run(f"repair {job_args}")
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "n_inserted": 0,
        "n_corrected": 0,
        "n_deleted": 0,
    }
    run(f"maintain --tables {table.name} --output {tmp_path}/night")
    assert spark.read.parquet(f"{tmp_path}/night/{table.name}/files").count() == 1


@pytest.mark.parametrize(
    "implementation, kind",
    [(ICEBERG_CATALOG_CLASS, IcebergTable), ("some.other.Catalog", CatalogTable)],
)
def test_fully_qualified_name_resolves_to_same_table_type_in_all_entry_points(
    spark, tmp_path, implementation, kind
):
    def record_table_type(messages_df, spec, table, **options) -> RunReport:
        table_types.append(type(table))
        return RunReport()

    spec = replace(SPEC, table="lake.raw.events")
    table_types = []
    ArchivedLog(spark, f"{tmp_path}/log").append(
        create_log_df(spark, Message(0, 0, {"id": "a"}))
    )
    create_config_df(
        spark, [(1, spec.to_json())], "spec_id long, job_config string"
    ).write.parquet(f"{tmp_path}/specs")
    source_args = f"--archive {tmp_path}/log --start-ts-ms {ms(0)} --end-ts-ms {ms(10)}"
    with settings(
        spark, {"spark.sql.catalog.lake": implementation}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingest, "land", record_table_type)
        ingest.ingest_window(spark, f"{tmp_path}/log", spec, None, None)
        ingest_topics(spark, f"{tmp_path}/log", {1: spec}, None, None)
        run(f"land {source_args} --job-config {shlex.quote(spec.to_json())}")
        run(f"land-topics {source_args} --job-specs {tmp_path}/specs")
    assert table_types == [kind] * 4


def test_streaming_ingest_leaves_no_orphan_files(spark, tmp_path, new_table):
    table = new_table()
    ArchivedLog(spark, f"{tmp_path}/log").append(
        create_log_df(spark, Message(0, 0, {"id": "a"}))
    )
    run(
        f"stream --archive {tmp_path}/log {JOB_CONFIG_ARG} --table {table.name} --checkpoint {tmp_path}/checkpoint"
    )
    run(
        f"plan-cleanup --table {table.name} --grace-days 0 --output {tmp_path}/leftovers"
    )
    assert (
        values(table.read(), "id") == ["a"]
        and spark.read.parquet(f"{tmp_path}/leftovers").isEmpty()
    )


def test_land_topics_ingests_each_topic_into_its_configured_table(
    spark, folders, capsys
):
    input_args = f"--archive {folders['awkward']}/topic_log.parquet --job-specs {folders['awkward']}/job_specs.parquet"
    run(f"land-topics {input_args} --start-ts-ms {ms(0)} --end-ts-ms {ms(600)}")
    outcomes = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert outcomes[0]["n_written"] == spark.table("raw.order_events").count() > 0
    assert outcomes[-1]["outcome"] == "rejected" and outcomes[-1]["reason"]


def test_plan_and_query_outputs_match_reference_sql(spark, folders, tmp_path):
    data_dir = folders["awkward"]
    run(
        f"plan-maintenance --inventories {data_dir} --output {tmp_path}/plan --now-ts-ms {MAINTENANCE_MS}"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/plan/summary"),
        run_sql(data_dir, DAILY_MAINTENANCE_SQL),
    )
    run(f"query offset_gaps --data {data_dir} --output {tmp_path}/gaps")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/gaps"), run_sql(data_dir, OFFSET_GAPS_SQL)
    )


def test_catalog_qualified_table_defaults_to_iceberg(spark):
    args = parse_arguments(
        shlex.split(
            "land --kafka-servers one:9092 --topic orders --table lake.raw.orders --hms-uri thrift://meta:9083 "
            f"{JOB_CONFIG_ARG} --start-ts-ms 1 --end-ts-ms 2 --kafka-option minPartitions 9"
        )
    )
    assert (args.spec.topic, args.format) == ("orders", "iceberg")
    assert message_source(spark, args) == KafkaLog(
        spark, "one:9092", {"minPartitions": "9"}
    )
    assert session_settings(args)["spark.sql.catalog.lake.uri"] == "thrift://meta:9083"


def test_plan_cleanup_only_prints_statements_for_iceberg_table(spark, capsys):
    run("plan-cleanup --catalog lake --table raw.orders")
    statements = capsys.readouterr().out.splitlines()
    assert len(statements) == 2 and all(
        "'`lake`.`raw`.`orders`'" in statement for statement in statements
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (f"land --archive log {JOB_CONFIG_ARG} --start-ts-ms 1", "--end-ts-ms"),
        (
            f"land {JOB_CONFIG_ARG} --start-ts-ms 1 --end-ts-ms 2",
            "--kafka-servers --archive",
        ),
        (
            "land --archive log --job-config {} --start-ts-ms 1 --end-ts-ms 2",
            "'app_name' is missing",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err.splitlines()[-1]
