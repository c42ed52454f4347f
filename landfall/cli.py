"""Command-line interface for schedulers: ``python -m landfall`` or ``spark-submit landfall/__main__.py``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.times import DAY_MS, MINUTE_MS, WINDOW_MS, epoch_ms, now_ms
from landfall.jobs.backfill import backfill_windows, reload_dates, resume_from_table
from landfall.jobs.compact import compact_files
from landfall.jobs.ingest import RunReport, ingest_window
from landfall.jobs.maintenance import run_nightly_maintenance
from landfall.jobs.repair import repair_from_log
from landfall.jobs.topics import ingest_topics
from landfall.operators.offset_ranges import get_last_landed_offsets
from landfall.plans.nightly import plan_maintenance
from landfall.plans.orphans import find_unreferenced_files
from landfall.queries import all_queries
from landfall.sinks import (
    SESSION_CATALOG,
    TARGET_FILE_BYTES,
    IcebergTable,
    ParquetTable,
    Table,
    open_table,
)
from landfall.sinks.iceberg import (
    ORPHAN_GRACE_MS,
    SNAPSHOT_MAX_AGE_MS,
    build_catalog_config,
)
from landfall.sources import ArchivedLog, KafkaLog, MessageSource
from landfall.sources.lake import Lake
from landfall.sources.specs import read_job_configs
from landfall.spec import JobSpec, SpecError
from landfall.streaming.ingest import ingest_incremental

TABLE_FORMATS = {"parquet": ParquetTable, "iceberg": IcebergTable}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Arguments and the job spec are validated before Spark starts."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    args = parse_arguments(argv)
    builder = SparkSession.builder.appName(
        args.spec.app_name if args.spec else f"landfall-{args.command}"
    )
    args.run(builder.config(map=session_settings(args)).getOrCreate(), args)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the arguments, inferring any missing topic, table, catalog or format from the others."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.spec is not None:
        args.spec = replace(args.spec, topic=args.topic or args.spec.topic)
        args.table = args.table or args.spec.table
    if args.catalog is None and args.table is not None and args.table.count(".") >= 2:
        args.catalog = args.table.partition(".")[0]
    if (
        args.format is None
        and args.hms_uri
        and args.catalog not in (None, SESSION_CATALOG)
    ):
        args.format = "iceberg"
    if args.format == "iceberg" and args.hms_uri and not args.catalog:
        parser.error(
            "an Iceberg metastore needs --catalog, or a table named catalog.namespace.table"
        )
    return args


def session_settings(args: argparse.Namespace) -> dict[str, str]:
    """Return the Spark catalog config for the given arguments. All other settings come from the deployment."""
    if args.hms_uri is None:
        return {}
    if args.format == "iceberg":
        return build_catalog_config(args.catalog, args.hms_uri)
    return {
        "spark.sql.catalogImplementation": "hive",
        "spark.hadoop.hive.metastore.uris": args.hms_uri,
    }


def message_source(spark: SparkSession, args: argparse.Namespace) -> MessageSource:
    """Create the Kafka or archive source specified by the arguments."""
    if args.archive is not None:
        return ArchivedLog(spark, args.archive, args.archive_index)
    return KafkaLog(spark, args.kafka_servers, dict(args.kafka_option))


def _get_table(
    spark: SparkSession, args: argparse.Namespace, name: str | None = None
) -> Table:
    name = name or args.table
    if args.catalog is not None and name.count(".") == 1:
        name = f"{args.catalog}.{name}"
    table_factory = TABLE_FORMATS.get(args.format, open_table)
    return table_factory(
        spark, name, location=args.location, target_file_bytes=args.target_file_bytes
    )


def _print_report(report: RunReport) -> None:
    print(json.dumps(report.counts()))


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=60)
    else:
        df.write.parquet(output_path)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest one time range of a topic."""
    source = message_source(spark, args)
    table = _get_table(spark, args)
    _print_report(
        ingest_window(
            spark,
            source,
            args.spec,
            args.start_ms,
            args.end_ms,
            table=table,
            guarded=args.guarded,
        )
    )


def _land_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest one time range for every spec in a job spec table."""
    outcomes = ingest_topics(
        spark,
        message_source(spark, args),
        read_job_configs(spark, args.job_specs),
        args.start_ms,
        args.end_ms,
        table_for=lambda spec: _get_table(spark, args, spec.table),
        guarded=args.guarded,
    )
    for spec_id, result in outcomes.items():
        details = result.report.counts() if result.report else {"reason": result.reason}
        print(json.dumps({"spec_id": spec_id, "outcome": result.outcome, **details}))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a time range, producing the same rows as consecutive windowed runs."""
    window_args = args.start_ms, args.end_ms, args.window_minutes * MINUTE_MS
    source = message_source(spark, args)
    table = _get_table(spark, args)
    _print_report(
        backfill_windows(
            spark, source, args.spec, table, *window_args, guarded=args.guarded
        )
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume ingestion after the table's highest offset in each Kafka partition."""
    source = message_source(spark, args)
    table = _get_table(spark, args)
    if isinstance(source, KafkaLog) and table.exists():
        source = source.after(
            args.spec.topic,
            dict(get_last_landed_offsets(table.read()).collect()),
            args.partitions,
        )
    result = resume_from_table(source.read(args.spec.topic), args.spec, table)
    _show_or_write(result.positions, args.output)
    _print_report(result.report)


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the given date partitions with data reloaded from the log."""
    start_ms = epoch_ms(min(args.dates)) if args.spec.is_dated_by_stamp else None
    messages = message_source(spark, args).read(args.spec.topic, start_ms)
    reload_dates(messages, args.spec, _get_table(spark, args), args.dates)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair a table from the log by restoring modified rows and inserting missing events."""
    table = _get_table(spark, args)
    journal = open_table(spark, f"{table.name}_repair_journal", partition_by=())
    result = repair_from_log(
        message_source(spark, args).read(args.spec.topic), args.spec, table, journal
    )
    print(
        json.dumps(
            {
                name: getattr(result, name)
                for name in ("n_inserted", "n_corrected", "n_deleted")
            }
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new messages since the last checkpoint, once or at an interval."""
    stream = message_source(spark, args).stream(args.spec.topic)
    ingest_incremental(
        stream, args.spec, _get_table(spark, args), args.checkpoint, args.every
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files."""
    table = _get_table(spark, args)
    compact_files(table)
    table.delete_replaced()


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact Parquet tables using a persisted plan, and list the files eligible for deletion."""
    tables = [ParquetTable(spark, name) for name in args.tables]
    thresholds = args.target_file_bytes, args.snapshot_age_ms, args.grace_ms
    run_nightly_maintenance(tables, args.output, args.now_ms, *thresholds)


def _plan_cleanup(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a Parquet table's unreferenced files, or print the cleanup statements for an Iceberg table."""
    table = _get_table(spark, args)
    if isinstance(table, IcebergTable):
        print(
            *table.cleanup_statements(args.now_ms, args.snapshot_age_ms, args.grace_ms),
            sep=";\n",
            end=";\n",
        )
    else:
        _show_or_write(
            find_unreferenced_files(
                table, args.now_ms, args.grace_ms, args.snapshot_age_ms
            ),
            args.output,
        )


def _plan_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the nightly maintenance plan: files to compact, snapshots to expire and orphan files."""
    lake = Lake.read(spark, args.inventories)
    plan = plan_maintenance(
        lake,
        args.output,
        args.now_ms,
        args.target_file_bytes,
        args.snapshot_age_ms,
        args.grace_ms,
    )
    plan.summary(lake).write.parquet(f"{args.output}/summary")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a dataset folder."""
    _show_or_write(all_queries()[args.name](spark, args.data), args.output)


def _parse_spec(value: str) -> JobSpec:
    try:
        return JobSpec.from_json(
            Path(value[1:]).read_text("utf-8") if value.startswith("@") else value
        )
    except (SpecError, OSError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_days_as_ms(value: str) -> int:
    return int(float(value) * DAY_MS)


def _add_source_arguments(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka-servers", help="host:port,host:port")
    source_group.add_argument("--archive", help="the path of an archived log")
    command.add_argument(
        "--archive-index",
        help="a shared folder in which runs note which files hold which offsets",
    )
    command.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for the connector",
    )


def _add_spec_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--job-config",
        dest="spec",
        type=_parse_spec,
        required=True,
        help="the spec as JSON, or @file",
    )
    command.add_argument("--topic", help="instead of the spec's")
    command.add_argument("--table", help="instead of the spec's")
    command.add_argument(
        "--location", help="where to create the table; by default the catalog decides"
    )


def _add_range_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--start-ts-ms",
        dest="start_ms",
        type=int,
        required=True,
        help="epoch milliseconds",
    )
    command.add_argument(
        "--end-ts-ms",
        dest="end_ms",
        type=int,
        required=True,
        help="epoch milliseconds, exclusive",
    )
    command.add_argument(
        "--guarded",
        action="store_true",
        help="skip the messages that the table holds already",
    )


def _add_catalog_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--format", choices=TABLE_FORMATS, help="by default that of the table's catalog"
    )
    command.add_argument(
        "--hms-uri", help="a Hive metastore, if the deployment configures no catalog"
    )
    command.add_argument(
        "--catalog",
        help="that metastore's name as an Iceberg catalog; by default the table's",
    )
    command.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)


def _add_table_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("--table", required=True)


def _add_retention_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("--now-ts-ms", dest="now_ms", type=int, default=now_ms())
    command.add_argument(
        "--snapshot-days",
        dest="snapshot_age_ms",
        type=_parse_days_as_ms,
        default=SNAPSHOT_MAX_AGE_MS,
    )
    command.add_argument(
        "--grace-days", dest="grace_ms", type=_parse_days_as_ms, default=ORPHAN_GRACE_MS
    )


def _add_output_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="a new folder for the result; by default its first rows are shown",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="landfall", description="Land JSON topics in partitioned tables."
    )
    parser.set_defaults(
        spec=None, table=None, location=None, format=None, hms_uri=None, catalog=None
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *argument_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(command)
        return command

    ingest_groups = _add_source_arguments, _add_spec_arguments, _add_catalog_arguments
    add_command("land", _land, *ingest_groups, _add_range_arguments)

    command = add_command(
        "land-topics",
        _land_topics,
        _add_source_arguments,
        _add_catalog_arguments,
        _add_range_arguments,
    )
    command.add_argument(
        "--job-specs", required=True, help="a Parquet table of spec_id and job_config"
    )

    command = add_command("backfill", _backfill, *ingest_groups, _add_range_arguments)
    command.add_argument("--window-minutes", type=int, default=WINDOW_MS // MINUTE_MS)

    command = add_command("resume", _resume, *ingest_groups, _add_output_arguments)
    command.add_argument(
        "--partitions",
        type=int,
        default=0,
        help="of a live topic, if the table lacks the highest",
    )

    add_command("repair", _repair, *ingest_groups)

    command = add_command("reload", _reload, *ingest_groups)
    command.add_argument("--dates", type=date.fromisoformat, nargs="+", required=True)

    command = add_command("stream", _stream, *ingest_groups)
    command.add_argument(
        "--checkpoint",
        required=True,
        help="the shared folder that holds the job's progress",
    )
    command.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '10 minutes'",
    )

    add_command("compact", _compact, _add_table_arguments, _add_catalog_arguments)
    add_command(
        "plan-cleanup",
        _plan_cleanup,
        _add_table_arguments,
        _add_catalog_arguments,
        _add_retention_arguments,
        _add_output_arguments,
    )

    command = add_command(
        "maintain", _maintain, _add_catalog_arguments, _add_retention_arguments
    )
    command.add_argument("--tables", nargs="+", required=True)
    command.add_argument(
        "--output", required=True, help="a new folder for the plans and lists"
    )

    command = add_command(
        "plan-maintenance", _plan_maintenance, _add_retention_arguments
    )
    command.add_argument(
        "--inventories", required=True, help="the folder of the lake's five inventories"
    )
    command.add_argument("--output", required=True, help="a new folder for the lists")
    command.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)

    command = add_command("query", _query, _add_output_arguments)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:30}{query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    command.add_argument("--data", required=True, help="the dataset folder")
    return parser
