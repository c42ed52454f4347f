"""Tests for single runs, multi-topic ingestion, backfills and recovery. Malformed payloads are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import lit

from landfall import (
    RunReport,
    SpecError,
    backfill_windows,
    compact_files,
    ingest_topics,
    ingest_window,
    land,
)
from landfall.functions.times import MINUTE_MS
from landfall.jobs.archive import archive_raw_messages
from landfall.jobs.backfill import (
    recover_missed_windows,
    reload_dates,
    resume_from_table,
)
from landfall.jobs.ingest import clean
from landfall.operators.runs import RUN_SCHEMA
from landfall.session import create_config_df
from landfall.sources import ArchivedLog
from landfall.spec import Field
from tests.building import (
    MINUTES_PER_DAY,
    SPEC,
    START,
    Message,
    archive_reads,
    day,
    files_by_date,
    create_log_df,
    ms,
    stopping_after,
)
from tests.comparing import assert_same_rows, to_sorted_tuples, values

MESSAGES = (
    Message(0, 5, {"id": "a", "n": 1}),
    Message(1, 1, {"id": "a", "n": 2}),
    Message(2, 6, {"n": 3}),
    Message(4, 7, b"{broken"),
    Message(5, 8, None),
    Message(6, MINUTES_PER_DAY, {"id": "b"}),
    Message(7, MINUTES_PER_DAY + 1, {"id": "a"}),
)


@pytest.fixture
def archive(spark, tmp_path) -> ArchivedLog:
    log = ArchivedLog(spark, str(tmp_path / "log"))
    log.append(create_log_df(spark, *MESSAGES))
    return log


def test_ingest_keeps_earliest_row_per_key_and_counts_dropped_rows(
    spark, archive, new_table
):
    table = new_table()
    report = ingest_window(
        spark, archive.path, SPEC.to_json(), ms(0), ms(2 * MINUTES_PER_DAY), table=table
    )
    assert report == RunReport(n_read=7, n_null_key=3, n_duplicate=2, n_written=2)
    written_rows = to_sorted_tuples(
        table.read(), "id", "n", "kafka_offset", "event_date"
    )
    assert written_rows == [("a", 2, 1, day(0)), ("b", None, 6, day(1))]
    assert len(set(values(table.read(), "processed_at"))) == 1


def test_writes_all_messages_without_primary_or_dedup_keys(spark, archive, new_table):
    report = land(
        archive.read(), replace(SPEC, primary_key=None, dedup_keys=()), new_table()
    )
    assert report == RunReport(n_read=7, n_written=7)


def test_invalid_messages_deduplicate_to_one_row_without_primary_key(
    spark, archive, new_table
):
    table = new_table()
    land(archive.read(), replace(SPEC, primary_key=None), table)
    assert values(table.read(), "kafka_offset") == [1, 2, 6]


def test_metadata_columns_can_be_keys_and_partition_source(spark, archive, new_table):
    table = new_table()
    spec = replace(
        SPEC,
        primary_key="processed_at",
        dedup_keys=("processed_at",),
        partition_source="processed_at",
    )
    land(archive.read(), spec, table, processed_at=ms(9 * MINUTES_PER_DAY))
    assert to_sorted_tuples(table.read(), "kafka_offset", "event_date") == [(1, day(9))]


def test_spec_without_fields_writes_lineage_columns(archive, new_table):
    assert (
        land(
            archive.read(),
            replace(SPEC, fields=(), primary_key=None, dedup_keys=()),
            new_table(),
        ).n_written
        == 7
    )


def test_compacts_far_future_partition_from_millis_parsed_as_seconds(spark, new_table):
    spec = replace(SPEC.with_fields(Field("at", "timestamp")), partition_source="at")
    table = new_table()
    for offset in range(2):
        land(
            create_log_df(spark, Message(offset, 0, {"id": "a", "at": 1716000000000})),
            spec,
            table,
        )
    assert compact_files(table) == [("+56347-11-17",)]
    assert to_sorted_tuples(table.partition_sizes().select("n_rows", "n_files")) == [
        (2, 1)
    ]


def test_table_is_created_for_invalid_messages_but_not_for_empty_range(
    spark, archive, new_table
):
    table = new_table()
    assert (
        ingest_window(spark, archive, SPEC, ms(20), ms(30), table=table) == RunReport()
    )
    assert not table.exists()
    assert ingest_window(spark, archive, SPEC, ms(6), ms(10), table=table) == RunReport(
        n_read=3, n_null_key=3
    )
    assert (
        ingest_window(
            spark,
            archive,
            SPEC,
            ms(9 * MINUTES_PER_DAY),
            None,
            table=table,
            guarded=True,
        )
        == RunReport()
    )
    assert table.read().count() == 0


@pytest.mark.parametrize(
    "spec", ["{}", replace(SPEC, timestamp_field="id", timestamp_format="yyyy-bb")]
)
def test_invalid_spec_fails_before_reading_source(spark, spec):
    with pytest.raises(SpecError):
        ingest_window(spark, "/no/such/log", spec, 0, 1)


def test_rerun_is_idempotent_only_when_guarded(archive, new_table):
    table = new_table()
    land(archive.read(), SPEC, table)
    assert land(archive.read(), SPEC, table, guarded=True) == RunReport(
        7, 3, 2, n_skipped=2
    )
    assert values(table.read(), "kafka_offset") == [1, 6]
    land(archive.read(), SPEC, table)
    assert values(table.read(), "kafka_offset") == [1, 1, 6, 6]


def test_guarded_retry_completes_partial_write(archive, new_table):
    table = new_table()
    table.append_evolving(clean(archive.read(), SPEC).filter("id = 'a'"))
    report = land(archive.read(), SPEC, table, guarded=True)
    assert (report.n_skipped, report.n_written) == (1, 1)
    assert values(table.read(), "kafka_offset") == [1, 6]


@pytest.mark.parametrize("end_ms", [ms(10), ms(9 * MINUTES_PER_DAY), None])
def test_guarded_retry_computes_message_stats_once(spark, archive, new_table, end_ms):
    table = new_table()
    first_run = ingest_window(spark, archive, SPEC, ms(0), end_ms, table=table)
    with archive_reads(spark) as reads:
        retry = ingest_window(
            spark, archive, SPEC, ms(0), end_ms, table=table, guarded=True
        )
    assert retry.counts() == first_run.counts() | {
        "n_skipped": first_run.n_written,
        "n_written": 0,
    }
    # Expect three scans: resolve the offset range, compute message stats, and ingest the messages.
    assert reads.n_read == 3 * len(MESSAGES)


@pytest.mark.parametrize(
    "most_listed, end_ms",
    [(100, ms(MINUTES_PER_DAY)), (100, None), (0, ms(MINUTES_PER_DAY))],
)
def test_guarded_run_skips_same_edge_case_messages_with_precomputed_bounds(
    spark, archive, new_table, monkeypatch, most_listed, end_ms
):
    monkeypatch.setattr(
        "landfall.operators.offset_ranges.MAX_LISTED_RANGES", most_listed
    )
    late = Message(
        9, -30 * MINUTES_PER_DAY, {"id": "late", "topic": "sport"}, partition=1
    )
    edge_cases = create_log_df(
        spark,
        Message(2, 3, {"id": ""}, partition=1),
        late,
        late,
        Message(12, 4, {"id": "new"}, partition=1),
    )
    archive.append(edge_cases)
    for shift, column in enumerate(["kafka_timestamp", "topic"], start=1):
        overrides = {
            column: lit(None).cast(edge_cases.schema[column].dataType),
            "kafka_offset": edge_cases.kafka_offset + 20 * shift,
        }
        archive.append(edge_cases.filter("kafka_offset = 2").withColumns(overrides))
    spec = SPEC.with_fields(Field("topic", "string"))
    messages = archive.read(SPEC.topic, ms(0), end_ms)
    precomputed_table = new_table()
    reference_table = new_table()
    for table in (precomputed_table, reference_table):
        land(messages.filter("kafka_offset != 12"), spec, table)
    report = ingest_window(
        spark, archive, spec, ms(0), end_ms, table=precomputed_table, guarded=True
    )
    assert report == land(messages, spec, reference_table, guarded=True)
    assert_same_rows(
        precomputed_table.read().drop("processed_at"),
        reference_table.read().drop("processed_at"),
    )
    assert values(
        precomputed_table.read().filter("id IN ('late', 'new')"), "kafka_offset"
    ) == [9, 12]
    assert report.losses.n_lost == sum(values(report.losses.by_partition(), "n_lost"))


def test_guarded_run_skips_existing_rows_at_reused_table_location(archive, new_table):
    table = new_table()
    land(archive.read(), SPEC, table)
    reregistered_table = table.under_name(f"{table.name}_again")
    assert land(archive.read(), SPEC, reregistered_table, guarded=True).n_written == 0


def test_rejected_specs_do_not_block_other_specs(spark, archive, new_table):
    tables = {name: new_table() for name in ("events", "silent", "retyped")}
    land(archive.read(), SPEC, tables["retyped"])
    configs = {
        "invalid": json.dumps({"app_name": "x"}),
        "good": SPEC.to_json(),
        "same table": SPEC,
        "silent": replace(SPEC, topic="silent", table="silent"),
        "retyped": replace(SPEC, table="retyped", fields=(Field("id", "long"),)),
    }
    outcomes = ingest_topics(
        spark, archive, configs, None, None, table_for=lambda spec: tables[spec.table]
    )
    assert [result.outcome for result in outcomes.values()] == [
        "rejected",
        "landed",
        "rejected",
        "empty",
        "rejected",
    ]
    assert "'topic' is missing" in outcomes["invalid"].reason
    assert tables["events"].read().count() == 2 and not tables["silent"].exists()


def test_raw_archive_is_lossless_and_replayable(archive, new_table):
    raw_table = new_table(partition_by=["topic", "event_date"])
    messages = archive.read()
    archive_raw_messages(messages.filter("kafka_offset < 5"), raw_table, guarded=True)
    archive_raw_messages(messages, raw_table, guarded=True)
    assert_same_rows(raw_table.read().select(messages.columns), messages)
    assert values(clean(raw_table.read(), SPEC), "kafka_offset") == [1, 6]


def test_backfill_matches_per_window_runs(spark, tmp_path, new_table):
    rng = Random(1)
    log = ArchivedLog(spark, str(tmp_path / "log"))
    messages = (
        Message(
            n,
            n / 4 + rng.choice([0, 0, -9, 4]),
            {"id": rng.choice([*"abcde", None])},
            partition=n % 3,
        )
        for n in range(120)
    )
    log.append(create_log_df(spark, *messages))
    backfill_table = new_table()
    incremental_table = new_table()
    total = backfill_windows(
        spark, log, SPEC, backfill_table, ms(3), ms(24), 7 * MINUTE_MS
    )
    reports = [
        ingest_window(
            spark, log, SPEC, ms(start), ms(start + 7), table=incremental_table
        )
        for start in (3, 10, 17)
    ]
    assert_same_rows(
        backfill_table.read().drop("processed_at"),
        incremental_table.read().drop("processed_at"),
    )
    assert total.counts() == {
        name: sum(report.counts()[name] for report in reports)
        for name in total.counts()
    }


def test_recovery_resumes_after_interruption_and_is_idempotent(
    spark, archive, new_table
):
    ended_at = START + timedelta(days=2)
    run_history = [
        (1, "events", ms(0), ms(10), 1, "success", START, ended_at),
        (2, "events", 0, 2**62, 1, "failed", START, None),
    ]
    table = new_table()
    ledger = new_table(partition_by=())
    args = (
        archive.read(),
        create_config_df(spark, run_history, RUN_SCHEMA),
        SPEC,
        table,
        ledger,
    )
    assert (
        recover_missed_windows(*args, until_ms=ms(MINUTES_PER_DAY + 5)) == RunReport()
    )
    with stopping_after(table, "_insert"):
        recover_missed_windows(*args)
    assert recover_missed_windows(*args) == RunReport(n_read=2, n_skipped=2)
    assert recover_missed_windows(*args) == RunReport()
    assert values(table.read(), "kafka_offset") == [6, 7]
    assert to_sorted_tuples(ledger.read()) == [
        ("events", ms(MINUTES_PER_DAY), ms(MINUTES_PER_DAY + 10))
    ]


def test_resume_starts_after_max_offsets_in_table(spark, new_table):
    table = new_table()
    assert (
        resume_from_table(
            create_log_df(spark, *MESSAGES[:5]), SPEC, table
        ).report.n_written
        == 1
    )
    resumed = resume_from_table(
        create_log_df(spark, *MESSAGES, Message(40, 0, {"id": "c"}, partition=1)),
        SPEC,
        table,
    )
    assert to_sorted_tuples(resumed.positions, "kafka_partition", "start_offset") == [
        (0, 2),
        (1, 40),
    ]
    assert values(table.read(), "kafka_offset") == [1, 6, 7, 40]


def test_reload_overwrites_or_clears_only_selected_date_partitions(spark, new_table):
    messages = create_log_df(
        spark, *(Message(n, n * MINUTES_PER_DAY, {"id": "a"}) for n in range(3))
    )
    table = new_table()
    land(messages, SPEC.without_dedup(), table)
    original_files = files_by_date(table)[day(0)]
    for _ in range(2):
        reload_dates(messages, SPEC, table, [day(1), day(2)])
        assert values(table.read(), "event_date") == [day(0), day(1)]
    assert files_by_date(table)[day(0)] == original_files


def test_empty_run_does_not_evolve_table_schema(spark, archive, new_table):
    table = new_table()
    extended_spec = SPEC.with_fields(Field("extra", "int"))
    land(archive.read(), SPEC, table)
    assert (
        ingest_window(spark, archive, extended_spec, ms(100), ms(110), table=table)
        == RunReport()
    )
    assert land(archive.read("silent"), extended_spec, table) == RunReport()
    assert "extra" not in table.read().columns


def test_offset_gap_between_runs_is_reported_only_by_earlier_run(
    spark, archive, new_table, caplog
):
    table = new_table()
    columns = (
        "from_offset",
        "until_offset",
        "n_read",
        "n_lost",
        "n_gaps",
        "first_lost",
    )
    earlier_run = ingest_window(spark, archive, SPEC, ms(0), ms(7), table=table)
    later_run = ingest_window(spark, archive, SPEC, ms(7), None, table=table)
    assert to_sorted_tuples(earlier_run.losses.by_partition(), *columns) == [
        (0, 4, 3, 1, 1, 3)
    ]
    assert to_sorted_tuples(later_run.losses.by_partition(), *columns) == [
        (4, 8, 4, 0, 0, None)
    ]
    assert caplog.text.count("lost offsets") == 1


@pytest.mark.parametrize("bounds", [(None, None), (ms(0), None), (ms(0), ms(10))])
def test_empty_topics_do_not_add_archive_scans(spark, tmp_path, new_table, bounds):
    archive = ArchivedLog(spark, str(tmp_path / "log"))
    sc = spark.sparkContext
    archive.append(create_log_df(spark, Message(0, 0, {"id": "a"})))

    def count_spark_jobs(n_specs: int) -> int:
        specs = {n: replace(SPEC, topic=f"silent-{n}") for n in range(n_specs)}
        job_group = f"{tmp_path}/{n_specs}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        outcomes = ingest_topics(
            spark, archive, specs, *bounds, table_for=lambda _: new_table()
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert {outcome.outcome for outcome in outcomes.values()} == {"empty"}
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_spark_jobs(6) == count_spark_jobs(1)


@pytest.mark.parametrize("most_listed", [0, 1, 100])
def test_multi_topic_ingest_tracks_offset_ranges_and_losses_per_topic(
    spark, tmp_path, new_table, monkeypatch, most_listed
):
    monkeypatch.setattr(
        "landfall.operators.offset_ranges.MAX_LISTED_RANGES", most_listed
    )
    events_by_topic = {
        "one": [(0, -1), (1, 0), (2, -5), (3, 10)],
        "other": [(0, 1), (3, 2), (5, 10), (6, 3)],
    }
    archive = ArchivedLog(spark, str(tmp_path / "log"))
    archive.append(
        create_log_df(
            spark,
            *(
                Message(n, minute, {"id": n}, topic=topic)
                for topic in events_by_topic
                for n, minute in events_by_topic[topic]
            ),
        )
    )
    specs = {topic: replace(SPEC, topic=topic) for topic in events_by_topic}
    outcomes = ingest_topics(
        spark, archive, specs, ms(0), ms(10), table_for=lambda _: new_table()
    ).values()
    assert [values(outcome.table.read(), "kafka_offset") for outcome in outcomes] == [
        [1, 2],
        [0, 3],
    ]
    assert [outcome.report.losses.n_lost for outcome in outcomes] == [0, 3]
