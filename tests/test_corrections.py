"""Tests for merges, quarantine handling and rewrites of ingested tables. Malformed payloads are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landfall import RunReport, land
from landfall.jobs.erasure import find_deleted_keys, erase_users
from landfall.jobs.merge import merge_new_events
from landfall.jobs.quarantine import land_with_quarantine, redrive_quarantine
from landfall.jobs.repair import repair_from_log
from landfall.jobs.rewrite import (
    dedup_table,
    repair_null_timestamps,
    repartition_table,
    roll_back_runs,
)
from landfall.jobs.state import KeyedState
from landfall.jobs.totals import RunningTotals
from landfall.operators.decode import decode_keyed_rows
from landfall.sinks import ParquetTable, RowCountMismatch
from landfall.spec import Field
from tests.building import (
    MINUTES_PER_DAY,
    SPEC,
    Message,
    day,
    files_by_date,
    create_log_df,
    ms,
    stopping_after,
)
from tests.comparing import to_sorted_tuples, values

TIMESTAMP_SPEC = replace(SPEC.with_fields(Field("at", "string")), timestamp_field="at")


def test_merge_inserts_only_new_keys_and_is_idempotent(spark, new_table):
    table = new_table()
    spec = replace(SPEC, dedup_keys=("id", "n"))
    merge_new_events(
        create_log_df(spark, Message(0, 5 * MINUTES_PER_DAY, {"id": "a"})), spec, table
    )
    payloads = [{"id": "a"}, {"id": "a", "n": 1}, {"id": "A"}, {"id": "A"}]
    messages_df = create_log_df(
        spark,
        *(
            Message(offset, 0, payload)
            for offset, payload in enumerate(payloads, start=1)
        ),
    )
    assert merge_new_events(messages_df, spec, table) == RunReport(
        n_read=4, n_duplicate=1, n_skipped=1, n_written=2
    )
    assert merge_new_events(messages_df, spec, table) == RunReport(
        n_read=4, n_duplicate=1, n_skipped=3
    )
    assert values(table.read(), "kafka_offset") == [0, 2, 3]


def test_upsert_ignores_stale_updates_and_recovers_from_crash(spark, new_table):
    state = KeyedState(new_table(partition_by=()), ["id"])
    initial_df = create_log_df(
        spark, Message(0, 10, {"id": "a", "n": 1}), Message(1, 10, {"id": "b", "n": 1})
    )
    state.append(decode_keyed_rows(initial_df, SPEC))
    updates_df = create_log_df(
        spark,
        Message(2, 9, {"id": "a", "n": 2}),
        Message(3, 10, {"id": "b"}),
        Message(4, 0, {"id": ""}),
    )
    with stopping_after(state.table, "prepare"):
        state.merge(decode_keyed_rows(updates_df, SPEC), "outcome")
    assert to_sorted_tuples(state.read(), "id", "n") == [("a", 1), ("b", 1)]
    with stopping_after(state.table, "_insert"):
        state.merge(decode_keyed_rows(updates_df, SPEC), "outcome")
    assert state.merge(decode_keyed_rows(updates_df, SPEC), "outcome") == 0
    with stopping_after(state.table, "_stage"):
        state.fold()
    expected = [("", None, "inserted"), ("a", 1, None), ("b", None, "updated")]
    assert to_sorted_tuples(state.read(), "id", "n", "outcome") == expected


def test_upsert_appends_only_changed_rows_until_table_size_doubles(spark, new_table):
    def create_versioned_df(n_keys: int, version: int):
        return spark.range(n_keys).selectExpr("id", f"{version} AS version")

    state = KeyedState(new_table(partition_by=()), ["id"], ["version"])
    state.append(create_versioned_df(5000, 1))
    files = set(values(state.table.files(), "file_path"))
    assert (
        state.append(create_versioned_df(40, 2)),
        state.merge(create_versioned_df(40, 3), "outcome"),
    ) == (40, 40)
    assert state.table.read().count() == 5080 and files < set(
        values(state.table.files(), "file_path")
    )
    state.append(create_versioned_df(5000, 2))
    assert to_sorted_tuples(state.table.read().groupBy("version").count()) == [
        (2, 4960),
        (3, 40),
    ]


MIXED_MESSAGES = (
    Message(0, 3, {"id": "a"}),
    Message(1, 2, {"id": "a", "n": "unfit"}, partition=1),
    Message(2, 4, None, key=b"\xff"),
    Message(3, 5, b"\x00cut"),
    Message(4, 6, {"ID": "a"}),
    Message(5, 8, {"ID": "b"}),
    Message(6, 7, {"Id": "b", "ID": "ignored"}),
    Message(7, MINUTES_PER_DAY, {}),
)


def test_each_message_is_ingested_or_quarantined_after_crash(spark, new_table):
    table = new_table()
    quarantine = new_table()
    messages_df = create_log_df(spark, *MIXED_MESSAGES[:5])
    with stopping_after(table, "_insert"):
        land_with_quarantine(messages_df, SPEC, table, quarantine)
    for _ in range(2):
        land_with_quarantine(messages_df, SPEC, table, quarantine)
    assert values(table.read(), "kafka_offset") == [1]
    columns = (
        "kafka_offset",
        "reason",
        "kept_partition",
        "kept_offset",
        "msg_key",
        "msg_value",
    )
    assert to_sorted_tuples(quarantine.read(), *columns) == [
        (0, "duplicate", 1, 1, None, b'{"id": "a"}'),
        (2, "tombstone", None, None, b"\xff", None),
        (3, "unreadable", None, None, None, b"\x00cut"),
        (4, "null_key", None, None, None, b'{"ID": "a"}'),
    ]


def test_redrive_inserts_each_key_once_and_keeps_invalid_rows_quarantined(
    spark, new_table
):
    table, quarantine = new_table(), new_table()
    land_with_quarantine(
        create_log_df(spark, *MIXED_MESSAGES),
        SPEC,
        table,
        quarantine,
        reasons=["null_key"],
    )
    outcomes = to_sorted_tuples(
        redrive_quarantine(SPEC, table, quarantine, ["Id", "ID"]),
        "kafka_offset",
        "outcome",
    )
    assert outcomes == [
        (4, "already_landed"),
        (5, "duplicate"),
        (6, "inserted"),
        (7, "still_bad"),
    ]
    assert values(
        redrive_quarantine(SPEC, table, quarantine, ["Id", "ID"]), "outcome"
    ) == ["still_bad"]
    assert to_sorted_tuples(table.read(), "id", "kafka_offset") == [("a", 1), ("b", 6)]
    assert values(quarantine.read(), "kafka_offset") == [7]


def test_dedup_table_skips_clean_partitions_and_recovers_from_crash(spark, new_table):
    events = [(0, "a"), (1, "a"), (1, "b"), (2, "b"), (2, "c")]
    messages_df = create_log_df(
        spark,
        *(
            Message(n, day_index * MINUTES_PER_DAY, {"id": key})
            for n, (day_index, key) in enumerate(events)
        ),
    )
    table = new_table()
    land(messages_df, SPEC.without_dedup(), table)
    unaffected_files = files_by_date(table)[day(0)]
    with stopping_after(table, "_point_at"):
        dedup_table(table, ["id"])
    assert {0, 2, 4} < set(values(table.read(), "kafka_offset"))
    assert values(dedup_table(table, ["id"]), "n_removed") == [1]
    assert values(table.read(), "kafka_offset") == [0, 2, 4]
    files = files_by_date(table)
    assert dedup_table(table, ["id"]).isEmpty()
    assert files_by_date(table) == files and files[day(0)] == unaffected_files


def test_rollback_removes_only_rows_from_target_run(spark, new_table):
    table = new_table()
    land(
        create_log_df(
            spark, Message(0, 0, {"id": "a"}), Message(1, MINUTES_PER_DAY, {"id": "b"})
        ),
        SPEC,
        table,
        processed_at=ms(1),
    )
    land(
        create_log_df(spark, Message(2, MINUTES_PER_DAY, {"id": "c"})),
        SPEC,
        table,
        processed_at=ms(2),
    )
    assert roll_back_runs(table, table.read().filter("id = 'c'")) == [(str(day(1)),)]
    assert values(table.read(), "id") == ["a", "b"]


def test_timestamp_repair_rewrites_only_changed_partitions(spark, new_table):
    raw_timestamps = [
        (0, "2024-05-13T01:00:00"),
        (0, "2024-05-13 02:00:00"),
        (1, "soon"),
    ]
    messages_df = create_log_df(
        spark,
        *(
            Message(n, day_index * MINUTES_PER_DAY, {"id": n, "at": text})
            for n, (day_index, text) in enumerate(raw_timestamps)
        ),
    )
    table = new_table()
    land(messages_df, TIMESTAMP_SPEC, table)
    unaffected_files = files_by_date(table)[day(1)]
    repair_args = table, messages_df, TIMESTAMP_SPEC, ["yyyy-MM-dd HH:mm:ss"]
    assert to_sorted_tuples(repair_null_timestamps(*repair_args)) == [(0, 1)]
    assert values(table.read(), "at") == [
        None,
        datetime(2024, 5, 13, 1),
        datetime(2024, 5, 13, 2),
    ]
    files = files_by_date(table)
    assert repair_null_timestamps(*repair_args).isEmpty()
    assert files_by_date(table) == files and files[day(1)] == unaffected_files


def test_repartitioned_table_is_not_published_on_row_count_mismatch(
    spark, new_table, monkeypatch
):
    source_df = decode_keyed_rows(
        create_log_df(spark, Message(0, 0, {"id": "a"}), Message(1, 0, {"id": "b"})),
        TIMESTAMP_SPEC,
    )
    original_insert = ParquetTable._insert
    target = new_table()
    monkeypatch.setattr(
        ParquetTable,
        "_insert",
        lambda table, df: original_insert(table, df.filter("id = 'a'")),
    )
    with pytest.raises(RowCountMismatch):
        repartition_table(source_df, target, "at")
    assert not target.exists()


@pytest.mark.parametrize("n_switches", [None, 1, 2])
def test_repair_from_log_moves_rows_between_partitions_without_loss_or_duplication(
    spark, new_table, n_switches
):
    table = new_table()
    journal = new_table(partition_by=())
    correct = Message(0, 0, {"id": "a"})
    misdated = Message(1, 2 * MINUTES_PER_DAY, {"id": "b", "n": 7})
    placeholder = Message(2, MINUTES_PER_DAY, {"id": "stand-in"})
    missing_from_log = Message(9, MINUTES_PER_DAY, {"id": "lost"})
    land(
        create_log_df(
            spark, correct, misdated, misdated, placeholder, missing_from_log
        ),
        SPEC.without_dedup(),
        table,
        processed_at=ms(1),
    )
    unaffected_files = files_by_date(table)[day(0)]
    resent_messages = [
        Message(offset, MINUTES_PER_DAY, {"id": key})
        for offset, key in ((3, "a"), (4, "missed"), (5, "missed"))
    ]
    messages_df = create_log_df(
        spark,
        correct,
        Message(1, MINUTES_PER_DAY, {"id": "b"}),
        Message(2, MINUTES_PER_DAY, {}),
        *resent_messages,
    )

    if n_switches:
        with stopping_after(table, "_point_at", n_switches):
            repair_from_log(messages_df, SPEC, table, journal)
        assert values(table.read(), "id").count("b") >= 2
    repair = repair_from_log(messages_df, SPEC, table, journal)
    assert (repair.n_inserted, repair.n_corrected, repair.n_deleted) == (
        (0, 0, 0) if n_switches else (1, 2, 1)
    )
    expected = [
        ("a", None, day(0)),
        *((key, None, day(1)) for key in ("b", "b", "lost", "missed")),
    ]
    assert (
        to_sorted_tuples(table.read(), "id", "n", "event_date") == expected
        and files_by_date(table)[day(0)] == unaffected_files
    )
    assert set(values(table.read().filter("id = 'b'"), "processed_at")) == {
        datetime(2024, 5, 13, 0, 1)
    }


def test_erasure_purges_deleted_users_from_all_files_after_crash(spark, new_table):
    profiles = [
        (b"1", None),
        (b"1", b"{cut"),
        (b"2", None),
        (b"2", {}),
        (b"03", None),
        (None, None),
    ]
    deleted_keys_df = find_deleted_keys(
        create_log_df(
            spark,
            *(
                Message(n, n, payload, key=key)
                for n, (key, payload) in enumerate(profiles)
            ),
        )
    )
    table = new_table()
    user_events = [(0, 2), (1, 1), (1, 3), (1, None), (2, 1)]
    messages = (
        Message(n, day_index * MINUTES_PER_DAY, {"id": n, "n": user_id})
        for n, (day_index, user_id) in enumerate(user_events)
    )
    land(create_log_df(spark, *messages), SPEC, table)
    unaffected_files = files_by_date(table)[day(0)]
    with stopping_after(table, "_point_at"):
        erase_users(table, deleted_keys_df, "n")
    erasure = erase_users(table, deleted_keys_df, "n")
    assert values(erasure.erased, "n_erased") == [1] and values(table.read(), "n") == [
        None,
        2,
        3,
    ]
    data_files = Path(table.root().removeprefix("file:")).rglob("*.parquet")
    assert {
        user_id
        for path in data_files
        for user_id in pq.ParquetFile(path).read()["n"].to_pylist()
    } == {None, 2, 3}
    assert (
        files_by_date(table)[day(0)] == unaffected_files
        and erase_users(table, deleted_keys_df, "n").erased.isEmpty()
    )

    next_erasure = erase_users(
        ParquetTable(spark, table.name), spark.sql("SELECT binary('2') AS msg_key"), "n"
    )
    assert unaffected_files < set(values(next_erasure.leftovers, "object_path"))


def test_running_totals_retract_superseded_events_without_double_counting(
    spark, new_table
):
    totals = RunningTotals(
        new_table(), new_table(partition_by=()), ["id"], by="user", amount="n"
    )

    def load_batch(batch_id: int, *events: tuple) -> None:
        messages = (
            Message(10 * batch_id + n, minute, payload)
            for n, (minute, payload) in enumerate(events)
        )
        land(
            create_log_df(spark, *messages),
            SPEC.with_fields(Field("user", "string")),
            totals.source,
            processed_at=batch_id,
        )

    load_batch(
        1,
        (5, {"id": "a", "user": "x", "n": 3}),
        (5, {"id": "b", "user": "x"}),
        (5, {"id": "c", "user": "y", "n": 1}),
    )
    totals.refresh(1)
    load_batch(2, (1, {"id": "a", "n": -4}), (9, {"id": "c", "user": "z", "n": 8}))
    with stopping_after(totals.summary, "_insert"):
        totals.refresh(2)
    load_batch(3, (1, {"id": "d", "user": "w", "n": 2}))
    assert (totals.refresh(3), totals.refresh(4)) == (1, 0)
    assert to_sorted_tuples(totals.read()) == [
        (None, 1, -4, 2),
        ("w", 1, 2, 3),
        ("x", 1, None, 2),
        ("y", 1, 1, 1),
    ]
