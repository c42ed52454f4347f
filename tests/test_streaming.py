"""Test each streaming job across restarts, including failures after a write. Malformed payloads are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from landfall.functions.times import HOUR_MS
from landfall.session import settings
from landfall.sources import ArchivedLog
from landfall.spec import Field
from landfall.streaming import changes, dedup, ingest, monitors
from tests.building import (
    MINUTES_PER_DAY,
    SPEC,
    Message,
    ReadCounter,
    day,
    files_by_date,
    create_log_df,
    stopping_after,
)
from tests.comparing import to_sorted_tuples, values


class FileBackedTopic:
    """A directory that simulates a Kafka topic, with a checkpoint location for the consuming job."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._log = ArchivedLog(spark, str(folder / "inbox"))
        self.checkpoint = str(folder / "checkpoint")

    def send(self, *messages: Message) -> None:
        self._log.append(create_log_df(self._spark, *messages).coalesce(1))

    def stream(self, **options):
        return self._log.stream(**options)


@pytest.fixture
def topic(spark, tmp_path) -> FileBackedTopic:
    return FileBackedTopic(spark, tmp_path)


def test_batch_replay_is_idempotent(topic, new_table):
    table = new_table()

    def run():
        ingest.ingest_incremental(
            topic.stream(), SPEC, table, topic.checkpoint
        ).awaitTermination()

    topic.send(
        Message(0, 0, {"id": "a"}),
        Message(1, 1, {"id": "a"}),
        Message(0, 0, {"id": "x"}, topic="other"),
    )
    run()
    topic.send(
        Message(2, -9 * MINUTES_PER_DAY, {"id": "a"}), Message(3, 2, {"id": "b"})
    )
    with stopping_after(table, "_insert"):
        run()
    run()
    assert values(table.read(), "kafka_offset") == [0, 2, 3]


def test_processing_time_trigger_keeps_running_and_retains_only_latest_marker(
    topic, new_table, tmp_path
):
    table = new_table()
    topic.send(Message(0, 0, {"id": "a"}))
    query = ingest.ingest_incremental(
        topic.stream(), SPEC, table, topic.checkpoint, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        topic.send(Message(1, 1, {"id": "b"}))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(table.read(), "id") == ["a", "b"]
    assert [marker.name for marker in (tmp_path / "checkpoint/begun").iterdir()] == [
        "1"
    ]


def test_max_batch_bytes_splits_backlog_into_micro_batches(topic, new_table):
    table = new_table()
    for offset in range(2):
        topic.send(Message(offset, offset, {"id": "a"}))
    ingest.ingest_incremental(
        topic.stream(max_batch_bytes=1), SPEC, table, topic.checkpoint
    ).awaitTermination()
    assert values(table.read(), "kafka_offset") == [0, 1]


def test_new_spec_fields_evolve_schema_without_rewrite(topic, new_table):
    table = new_table()
    topic.send(Message(0, 0, {"id": "a", "extra": 1}))
    ingest.ingest_incremental(
        topic.stream(), SPEC, table, topic.checkpoint
    ).awaitTermination()
    files_before = files_by_date(table)[day(0)]
    topic.send(Message(1, 1, {"id": "b", "extra": 2}))
    evolved_spec = SPEC.with_fields(Field("extra", "int"))
    ingest.ingest_incremental(
        topic.stream(), evolved_spec, table, topic.checkpoint
    ).awaitTermination()
    assert to_sorted_tuples(table.read(), "id", "extra") == [("a", None), ("b", 2)]
    assert files_before < files_by_date(table)[day(0)]


def test_fan_out_recovers_from_failure_between_table_writes(topic, new_table):
    events_table = new_table()
    other_table = new_table()
    unrouted_table = new_table()
    routes = [(SPEC, events_table), (replace(SPEC, topic="other"), other_table)]
    topic.send(
        *(
            Message(0, 0, {"id": name}, topic=name)
            for name in ("events", "other", "new", "newer")
        )
    )
    with stopping_after(other_table, "prepare"):
        ingest.fan_out_topics(
            topic.stream(), routes, unrouted_table, topic.checkpoint
        ).awaitTermination()
    assert (events_table.read().count(), other_table.read().count()) == (1, 0)
    ingest.fan_out_topics(
        topic.stream(), routes, unrouted_table, topic.checkpoint
    ).awaitTermination()
    assert (values(events_table.read(), "id"), values(other_table.read(), "id")) == (
        ["events"],
        ["other"],
    )
    assert values(unrouted_table.read(), "msg_value") == [
        b'{"id": "new"}',
        b'{"id": "newer"}',
    ]


def test_fan_out_materializes_batch_once_before_writers_start(
    spark, topic, new_table, monkeypatch
):
    read_counter = ReadCounter(spark)
    read_counts_at_start = []
    original_concurrently = ingest.concurrently

    def spy_concurrently(*args):
        read_counts_at_start.append(read_counter.n_read)
        return original_concurrently(*args)

    monkeypatch.setattr(ingest, "concurrently", spy_concurrently)
    for name in ("events", "other", "new"):
        topic.send(Message(0, 0, {"id": name}, topic=name))
    routes = [(SPEC, new_table()), (replace(SPEC, topic="other"), new_table())]
    ingest.fan_out_topics(
        read_counter.watch(topic.stream()), routes, new_table(), topic.checkpoint
    ).awaitTermination()
    assert (read_counts_at_start, read_counter.n_read) == ([3], 3)


def test_fan_out_handles_empty_batches_idle_topics_and_edge_case_messages(
    topic, new_table
):
    tables = {name: new_table() for name in ("events", "broken", "silent")}
    unrouted_table = new_table()
    routes = [
        (replace(SPEC.without_dedup(), topic=name), table)
        for name, table in tables.items()
    ]
    topic.send()
    ingest.fan_out_topics(
        topic.stream(), routes, unrouted_table, topic.checkpoint
    ).awaitTermination()
    assert unrouted_table.read().count() == 0 and not any(
        table.exists() for table in tables.values()
    )

    duplicate = Message(0, 0, {"id": ""})
    topic.send(
        duplicate,
        duplicate,
        Message(1, 0, {"id": None}),
        Message(0, 0, None, topic="new"),
        Message(0, 0, topic=None),
    )
    topic.send(Message(0, 0, b"{broken", topic="broken"))
    ingest.fan_out_topics(
        topic.stream(), routes, unrouted_table, topic.checkpoint
    ).awaitTermination()
    assert values(tables["events"].read(), "id") == ["", ""]
    assert tables["broken"].read().count() == 0 and not tables["silent"].exists()
    assert to_sorted_tuples(unrouted_table.read(), "topic", "msg_value") == [
        ("new", None)
    ]


def test_dedup_state_persists_across_restarts_and_retries(topic, new_table):
    table = new_table()

    def run():
        dedup.dedup_unbounded(
            topic.stream(), SPEC, table, topic.checkpoint
        ).awaitTermination()

    topic.send(Message(0, 0, {"id": "a"}), Message(1, 0, {}))
    run()
    topic.send(
        Message(2, 900 * MINUTES_PER_DAY, {"id": "a"}),
        Message(3, -900 * MINUTES_PER_DAY, {"id": "b"}),
        Message(4, 0, {"id": "b"}),
    )
    with stopping_after(table, "_insert"):
        run()
    topic.send(Message(5, 0, {"id": "b"}), Message(6, 0, {"id": "c"}))
    run()
    run()
    assert values(table.read(), "id") == ["a", "b", "c"]
    assert values(table.read(), "kafka_offset") in ([0, 3, 6], [0, 4, 6])


def test_dedup_respects_shuffle_partitions_and_salts_hot_key_without_python_udf(
    spark, topic, new_table, capsys
):
    topic.send(*(Message(offset, 0, {"id": "hot"}) for offset in range(20_000)))
    with settings(spark, {"spark.sql.shuffle.partitions": 11}):
        query = dedup.dedup_unbounded(
            topic.stream(), SPEC, new_table(), topic.checkpoint
        )
    query.awaitTermination()
    key_state, salted_state = query.lastProgress.stateOperators
    assert (key_state.numShufflePartitions, key_state.numRowsTotal) == (
        11,
        1,
    ) and 500 < salted_state.numRowsTotal <= 1024
    query.explain()
    assert "Arrow" not in capsys.readouterr().out and any(
        name.startswith("rocksdb") for name in key_state.customMetrics
    )


@pytest.mark.parametrize("n_before", [0, 5])
def test_batch_with_single_future_timestamp_does_not_mark_subsequent_messages_late(
    topic, new_table, n_before
):
    table, late_table = new_table(), new_table()
    batches = [
        [Message(n, n, {"id": n}) for n in range(n_before)],
        [Message(10, 900 * MINUTES_PER_DAY, {"id": "wrong clock"})],
    ]
    for batch in filter(None, [*batches, [Message(11, 11, {"id": "punctual"})]]):
        topic.send(*batch)
        dedup.dedup_within_watermark(
            topic.stream(), SPEC, table, late_table, HOUR_MS, topic.checkpoint
        ).awaitTermination()
    assert (
        values(table.read(), "kafka_offset") == [*range(n_before), 10, 11]
        and late_table.read().isEmpty()
    )


def test_watermark_dedup_evicts_expired_keys_and_stores_late_messages(topic, new_table):
    table, late_table = new_table(), new_table()

    def run():
        dedup.dedup_within_watermark(
            topic.stream(), SPEC, table, late_table, HOUR_MS, topic.checkpoint
        ).awaitTermination()

    topic.send(
        Message(0, 0, {"id": "forgotten"}),
        Message(1, 100, {"id": "remembered"}),
        Message(2, 100, {}, partition=1),
        Message(3, 900 * MINUTES_PER_DAY, {"id": "wrong clock"}, partition=2),
    )
    run()
    topic.send(
        Message(4, 101, {"id": "forgotten"}),
        Message(5, 41, {"id": "remembered"}),
        Message(6, 39, {"id": "x"}),
    )
    for target, method in ((late_table, "_insert"), (table, "set_properties")):
        with stopping_after(target, method):
            run()
    run()
    assert values(table.read(), "kafka_offset") == [0, 1, 3, 4]
    assert values(late_table.read(), "kafka_offset") == [6]


def test_out_of_order_change_does_not_overwrite_row_or_restore_deleted_key(
    topic, new_table
):
    table = new_table(partition_by=())

    def run():
        changes.apply_changes(
            topic.stream(), SPEC, table, "key", topic.checkpoint
        ).awaitTermination()

    topic.send(
        Message(0, 5, {"n": 1}, key=b"kept"),
        Message(1, 5, None, key=b"gone"),
        Message(2, 5, {"n": 1}, key=b""),
    )
    run()
    topic.send(
        Message(3, 4, {"n": 2}, key=b"kept"),
        Message(4, 9, b"", key=b"kept"),
        Message(5, 4, {"n": 2}, key=b"gone"),
        Message(6, 6, {}, key=b""),
        Message(7, 6, {"n": 2}, key=b"\xff"),
    )
    with stopping_after(table, "_insert"):
        run()
    run()
    assert to_sorted_tuples(changes.get_live_rows(table, "key"), "key", "n") == [
        ("", None),
        ("kept", 1),
    ]


def test_window_counts_include_late_messages_without_double_counting(topic, new_table):
    table = new_table()

    def run():
        monitors.monitor_window_health(
            topic.stream(), table, topic.checkpoint
        ).awaitTermination()

    topic.send(Message(0, 0, {}), Message(1, 5 * MINUTES_PER_DAY, None))
    run()
    topic.send(Message(2, 9.99, b"{cut"))
    with stopping_after(table, "_point_at"):
        run()
    run()
    assert to_sorted_tuples(
        table.read(),
        "window_start",
        "n_messages",
        "n_tombstones",
        "n_unreadable",
        "payload_bytes",
    ) == [
        (datetime(2024, 5, 13), 2, 0, 1, 6),
        (datetime(2024, 5, 18), 1, 1, 0, 0),
    ]


def test_late_bad_payload_merges_two_incidents(topic, new_table):
    table, bursts_table = new_table(), new_table()
    topic.send(
        Message(0, 0, b""),
        Message(1, 20, b"?"),
        Message(2, 30.001, b"?"),
        Message(3, 25, {}),
        Message(4, 25),
    )
    monitors.monitor_bad_payload_incidents(
        topic.stream(), table, bursts_table, topic.checkpoint
    ).awaitTermination()
    assert values(table.read(), "n_messages") == [1, 1, 1]
    topic.send(Message(5, 10, b"?"))
    monitors.monitor_bad_payload_incidents(
        topic.stream(), table, bursts_table, topic.checkpoint
    ).awaitTermination()
    assert values(table.read(), "n_messages") == [1, 3]


def test_incidents_merge_across_midnight_and_restart_without_rewriting_other_partitions(
    topic, new_table
):
    table, bursts_table = new_table(), new_table()

    def run():
        monitors.monitor_bad_payload_incidents(
            topic.stream(), table, bursts_table, topic.checkpoint
        ).awaitTermination()

    midnight_messages = [
        Message(n, minute, b"?", partition=1)
        for n, minute in enumerate([2 * MINUTES_PER_DAY - 1, 2 * MINUTES_PER_DAY + 1])
    ]
    topic.send(
        *midnight_messages,
        *(
            Message(n, minute, b"?")
            for n, minute in enumerate(
                [3 * MINUTES_PER_DAY - 8, 3 * MINUTES_PER_DAY + 8, 5 * MINUTES_PER_DAY]
            )
        ),
    )
    run()
    files_before = files_by_date(table)
    topic.send(Message(3, 3 * MINUTES_PER_DAY + 1, b"?"))
    with stopping_after(table, "_point_at"):
        run()
    run()
    assert to_sorted_tuples(table.read(), "event_date", "n_messages") == [
        (day(1), 2),
        (day(2), 3),
        (day(5), 1),
    ]
    files_after = files_by_date(table)
    assert (files_after[day(1)], files_after[day(5)]) == (
        files_before[day(1)],
        files_before[day(5)],
    )


def test_later_batch_fills_offset_gap(topic, new_table):
    table = new_table(partition_by=())
    edges_table = new_table(partition_by=())
    metric_columns = (
        "first_offset",
        "last_offset",
        "n_messages",
        "n_missing",
        "n_gaps",
        "complete_until",
    )

    def run():
        monitors.monitor_offset_progress(
            topic.stream(), table, edges_table, topic.checkpoint
        ).awaitTermination()

    topic.send(*(Message(offset, 0) for offset in (30, 31, 33, 2**33)))
    run()
    assert to_sorted_tuples(table.read(), *metric_columns) == [
        (30, 2**33, 4, 2**33 - 33, 2, 32)
    ]
    topic.send(Message(32, 0), Message(29, 0))
    with stopping_after(edges_table, "replace_all"):
        run()
    run()
    assert to_sorted_tuples(table.read(), *metric_columns) == [
        (29, 2**33, 6, 2**33 - 34, 1, 34)
    ]
