"""Test multi-topic ingestion from a single archive. Malformed payloads and unusual topic names are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from landfall import ingest_topics, ingest_window
from landfall.jobs import topics
from landfall.scratch import get_shared_folder
from landfall.sources import ArchivedLog
from landfall.storage import glob_paths
from tests.building import (
    MINUTES_PER_DAY,
    SPEC,
    Message,
    archive_reads,
    create_log_df,
    ms,
    stopping_after,
)
from tests.comparing import assert_same_rows, values

SMALL_TOPICS = ("", "a/b=c", "small")
MESSAGES = (
    *(Message(n, n, {"id": n}) for n in range(100)),
    *(
        Message(n, n, {"id": f"{topic}{n}"}, topic=topic)
        for topic in SMALL_TOPICS
        for n in range(2)
    ),
)
SPECS = {topic: replace(SPEC, topic=topic) for topic in (SPEC.topic, *SMALL_TOPICS)}


@pytest.fixture
def archive(spark, tmp_path) -> ArchivedLog:
    return ArchivedLog(spark, str(tmp_path / "log"))


def test_small_topics_in_mixed_files_share_one_scan(spark, archive, new_table):
    archive.append(create_log_df(spark, *MESSAGES).coalesce(1))
    with archive_reads(spark) as read_counter:
        results = ingest_topics(
            spark, archive, SPECS, None, None, table_for=lambda _: new_table()
        )
    assert [result.report.n_written for result in results.values()] == [100, 2, 2, 2]
    # Expect three scans: one to count offsets, one shared by the small topics, and one to ingest the large topic.
    assert read_counter.n_read == 3 * len(MESSAGES)


def test_shared_scan_matches_separate_runs_for_edge_case_messages(
    spark, archive, new_table
):
    payloads = [
        None,
        b"",
        b"\xff{broken",
        {"id": None},
        {"id": ""},
        {"id": "twice"},
        {"id": "twice"},
    ]
    edge_cases = [
        Message(5 + n, -n * MINUTES_PER_DAY, payload, topic="")
        for n, payload in enumerate(payloads)
    ]
    messages_df = create_log_df(
        spark,
        *MESSAGES,
        *edge_cases,
        edge_cases[-1],
        Message(0, 0, {"id": "stray"}, topic=None),
    )
    messages_df = messages_df.withColumn(
        "kafka_timestamp", expr("IF(kafka_offset = 9, NULL, kafka_timestamp)")
    )
    archive.append(messages_df.coalesce(1))
    specs = SPECS | {"plain": replace(SPEC, topic="", primary_key=None, dedup_keys=())}
    tables = {spec: new_table() for spec in specs.values()}
    with archive_reads(spark) as read_counter:
        results = ingest_topics(
            spark, archive, specs, ms(1), None, table_for=tables.get, guarded=True
        )
    assert read_counter.n_read == 4 * messages_df.count()
    retry_results = ingest_topics(
        spark, archive, specs, ms(1), None, table_for=tables.get, guarded=True
    )
    for name in ("", "plain"):
        table = new_table()
        for shared_result in (results[name], retry_results[name]):
            standalone_report = ingest_window(
                spark, archive, specs[name], ms(1), None, table=table, guarded=True
            )
            assert shared_result.report.counts() == standalone_report.counts()
        assert_same_rows(
            shared_result.table.read().drop("processed_at"),
            table.read().drop("processed_at"),
        )
    assert_same_rows(
        shared_result.report.losses.by_partition(),
        standalone_report.losses.by_partition(),
    )


@pytest.mark.parametrize("is_mixed, has_folder", [(False, True), (True, False)])
def test_staging_requires_mixed_files_and_shared_folder(
    spark, archive, new_table, monkeypatch, is_mixed, has_folder
):
    messages_df = create_log_df(spark, *MESSAGES).coalesce(1)
    for batch_df in (
        [messages_df]
        if is_mixed
        else (messages_df.filter(col("topic") == topic) for topic in SPECS)
    ):
        archive.append(batch_df)
    monkeypatch.setattr(topics, "has_shared_folder", lambda _: has_folder)
    monkeypatch.delattr(topics, "temporarily_split")
    results = ingest_topics(
        spark, archive, SPECS, None, None, table_for=lambda _: new_table()
    )
    assert [result.report.n_written for result in results.values()] == [100, 2, 2, 2]


@pytest.mark.parametrize("most_listed", [0, 100])
def test_detects_mixed_topics_in_indexed_archive_with_many_partitions(
    spark, archive, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr(
        "landfall.operators.offset_ranges.MAX_LISTED_RANGES", most_listed
    )
    for offset in range(2):
        messages = (
            Message(offset, offset, partition=n, topic="ab"[n % 2]) for n in range(20)
        )
        archive.append(create_log_df(spark, *messages).coalesce(1))
    indexed_log = replace(archive, index=str(tmp_path / "index"))
    assert topics.RunRange(indexed_log, ["a", "b"], ms(0), None).mixed_topics() == [
        {"a": 20, "b": 20}
    ]
    assert (
        topics.RunRange(
            indexed_log, ["a", "b"], ms(MINUTES_PER_DAY), None
        ).mixed_topics()
        == []
    )


def test_staging_does_not_increase_messages_per_task(spark):
    messages_df = spark.range(0, 200, numPartitions=40).select(
        lit("small").alias("topic"), "id"
    )
    with topics._stage_topics(messages_df, ["small"], 2**27) as staged_dfs:
        assert (
            values(staged_dfs["small"].groupBy(spark_partition_id()).count(), "count")
            == [5] * 40
        )


def test_interrupted_run_removes_staged_data_and_restores_config(
    spark, archive, new_table
):
    archive.append(create_log_df(spark, *MESSAGES).coalesce(1))
    tables = {spec: new_table() for spec in SPECS.values()}
    folder = get_shared_folder(spark)
    state_before = spark.conf.getAll, glob_paths(spark, folder, "landfall-*")
    with stopping_after(tables[SPECS["small"]], "prepare"):
        ingest_topics(spark, archive, SPECS, None, None, table_for=tables.get)
    assert (spark.conf.getAll, glob_paths(spark, folder, "landfall-*")) == state_before
