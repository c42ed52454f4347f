from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql.functions import unix_seconds

from landfall.files import list_folder
from landfall.jobs.ingest import clean
from landfall.sources import ArchivedLog, KafkaLog, open_source, read_topic, specs
from landfall.sources.kafka import from_connector
from tests.building import SPEC, Message, create_log_df, ms
from tests.comparing import assert_same_rows, to_sorted_tuples, values


def test_archive_round_trips_messages(spark, tmp_path):
    messages_df = create_log_df(
        spark,
        Message(0, 0, b"\xff", key=b""),
        Message(2**40, 5),
        Message(0, 0, topic="other"),
    )
    ArchivedLog(spark, str(tmp_path)).append(messages_df)
    assert_same_rows(
        ArchivedLog(spark, str(tmp_path)).read().select(messages_df.columns),
        messages_df,
    )
    assert values(
        read_topic(spark, str(tmp_path), "events", ms(1), ms(10)), "kafka_offset"
    ) == [2**40]


def test_reads_archive_partitioned_by_topic(spark, tmp_path):
    ArchivedLog(spark, str(tmp_path / "topic=events")).append(
        create_log_df(spark, Message(7, 0)).drop("topic")
    )
    assert to_sorted_tuples(
        read_topic(spark, str(tmp_path), "events"), "topic", "kafka_offset"
    ) == [("events", 7)]


def test_kafka_options_set_timestamp_bounds_and_tolerate_data_loss(spark):
    assert open_source(spark, "kafka://one:9092,two:9092").options(
        "events", 1716000000000, 1716000600000
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingTimestamp": "1716000000000",
        "startingOffsetsByTimestampStrategy": "latest",
        "endingTimestamp": "1716000600000",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
    }


def test_extra_connector_options_override_defaults(spark):
    options = KafkaLog(spark, "one:9092", {"failOnDataLoss": "true"}).options(None)
    assert options.items() >= {
        ("failOnDataLoss", "true"),
        ("subscribePattern", ".*"),
        ("startingOffsets", "earliest"),
    }


def test_connector_records_are_ingested_like_archived_records(spark):
    kafka_df = spark.sql(
        """SELECT binary('k') AS key, binary('{"id": "a"}') AS value, 'events' AS topic, 3 AS partition, 9L AS offset,
                  timestamp_millis(0) AS timestamp, 0 AS timestampType"""
    )
    assert to_sorted_tuples(
        clean(from_connector(kafka_df), SPEC), "id", "kafka_partition", "kafka_offset"
    ) == [("a", 3, 9)]


def test_list_folder_includes_hidden_empty_and_temporary_files(spark, tmp_path):
    files = {
        "top": b"1",
        "d=1/.hidden": b"22",
        "d=1/_temporary/0/empty": b"",
        "d=a b%2F+/part": b"333",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (1000, 1000))
    listing_df = list_folder(spark, str(tmp_path)).withColumn(
        "modified_at", unix_seconds("modified_at")
    )
    assert to_sorted_tuples(listing_df) == sorted(
        (f"file:{tmp_path / name}", len(content), 1000)
        for name, content in files.items()
    )


def test_read_job_configs_has_no_row_limit(spark, tmp_path):
    spark.range(10_001).selectExpr("id AS spec_id", "'{}' AS job_config").write.parquet(
        f"{tmp_path}/specs"
    )
    assert list(specs.read_job_configs(spark, f"{tmp_path}/specs")) == list(
        range(10_001)
    )


def test_kafka_read_resumes_after_given_offsets(spark):
    options = (
        KafkaLog(spark, "one:9092")
        .after("events", {0: 41, 2: 2**40}, n_partitions=4)
        .options("events")
    )
    assert json.loads(options["startingOffsets"]) == {
        "events": {"0": 42, "1": -2, "2": 2**40 + 1, "3": -2}
    }
    assert (
        KafkaLog(spark, "one:9092")
        .after("events", {})
        .options("events")["startingOffsets"]
        == "earliest"
    )


def test_indexed_archive_prunes_files_without_dropping_late_messages(spark, tmp_path):
    def append_hour(hour: int) -> set[str]:
        """Append one hour of messages as a single file and return the set of new file names.

        Offsets are far apart across Kafka partitions, and every tenth message is two days late.
        """
        minutes = range(60 * hour, 60 * hour + 60)
        messages = [
            Message(10**n + m, m - 2880 * (m % 10 == 5), partition=n)
            for m in minutes
            for n in (1, 2, 6)
        ]
        files_before = set(folder.glob("*.parquet"))
        unindexed_log.append(create_log_df(spark, *messages).coalesce(1))
        return {path.name for path in set(folder.glob("*.parquet")) - files_before}

    folder = tmp_path / "log"
    unindexed_log = ArchivedLog(spark, str(folder))
    indexed_log = ArchivedLog(spark, str(folder), f"{tmp_path}/index")
    files_by_hour = [append_hour(hour) for hour in range(5)]
    for bounds in (
        (ms(115), ms(125)),
        (None, ms(60)),
        (ms(290), None),
        (ms(900), ms(910)),
    ):
        assert_same_rows(
            indexed_log.read("events", *bounds), unindexed_log.read("events", *bounds)
        )

    files_by_hour.append(append_hour(5))
    for name in files_by_hour[0] | files_by_hour[1] | files_by_hour[4]:
        (folder / name).write_bytes(b"damaged on purpose, so that opening it fails")
    for hour in (2, 5):
        window_df = indexed_log.read("events", ms(60 * hour + 20), ms(60 * hour + 30))
        assert {Path(path).name for path in window_df.inputFiles()} == files_by_hour[
            hour
        ] and window_df.count() == 30
