"""Test helpers for building synthetic logs and specs, instrumenting jobs and injecting failures."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta, timezone
from itertools import count
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from landfall.functions.times import MINUTE_MS, epoch_ms
from landfall.session import create_config_df
from landfall.sinks import ParquetTable
from landfall.sources import archive
from landfall.spec import Field, JobSpec
from tests.comparing import to_sorted_tuples

START = datetime(2024, 5, 13, tzinfo=timezone.utc)
MINUTES_PER_DAY = 24 * 60

SPEC = JobSpec(
    app_name="test",
    topic="events",
    table="events",
    fields=(Field("id", "string"), Field("n", "long")),
    primary_key="id",
    dedup_keys=("id",),
)


class Message(NamedTuple):
    """A test message with a timestamp ``minute`` minutes after ``START``. Dict payloads are serialized as JSON."""

    offset: int
    minute: float
    payload: dict | bytes | None = None
    partition: int = 0
    key: bytes | None = None
    topic: str = SPEC.topic


def ms(minute: float) -> int:
    return epoch_ms(START) + int(minute * MINUTE_MS)


def day(day_offset: int) -> date:
    return START.date() + timedelta(days=day_offset)


def create_log_df(spark: SparkSession, *messages: Message) -> DataFrame:
    rows = [
        (
            message.topic,
            message.partition,
            message.offset,
            START + timedelta(minutes=message.minute),
            0,
            message.key,
            (
                json.dumps(message.payload).encode()
                if isinstance(message.payload, dict)
                else message.payload
            ),
        )
        for message in messages
    ]
    return create_config_df(
        spark,
        rows,
        "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, timestamp_type int, "
        "msg_key binary, msg_value binary",
    )


def roundtrip_single_file(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a single Parquet file with many small row groups and read it back."""
    df.coalesce(1).write.option("parquet.block.size", 8192).parquet(path)
    return df.sparkSession.read.parquet(path)


def files_by_date(table: ParquetTable) -> dict[date | None, set[str]]:
    files = {}
    for event_date, path in to_sorted_tuples(table.files(), "event_date", "file_path"):
        files.setdefault(event_date, set()).add(path)
    return files


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def uses_bypass_merge_shuffle(df: DataFrame) -> bool:
    """Return whether the final shuffle of ``df`` writes directly to disk instead of buffering in memory."""
    shuffle = df._jdf.queryExecution().executedPlan().execute().dependencies().head()
    return (
        shuffle.shuffleHandle().getClass().getSimpleName()
        == "BypassMergeSortShuffleHandle"
    )


@contextmanager
def insert_plans(table: ParquetTable) -> Iterator[list[str]]:
    """Capture the query plan of each append to ``table`` in this context, using the settings active for that append."""
    original_insert, plans = table._insert, []

    def explain_then_insert(df):
        statement = f"EXPLAIN FORMATTED INSERT INTO {table.sql_name} TABLE {{rows}}"
        plans.append(table.spark.sql(statement, rows=df).first().plan)
        original_insert(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "_insert", explain_then_insert)
        yield plans


class ReadCounter:
    """Count message reads from instrumented DataFrames using a Spark accumulator."""

    def __init__(self, spark: SparkSession):
        self._reads = spark.sparkContext.accumulator(0)

    @property
    def n_read(self) -> int:
        return self._reads.value

    def watch(self, messages: DataFrame) -> DataFrame:
        accumulator = self._reads

        def count_read(_topic):
            accumulator.add(1)
            return True

        return messages.filter(udf(count_read, "boolean").asNondeterministic()("topic"))


@contextmanager
def archive_reads(spark: SparkSession) -> Iterator[ReadCounter]:
    """Count reads from archives opened in this context. Each scan counts every message in the archive."""
    counter = ReadCounter(spark)
    as_messages = archive._as_messages
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            archive,
            "_as_messages",
            lambda archive_df, topics: as_messages(counter.watch(archive_df), topics),
        )
        yield counter


@contextmanager
def stopping_after(target: object, method: str, n_calls: int = 1) -> Iterator[None]:
    """Simulate a crash right after ``method`` has run ``n_calls`` times, and assert that the block raises it."""
    original = getattr(target, method)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == n_calls:
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(target, method, call_then_fail)
        yield
