"""Source for Kafka messages archived as Parquet."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.files import data_files
from landfall.operators.log_time import LogWindow, resolve_window
from landfall.operators.offset_ranges import OffsetRanges
from landfall.sources.archive_index import find_files_in_time_range, refresh_index
from landfall.storage import literal_path

ARCHIVE_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, msg_timestamp timestamp, timestamp_type int, "
    "msg_key binary, msg_value binary"
)
_MESSAGE_NAMES = {
    "msg_offset": "kafka_offset",
    "msg_partition": "kafka_partition",
    "msg_timestamp": "kafka_timestamp",
}


def to_archive_schema(messages: DataFrame) -> DataFrame:
    """Rename message columns to match the archive schema."""
    return messages.withColumnsRenamed(
        {name: archive_name for archive_name, name in _MESSAGE_NAMES.items()}
    )


@dataclass(frozen=True)
class ArchivedLog:
    """A Parquet file or folder of messages from any number of topics, read the same way as live Kafka.

    For a large archive, set ``index`` to a dedicated folder on shared storage. The index is updated incrementally as
    files arrive, and lets a run open only the files near its time range.
    """

    spark: SparkSession
    path: str
    index: str | None = None

    def read(
        self,
        topic: str | None = None,
        start_ms: int | None = None,
        end_ms: int | None = None,
    ) -> DataFrame:
        """Read messages from ``topic`` (all topics by default) with a log time in [start_ms, end_ms)."""
        return self.window(
            None if topic is None else [topic], start_ms, end_ms
        ).messages

    def window(
        self, topics: Collection[str] | None, start_ms: int | None, end_ms: int | None
    ) -> LogWindow:
        """Read multiple topics, returning the messages and the offset ranges that the time bounds resolve to."""
        archive_df = self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.path)
        if (
            self.index is not None
            and (start_ms, end_ms) != (None, None)
            and len(archive_df.inputFiles()) > 1
        ):
            index_df = refresh_index(
                self.index, data_files(self.spark, [self.path]), self._read_files
            )
            paths = find_files_in_time_range(
                _as_messages(index_df, topics), start_ms, end_ms
            )
            archive_df = self._read_files(paths) if paths else archive_df.limit(0)
        return resolve_window(_as_messages(archive_df, topics), start_ms, end_ms)

    def _read_files(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(ARCHIVE_SCHEMA).option("basePath", self.path)
        return _as_messages(reader.parquet(*map(literal_path, paths)), None)

    def stream(
        self, topic: str | None = None, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Read the archive folder as a stream, including files that arrive later."""
        reader = self.spark.readStream.schema(ARCHIVE_SCHEMA)
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return _as_messages(
            reader.parquet(self.path), None if topic is None else [topic]
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages to the archive folder as new files."""
        to_archive_schema(messages).write.mode("append").parquet(self.path)

    def replay(self, batches: Iterable[DataFrame]) -> Iterator[DataFrame]:
        """Replay historical messages by appending one batch at a time and yielding the stream after each."""
        for messages in batches:
            self.append(messages)
            yield self.stream()


def _as_messages(archive_df: DataFrame, topics: Collection[str] | None) -> DataFrame:
    messages = archive_df.withColumnsRenamed(_MESSAGE_NAMES)
    return (
        messages
        if topics is None
        else messages.filter(col("topic").isin(sorted(topics)))
    )
