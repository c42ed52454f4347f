"""Archival of raw messages, with lineage columns but no payload schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from landfall.messages import TOPIC_PARTITION_COLUMNS
from landfall.operators.decode import derive_event_date, payload_text
from landfall.operators.lookups import filter_to_message_bounds, anti_join_on_offsets
from landfall.sinks import Table


def append_raw_messages(
    messages: DataFrame, table: Table, *, guarded: bool = False
) -> None:
    """Append raw messages from any topic, dated by Kafka timestamp. If ``guarded``, skip those already in the table."""
    if guarded and table.exists():
        messages = anti_join_on_offsets(
            messages,
            filter_to_message_bounds(table.read(), messages),
            within=TOPIC_PARTITION_COLUMNS,
        )
    table.append_evolving(derive_event_date(messages))


def archive_raw_messages(
    messages: DataFrame, table: Table, *, guarded: bool = False
) -> None:
    """Archive raw messages beyond broker retention, adding ``payload_text`` and ``n_bytes`` for querying.

    Archived rows keep the message schema, so any job or report can later run on ``table.read()``.
    """
    append_raw_messages(
        payload_text(messages).withColumn("n_bytes", octet_length("msg_value")),
        table,
        guarded=guarded,
    )
