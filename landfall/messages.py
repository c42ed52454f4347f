"""The common message schema used throughout the library, regardless of source.

Columns: ``topic``, ``kafka_partition``, ``kafka_offset``, ``kafka_timestamp``, ``timestamp_type``, ``msg_key`` and
``msg_value``. Landed rows retain the three ``kafka_`` columns, so offset-based operators work on them as well.
"""

TOPIC_PARTITION_COLUMNS = ("topic", "kafka_partition")

# Columns that identify a message within its topic.
PARTITION_OFFSET_COLUMNS = ("kafka_partition", "kafka_offset")
