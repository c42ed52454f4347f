"""Group bad payloads by error category so they can be triaged from a few representative examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    count,
    lit,
    map_entries,
    when,
)

from landfall.functions.payloads import (
    field_value,
    is_readable,
    normalize_field_name,
    top_level_values,
)
from landfall.operators.decode import with_computed_once
from landfall.operators.dedup import keep_earliest
from landfall.spec import LINEAGE_COLUMNS, JobSpec

# Regexes that classify a malformed payload from its full text. The first match takes precedence.
MALFORMED_PAYLOAD_PATTERNS = {
    "blank": r"\A\s*\z",
    "object with broken syntax": r"(?s)\A\s*\{.*\}\s*\z",
    "cut-off object": r"\A\s*\{",
    "array": r"\A\s*\[",
    "binary data": r"[\x00-\x08\x0E-\x1F�]",
    "object encoded as a string": r'\A\s*"\s*\{',
    "lone JSON value": r'(?s)\A\s*(null|true|false|-?\d[\d.eE+-]*|".*")\s*\z',
    "markup": r"\A\s*<",
    "text before an object": r'\{\s*"',
}


def cluster_bad_payloads(messages: DataFrame, specs: Sequence[JobSpec]) -> DataFrame:
    """Group unreadable payloads (all topics) and payloads with no valid key (the specs' topics) by error category.

    Unreadable payloads are classified by text pattern. Key errors are classified by whether the primary key is absent,
    null, of the wrong type, or spelled differently (one category per spelling). Returns one row per category
    (``family``) with its message count, time range and earliest message as an example. Tombstones are not failures.
    """
    payload = col("msg_value")
    topic = col("topic")
    key_by_topic = {
        spec.topic: field
        for spec in specs
        for field in spec.fields
        if field.name == spec.primary_key
    }
    key_checks = (
        when(topic == name, field_value(payload, key).isNotNull())
        for name, key in key_by_topic.items()
    )
    key_name = coalesce(
        *(when(topic == name, key.name) for name, key in key_by_topic.items()), lit("")
    )
    bad_messages = messages.filter(
        payload.isNotNull() & ~coalesce(*key_checks, is_readable(payload))
    )

    entries = col("entries")
    error_category = when(
        entries.isNull(), _classify_malformed_payload(payload.cast("string"))
    ).otherwise(_classify_key_error(entries, key_name))
    classified = with_computed_once(
        bad_messages, "entries", map_entries(top_level_values(payload))
    ).select(
        when(entries.isNull(), "unreadable").otherwise("keyless").alias("failure"),
        error_category.alias("family"),
        topic,
        *LINEAGE_COLUMNS,
        payload,
    )
    aggregates = {"n_messages": count("*"), "last_seen": F.max("kafka_timestamp")}
    errors_by_topic = keep_earliest(
        classified, ["failure", "family", "topic"], **aggregates
    )
    aggregates = {
        "n_messages": F.sum("n_messages"),
        "last_seen": F.max("last_seen"),
        "n_topics": count("*"),
    }
    return keep_earliest(
        errors_by_topic, ["failure", "family"], **aggregates
    ).selectExpr(
        "failure",
        "family",
        "n_messages",
        "n_topics",
        "kafka_timestamp AS first_seen",
        "last_seen",
        "topic AS example_topic",
        "kafka_partition AS example_partition",
        "kafka_offset AS example_offset",
        "coalesce(try_validate_utf8(string(msg_value)), concat('0x', hex(msg_value))) AS example_payload",
    )


def _classify_malformed_payload(text: Column) -> Column:
    return coalesce(
        *(
            when(text.rlike(pattern), category)
            for category, pattern in MALFORMED_PAYLOAD_PATTERNS.items()
        ),
        lit("plain text"),
    )


def _classify_key_error(entries: Column, key_name: Column) -> Column:
    non_null_fields = F.filter(entries, lambda entry: entry["value"].isNotNull())["key"]
    similar_name = array_min(
        F.filter(
            non_null_fields,
            lambda name: normalize_field_name(name) == normalize_field_name(key_name),
        )
    )
    return (
        when(array_size(entries) == 0, "empty object")
        .when(array_contains(non_null_fields, key_name), "key of the wrong type")
        .when(similar_name.isNotNull(), concat(lit("key sent as "), similar_name))
        .when(array_contains(entries["key"], key_name), "key is null")
        .otherwise("key is absent")
    )
