"""Tests for payload decoding. All payloads are synthetic, and some are intentionally malformed."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from landfall.jobs.ingest import clean
from landfall.operators.decode import decode, payload_text
from landfall.reports.payloads import profile_field_quality
from landfall.session import settings
from landfall.spec import Field, JobSpec
from tests.building import SPEC, Message, day, create_log_df
from tests.comparing import to_sorted_tuples, values

# Raw JSON values and their expected decoded values, by field type.
VALID_VALUES_BY_TYPE = {
    "string": {
        '""': "",
        "1.50": "1.5",
        "true": "true",
        '{"b": 1, "a": [2]}': '{"b":1,"a":[2]}',
        '"\\u00e9"': "é",
    },
    "long": {"7": 7, '"7"': None, "7.0": None, str(2**63): None, '""': None},
    "integer": {str(2**31 - 1): 2**31 - 1, str(2**31): None},
    "short": {"-32768": -32768, "32768": None},
    "byte": {"127": 127, "128": -128, "255": -1, "256": None, "-129": None},
    "double": {"1.5": 1.5, "2": 2.0, '"1.5"': None, "[1]": None},
    "float": {"0.25": 0.25, "true": None},
    "boolean": {"false": False, '"true"': None, "1": None},
    "timestamp": {
        '"2024-05-18T02:40:00+09:00"': datetime(2024, 5, 17, 17, 40),
        '"2024-05-18T02:40:00"': datetime(2024, 5, 18, 2, 40),
        '"2024-05-18T02:40Z"': datetime(2024, 5, 18, 2, 40),
        '"2024-05-18 02:40:00.25-0130"': datetime(2024, 5, 18, 4, 10, 0, 250_000),
        '"2024-05-18"': datetime(2024, 5, 18),
        "1716000000": datetime(2024, 5, 18, 2, 40),
        '"soon"': None,
    },
    "date": {
        '"2024-05-18T23:59:00"': date(2024, 5, 18),
        '"2024-02-30"': None,
        "20240518": None,
    },
    "binary": {'"AAEC"': b"\x00\x01\x02", '"!"': None},
    "decimal(4,2)": {
        "1.005": Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        "99.995": None,
        '"free"': None,
    },
    "decimal(30,2)": {
        "1234567890123456789012.345": Decimal("1234567890123456789012.35"),
        '"1e3"': 1000,
        "15e-1": 1.5,
    },
}

# Values that Spark's lenient parser would silently misparse. For duplicate JSON keys, the last value is used.
MISLEADING_VALUES_BY_TYPE = {
    "decimal(10,3)": ['"12,5"', '"1,000"', '1, "x": "free"'],
    "timestamp": [
        '"12:30:00"',
        "1716000000000000",
        '"1716000000"',
        '"2024"',
        '"2024-05"',
    ],
    "date": ['"7"', '"20240513"', '"2024"', '"2024-05-13", "x": 5'],
    "double": ['"Infinity"', '"-INF"', '1.5, "x": "warm"'],
    "float": ['"+Infinity"'],
    "long": ['1, "x": "x"', '1, "x": 1.0'],
    "boolean": ['true, "x": 1'],
    "binary": ['"AAEC", "x": "!"'],
}


def decode_to_tuples(spark, spec: JobSpec, payloads, *columns: str) -> list[tuple]:
    """Decode the payloads and return the selected ``columns`` as tuples, in input order."""
    messages_df = create_log_df(
        spark, *(Message(offset, 0, payload) for offset, payload in enumerate(payloads))
    )
    return [
        row[1:]
        for row in to_sorted_tuples(decode(messages_df, spec), "kafka_offset", *columns)
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("type_name", VALID_VALUES_BY_TYPE)
def test_invalid_value_nulls_only_its_field(spark, type_name, ansi):
    spec = replace(SPEC, fields=(Field("x", type_name), Field("id", "string")))
    payloads = [
        f'{{"x": {text}, "id": "a"}}'.encode()
        for text in VALID_VALUES_BY_TYPE[type_name]
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert decode_to_tuples(spark, spec, payloads, "x", "id") == [
            (value, "a") for value in VALID_VALUES_BY_TYPE[type_name].values()
        ]


@pytest.mark.parametrize("type_name", VALID_VALUES_BY_TYPE)
def test_decoded_value_is_unaffected_by_invalid_sibling_field(spark, type_name):
    spec = replace(SPEC, fields=(Field("x", type_name), Field("id", "long")))
    payloads = [
        f'{{"id": "unfit", "x": {text}}}'.encode()
        for text in VALID_VALUES_BY_TYPE[type_name]
    ]
    assert decode_to_tuples(spark, spec, payloads, "x") == [
        (value,) for value in VALID_VALUES_BY_TYPE[type_name].values()
    ]


@pytest.mark.parametrize("type_name", MISLEADING_VALUES_BY_TYPE)
def test_value_requiring_lenient_parsing_is_null_and_counted_as_invalid(
    spark, type_name
):
    spec = replace(SPEC, fields=(Field("x", type_name), Field("id", "string")))
    payloads = [
        f'{{"x": {text}, "id": "a"}}'.encode()
        for text in [*MISLEADING_VALUES_BY_TYPE[type_name], "null"]
    ]
    assert decode_to_tuples(spark, spec, payloads, "x", "id") == [(None, "a")] * len(
        payloads
    )
    quality_df = profile_field_quality(
        create_log_df(spark, *(Message(0, 0, payload) for payload in payloads)), [spec]
    )
    assert to_sorted_tuples(
        quality_df.filter("field_name = 'x'"), "n_unfit", "n_missing"
    ) == [(len(payloads) - 1, 1)]


def test_decode_requires_complete_json_object(spark):
    expected_by_payload = {
        b'{"id":"a","n":1,"other":2}': ("a", 1),
        b'{"ID":"a","n":1}': (None, 1),
        b'{"id":"a","id":"b"}': ("b", None),
        b"{'id':'a'}": ("a", None),
        b'\n {"id":"a"} and more': ("a", None),
        b'{"id":"a","n":': (None, None),
        b'{"n":"unfit","id":"a","cut': (None, None),
        b'[{"id":"a"}]': (None, None),
        b"null": (None, None),
        b"\xff\xfe": (None, None),
        b"": (None, None),
        None: (None, None),
    }
    assert decode_to_tuples(spark, SPEC, expected_by_payload, "id", "n") == list(
        expected_by_payload.values()
    )


def test_decodes_field_at_end_of_large_payload(spark):
    assert decode_to_tuples(
        spark, SPEC, [{"filler": "x" * 3_000_000, "id": "a"}], "id"
    ) == [("a",)]


def test_field_names_with_dots_spaces_and_backticks_are_treated_literally(spark):
    names = ("a.b", "a b", "a`b", "payload", "topic")
    fields = tuple(Field(name, "long") for name in names)
    spec = replace(SPEC, fields=fields, primary_key="a.b", dedup_keys=("a`b",))
    messages_df = create_log_df(
        spark, Message(0, 0, dict.fromkeys(names, 1)), Message(1, 1, {"a": {"b": 1}})
    )
    assert to_sorted_tuples(clean(messages_df, spec), *names) == [(1, 1, 1, 1, 1)]


def test_timestamp_must_fully_match_format(spark):
    spec = replace(
        SPEC.with_fields(Field("at", "string")),
        timestamp_field="at",
        partition_source="at",
    )
    invalid_values = [
        "2024-05-18T23:40:00.123",
        "2024-05-18T23:40:00Z",
        "2024-05-18 23:40:00",
        "2024-02-30T00:00:00",
        "",
        5,
    ]
    rows = decode_to_tuples(
        spark,
        spec,
        [{"at": text} for text in ["2024-05-18T23:40:00", *invalid_values]],
        "at",
        "event_date",
    )
    assert rows == [
        (datetime(2024, 5, 18, 23, 40), date(2024, 5, 18)),
        *[(None, None)] * len(invalid_values),
    ]


def test_event_date_accounts_for_timezone_offset(spark):
    spec = replace(
        SPEC.with_fields(Field("at", "string")),
        timestamp_field="at",
        timestamp_format="yyyy/MM/dd HH:mmXXX",
        partition_source="at",
    )
    assert decode_to_tuples(
        spark, spec, [{"at": "2024/05/18 08:59+09:00"}], "event_date"
    ) == [(date(2024, 5, 17),)]


def test_string_field_can_be_partition_source(spark):
    spec = replace(SPEC, partition_source="id")
    rows = decode_to_tuples(
        spark, spec, [{"id": "2024-05-18"}, {"id": "never"}], "event_date"
    )
    assert rows == [(date(2024, 5, 18),), (None,)]


def test_event_date_is_utc_date_of_kafka_timestamp(spark):
    messages_df = create_log_df(
        spark, Message(0, -0.001), Message(1, 0), Message(2, 1439)
    )
    assert values(decode(messages_df, SPEC), "event_date") == [day(-1), day(0), day(0)]


def test_clean_drops_unparseable_keys_but_keeps_empty_string_keys(spark):
    messages_df = create_log_df(
        spark,
        Message(0, 0, {"id": ""}),
        Message(1, 0, {"id": "2024-05-18T02:40:00"}),
        Message(2, 0, {}),
    )
    assert values(clean(messages_df, SPEC), "kafka_offset") == [0, 1]
    assert values(
        clean(messages_df, replace(SPEC, timestamp_field="id")), "kafka_offset"
    ) == [1]


def test_with_payload_text_preserves_valid_utf8_and_nulls_invalid(spark):
    payloads = [" é\n".encode(), b"", b"caf\xe9", None]
    messages_df = create_log_df(
        spark, *(Message(offset, 0, payload) for offset, payload in enumerate(payloads))
    )
    texts = to_sorted_tuples(payload_text(messages_df), "kafka_offset", "payload_text")
    assert texts == [(0, " é\n"), (1, ""), (2, None), (3, None)]
