from __future__ import annotations

import json

import pytest
from pyspark.sql.types import DecimalType, IntegerType, LongType

from landfall.queries.dataset import STANDARD_SPECS
from landfall.spec import Field, JobSpec, SpecError

MINIMAL_SPEC = {
    "app_name": "a",
    "topic": "t",
    "table": "raw.t",
    "fields": [{"name": "id", "type": "string"}],
}


def make_spec(**overrides) -> JobSpec:
    return JobSpec.from_json(json.dumps(MINIMAL_SPEC | overrides))


def make_string_fields(*names: str) -> list[dict]:
    return [{"name": name, "type": "string"} for name in names]


def test_missing_and_null_options_use_defaults_and_unknown_keys_are_ignored():
    spec = make_spec(primary_key=None, dedup_keys=None, owner="someone")
    assert (spec.primary_key, spec.dedup_keys, spec.timestamp_field) == (None, (), None)
    assert (spec.timestamp_format, spec.partition_source) == (
        "yyyy-MM-dd'T'HH:mm:ss",
        "kafka_timestamp",
    )
    assert spec.columns == (
        "id",
        "kafka_timestamp",
        "kafka_partition",
        "kafka_offset",
        "event_date",
        "processed_at",
    )


@pytest.mark.parametrize(
    ("name", "data_type"),
    [
        (" Long ", LongType()),
        ("INT", IntegerType()),
        ("Decimal( 12 , 2 )", DecimalType(12, 2)),
    ],
)
def test_type_names_are_trimmed_and_lowercased(name, data_type):
    assert Field("x", name).data_type == data_type


@pytest.mark.parametrize(
    "name",
    [
        "bigint",
        "decimal",
        "decimal(10)",
        "decimal(39,0)",
        "decimal(2,3)",
        "array<int>",
        "",
    ],
)
def test_unsupported_type_names_are_rejected(name):
    with pytest.raises(SpecError, match="has type"):
        make_spec(fields=[{"name": "id", "type": name}])


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({"topic": None}, "'topic' is missing"),
        ({"fields": "id"}, "must be a list"),
        ({"fields": [{"name": "id"}]}, "'type' is missing"),
        ({"fields": make_string_fields("id", "id")}, "declared twice"),
        ({"fields": make_string_fields("id", "ID")}, "declared twice"),
        ({"fields": make_string_fields("kafka_offset")}, "added column"),
        ({"fields": make_string_fields("event_date")}, "added column"),
        ({"primary_key": "ID"}, "'ID' is neither"),
        ({"dedup_keys": ["id", "event_type"]}, "'event_type' is neither"),
        ({"partition_source": "created"}, "'created' is neither"),
    ],
)
def test_invalid_spec_raises_descriptive_error(changes, reason):
    with pytest.raises(SpecError, match=reason):
        make_spec(**changes)


@pytest.mark.parametrize("text", ["", "{", "[]", "null", None])
def test_spec_must_be_json_object(text):
    with pytest.raises(SpecError):
        JobSpec.from_json(text)


def test_event_date_field_is_allowed_as_partition_source():
    assert (
        make_spec(
            fields=make_string_fields("event_date"), partition_source="event_date"
        ).columns.count("event_date")
        == 1
    )


def test_undeclared_timestamp_field_is_skipped_with_warning(caplog):
    assert make_spec(timestamp_field="ID").parsed_field is None
    assert "'ID' is not declared" in caplog.text


@pytest.mark.parametrize("spec", STANDARD_SPECS, ids=lambda spec: spec.topic)
def test_spec_round_trips_through_json(spec):
    assert JobSpec.from_json(spec.to_json()) == spec
