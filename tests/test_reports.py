"""Tests for report guarantees not covered by row comparisons. Malformed payloads are synthetic."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, desc

from landfall.functions.times import DAY_MS, timestamp_literal
from landfall.queries.dataset import WEEK_END_MS, Dataset
from landfall.reports import payloads, runs, traffic, triage
from landfall.scratch import materialize
from landfall.sources import ArchivedLog
from landfall.spec import Field, JobSpec
from tests.building import SPEC, Message, create_log_df, ms
from tests.comparing import assert_same_rows, to_sorted_tuples, values


def make_sequential_log(spark, input_payloads):
    return create_log_df(
        spark,
        *(
            Message(offset, offset, payload)
            for offset, payload in enumerate(input_payloads)
        ),
    )


def test_single_outlier_determines_inferred_type(spark):
    input_payloads = [
        {"whole": 1, "huge": 1, "real": 1, "flag": True, "quoted": 1, "a.b": None},
        {
            "whole": -(2**63),
            "huge": 2**63,
            "real": 7.0,
            "flag": None,
            "quoted": "2",
            "nested": {"x": 1},
        },
        b"{'whole': 'first', 'whole': 3, 'huge': 1e3, 'real': 2, 'quoted': 3} and more",
        b'{"whole": "cut',
    ]
    assert to_sorted_tuples(
        payloads.infer_fields(make_sequential_log(spark, input_payloads)).drop("topic")
    ) == [
        ("a.b", "string", True, 0),
        ("flag", "boolean", True, 1),
        ("huge", "double", False, 3),
        ("nested", "string", True, 1),
        ("quoted", "string", False, 3),
        ("real", "double", False, 3),
        ("whole", "long", False, 3),
    ]


def test_draft_specs_are_valid_and_have_no_type_mismatches(spark, folders, tmp_path):
    messages = Dataset(spark, folders["sample"]).log.read()
    payloads.write_draft_specs(
        materialize(payloads.infer_fields(messages)), f"{tmp_path}/drafts"
    )
    drafts = [
        JobSpec.from_json(text)
        for text in values(spark.read.text(f"{tmp_path}/drafts"), "value")
    ]
    assert sorted(spec.topic for spec in drafts) == values(
        messages.select("topic").distinct(), "topic"
    )
    assert set(values(payloads.profile_field_quality(messages, drafts), "n_unfit")) == {
        0
    }


def test_sample_is_uniform_deterministic_and_written_unchanged(spark, tmp_path):
    messages = create_log_df(
        spark,
        *(
            Message(offset, offset % 40 * 1440, {"n": offset})
            for offset in range(8_000)
        ),
    )
    sampled_offsets = values(
        payloads.sample_messages(messages, f"{tmp_path}/one"), "kafka_offset"
    )
    reordered_df = messages.repartition(5).sortWithinPartitions(desc("kafka_offset"))
    assert (
        values(
            payloads.sample_messages(reordered_df, f"{tmp_path}/two"), "kafka_offset"
        )
        == sampled_offsets
    )
    assert len(sampled_offsets) == 800 and abs(
        sum(offset < 4_000 for offset in sampled_offsets) - 400
    ) <= 2.5 * math.sqrt(800)
    written_df = ArchivedLog(spark, f"{tmp_path}/one").read().select(messages.columns)
    assert_same_rows(
        written_df, messages.filter(col("kafka_offset").isin(sampled_offsets))
    )


def test_bad_payloads_are_grouped_into_expected_clusters(spark):
    clusters = {
        "array": [b"[]", b'[{"id": "a"}]'],
        "binary data": [b"\x00\x01", b"\xff\xfe"],
        "blank": [b"", b" \n"],
        "cut-off object": [b'{"id": "a', b"{"],
        "empty object": [{}],
        "key is absent": [{"n": 1}, {"other": 2}],
        "key is null": [{"id": None}],
        "key sent as _ID": [{"_ID": "a"}],
        "lone JSON value": [b"42", b"null"],
        "markup": [b"<html>"],
        "object with broken syntax": [b"{id: 1}"],
        "plain text": [b"oops"],
    }
    input_payloads = [
        None,
        {"id": "fine"},
        *(payload for examples in clusters.values() for payload in examples),
    ]
    result = triage.cluster_bad_payloads(
        make_sequential_log(spark, input_payloads), [SPEC]
    )
    assert to_sorted_tuples(result, "family", "n_messages") == [
        (name, len(examples)) for name, examples in clusters.items()
    ]


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id >= 295000 THEN 'late' WHEN id < 2000 THEN 'warm' ELSE string(id) END"
    messages = spark.range(300_000).selectExpr(
        "'events' AS topic", f"binary({key_expr}) AS msg_key"
    )
    assert [
        bytes.fromhex(key) for key in values(traffic.find_hot_keys(messages), "key_hex")
    ] == [b"hot", b"late"]


def test_forecast_has_no_data_leakage_from_target_day(spark, folders):
    messages = Dataset(spark, folders["sample"]).log.read()
    sunday_ms = WEEK_END_MS - DAY_MS
    history_only_forecast = traffic.forecast_volume(
        messages.filter(col("kafka_timestamp") < timestamp_literal(sunday_ms)),
        sunday_ms,
    )
    assert_same_rows(
        history_only_forecast.drop("actual"),
        traffic.forecast_volume(messages, sunday_ms).drop("actual"),
    )


@pytest.mark.parametrize("options", [{}, {"part_fields": 700}])
def test_draft_spec_includes_all_fields_of_wide_schema(spark, tmp_path, options):
    fields = spark.range(10_001).selectExpr(
        "'wide' AS topic",
        "'[f' || id AS field_name",
        "'long' AS field_type",
        "true AS nullable",
        "1 AS n_values",
    )
    payloads.write_draft_specs(fields, f"{tmp_path}/drafts", **options)
    spec_json = "".join(
        path.read_text()
        for path in sorted((tmp_path / "drafts/topic=wide").glob("part-*"))
    )
    assert set(JobSpec.from_json(spec_json).field_names) == {
        f"[f{number}" for number in range(10_001)
    }


def test_stage_counts_allow_dedup_key_named_window_start(spark):
    spec = replace(
        SPEC,
        fields=(Field("window_start", "long"),),
        primary_key=None,
        dedup_keys=("window_start",),
    )
    counts = runs.compute_stage_counts(
        make_sequential_log(spark, [{"window_start": 1}] * 2), spec, ms(0), ms(10)
    )
    assert to_sorted_tuples(counts, "n_read", "n_written") == [(2, 1)]
