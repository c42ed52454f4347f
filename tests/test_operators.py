"""Test the operators against brute-force reference implementations in plain Python."""

from __future__ import annotations

import math
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, lit, unix_millis

from landfall.functions.times import MINUTE_MS
from landfall.operators import offset_ranges
from landfall.operators.ancestry import snapshot_ancestry
from landfall.operators.bloom import build_bloom_filter, probe_bloom_filter
from landfall.operators.dedup import keep_earliest, keep_latest
from landfall.operators.log_time import slice_window, with_log_time, with_window_start
from landfall.operators.lookups import (
    semi_join_on_offsets,
    anti_join_on_keys,
    anti_join_on_offsets,
)
from landfall.operators.quantiles import exact_percentiles
from landfall.scratch import materialize
from landfall.session import create_config_df
from landfall.sources.lake import Lake
from tests.building import Message, create_log_df, ms, get_query_plan
from tests.comparing import to_sorted_tuples
from tests.laws import reference_snapshot_ancestry

MESSAGE_KEY_COLUMNS = ("topic", "kafka_partition", "kafka_offset")
property_test_settings = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def make_out_of_order_messages(n_partitions: int) -> list[Message]:
    """Generate messages with out-of-order timestamps, at offsets that cross block and 32-bit boundaries."""
    rng, messages = Random(n_partitions), []
    for topic in ("events", "it's \\ odd"):
        for partition in range(n_partitions):
            offset = rng.choice([0, 2**20 - 5, 2**32 - 5])
            for minute in range(0, rng.choice([20, 200]), 4):
                jittered_minute = minute + rng.choice([0, 0, 0, -1, -90, 25])
                messages.append(
                    Message(offset, jittered_minute, partition=partition, topic=topic)
                )
                offset += rng.choice([1, 1, 1, 7, 2**14, 2**21])
    return messages


def compute_expected_log_times(
    messages: list[Message],
) -> dict[tuple, tuple[float, int]]:
    """Map each (topic, partition, offset) to its log time in minutes and the lowest offset with that log time."""
    running_max, log_times = {}, {}
    for message in sorted(messages, key=lambda message: message.offset):
        topic_partition = message.topic, message.partition
        if (
            topic_partition not in running_max
            or message.minute > running_max[topic_partition][0]
        ):
            running_max[topic_partition] = message.minute, message.offset
        log_times[*topic_partition, message.offset] = running_max[topic_partition]
    return log_times


@pytest.mark.parametrize(
    ("n_partitions", "max_listed"), [(3, 10_000), (40, 10_000), (40, 20)]
)
@pytest.mark.parametrize(
    ("start", "end"), [(40, 120), (None, 40), (120, None), (120, 40), (900, 910)]
)
def test_slice_window_filters_by_log_time(
    spark, monkeypatch, n_partitions, max_listed, start, end
):
    monkeypatch.setattr(offset_ranges, "MAX_LISTED_RANGES", max_listed)
    messages = make_out_of_order_messages(n_partitions)
    sliced_df = slice_window(
        create_log_df(spark, *messages), start and ms(start), end and ms(end)
    )
    low, high = start or -math.inf, end or math.inf
    expected = [
        key
        for key, (minute, _) in compute_expected_log_times(messages).items()
        if low <= minute < high
    ]
    assert to_sorted_tuples(sliced_df, *MESSAGE_KEY_COLUMNS) == sorted(expected)


def test_bounds_beyond_timestamp_range_select_all_messages(spark):
    assert (
        slice_window(
            create_log_df(spark, Message(0, 0), Message(1, -5)), -(2**63), 2**63 - 1
        ).count()
        == 2
    )


@pytest.mark.parametrize(("width", "origin"), [(10, 0), (7, 3)])
def test_windows_are_assigned_by_log_time(spark, width, origin):
    messages = make_out_of_order_messages(5)
    windowed_df = with_window_start(
        create_log_df(spark, *messages), width * MINUTE_MS, ms(origin)
    )
    expected = [
        (*key, ms(minute - (minute - origin) % width))
        for key, (minute, _) in compute_expected_log_times(messages).items()
    ]
    assert to_sorted_tuples(
        windowed_df.select(*MESSAGE_KEY_COLUMNS, unix_millis("window_start"))
    ) == sorted(expected)


def test_log_time_is_running_max_of_timestamps(spark):
    messages = make_out_of_order_messages(5)
    log_time_df = with_log_time(create_log_df(spark, *messages)).select(
        *MESSAGE_KEY_COLUMNS, unix_millis("log_time"), "ahead_offset"
    )
    expected = [
        (*key, ms(minute), offset)
        for key, (minute, offset) in compute_expected_log_times(messages).items()
    ]
    assert to_sorted_tuples(log_time_df) == sorted(expected)


@property_test_settings
@given(
    keys=st.lists(st.tuples(*[st.sampled_from([None, "", "a", "A"])] * 2), max_size=60),
    random=st.randoms(),
)
def test_dedup_keeps_one_intact_row_per_key_regardless_of_input_order(
    spark, keys, random
):
    rows = [(*key, rank, f"row {-rank}") for rank, key in enumerate(keys)]
    df = create_config_df(
        spark,
        random.sample(rows, len(rows)),
        "a string, b string, rank long, text string",
    )
    earliest, latest = (
        {row[:2]: row for row in ordered} for ordered in (reversed(rows), rows)
    )
    deduplicated_df = keep_earliest(df, ["a", "b"], ["rank"], n=count("*"))
    assert set(to_sorted_tuples(deduplicated_df)) == {
        (*row, keys.count(key)) for key, row in earliest.items()
    }
    assert set(to_sorted_tuples(keep_latest(df, ["a", "b"], ["rank"]))) == set(
        latest.values()
    )


def test_offset_joins_match_exact_partition_and_offset(spark):
    offsets = [0, 1, 31, 32, 63, 64, 2**32, 2**32 + 1, 2**62]
    left_df = create_log_df(
        spark,
        *(
            Message(offset, 0, partition=partition)
            for offset in offsets
            for partition in (0, 1)
        ),
    )
    right_df = create_log_df(
        spark, *(Message(offset, 0) for offset in [*offsets[::2], 0, 99])
    )
    assert to_sorted_tuples(
        semi_join_on_offsets(left_df, right_df), *MESSAGE_KEY_COLUMNS[1:]
    ) == [(0, offset) for offset in offsets[::2]]
    assert anti_join_on_offsets(left_df, right_df).count() == 2 * len(offsets) - len(
        offsets[::2]
    )


def test_anti_join_on_keys_is_null_safe(spark):
    left_df = create_config_df(
        spark, [("a", None), (None, "a"), ("a", ""), (None, None)], "x string, y string"
    )
    right_df = create_config_df(
        spark, [("a", None), (None, None), (None, None)], "x string, y string"
    )
    assert to_sorted_tuples(anti_join_on_keys(left_df, right_df, ["x", "y"])) == [
        (None, "a"),
        ("a", ""),
    ]


@property_test_settings
@given(
    numbers=st.lists(
        st.integers(-50, 50) | st.integers(-(2**40), 2**40), min_size=1, max_size=200
    )
)
def test_exact_percentiles_use_nearest_rank(spark, numbers):
    df = create_config_df(
        spark, [(None, number) for number in numbers], "g string, v long"
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    result = exact_percentiles(df, ["g"], "v", percentiles, 16, {"n": lit(True)})
    expected = (
        sorted(numbers)[math.ceil(len(numbers) * percentile / 100) - 1]
        for percentile in percentiles.values()
    )
    assert to_sorted_tuples(result) == [(None, len(numbers), *expected)]


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    keys = spark.range(200_000).selectExpr(
        "concat('order-', id) AS key", "id < 100000 AS is_member"
    )
    bloom_filter = materialize(build_bloom_filter(keys.filter("is_member"), ["key"]))
    match_counts = dict(
        to_sorted_tuples(
            probe_bloom_filter(keys, ["key"], bloom_filter, "passes")
            .filter("passes")
            .groupBy("is_member")
            .count()
        )
    )
    assert match_counts[True] == 100_000 and match_counts[False] < 1_000
    assert bloom_filter.count() < 30_000


def test_snapshot_ancestry_matches_reference_without_arrow_udfs(spark, folders):
    lake = Lake.read(spark, folders["awkward"])
    ancestry_df = snapshot_ancestry(lake.lake_tables, lake.table_snapshots)
    assert "Arrow" not in get_query_plan(ancestry_df) and to_sorted_tuples(
        ancestry_df
    ) == reference_snapshot_ancestry(folders["awkward"])
