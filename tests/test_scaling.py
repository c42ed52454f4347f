"""Tests for the query plan properties and helper behavior that scalability depends on."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from landfall import scratch
from landfall.jobs.archive import archive_raw_messages
from landfall.jobs.ingest import clean, land, skip_empty
from landfall.jobs.rewrite import find_duplicate_keys
from landfall.operators.log_time import resolve_window, with_window_start
from landfall.operators.lookups import MessageBounds, filter_to_message_bounds
from landfall.queries.dataset import ORDER_SPEC, Dataset
from landfall.reports import offsets
from landfall.session import settings
from tests.building import (
    MINUTES_PER_DAY,
    SPEC,
    Message,
    roundtrip_single_file,
    insert_plans,
    create_log_df,
    ms,
    get_query_plan,
)
from tests.comparing import assert_same_rows, run_sql, values
from tests.test_queries import QUERIES, STATEMENTS


@pytest.fixture
def data(spark, folders) -> Dataset:
    return Dataset(spark, folders["sample"])


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_clean_parses_once_and_aggregates_before_single_shuffle(data):
    plan = get_query_plan(clean(data.order_messages(), ORDER_SPEC))
    plan_nodes = operators(plan)
    # The second from_json parses all fields as strings and runs only for payloads flagged by the first.
    assert re.findall(r"(THEN )?from_json\(StructField\(order_id", plan) == [
        "",
        "THEN ",
    ]
    assert plan_nodes.count("Exchange") == 1 and plan_nodes[
        plan_nodes.index("Exchange") - 1
    ].endswith("Aggregate")
    assert not any(re.search("Python|Arrow|Window", node) for node in plan_nodes)


def test_find_duplicate_keys_reads_only_key_and_lineage_columns(data):
    plan = get_query_plan(
        find_duplicate_keys(data.landed_orders(), ORDER_SPEC.dedup_keys, ["event_date"])
    )
    assert "kafka_offset" in plan and not re.search(
        "user_id|amount|status|ordered_at", plan
    )


def test_topic_end_time_and_offset_filters_are_pushed_down(data):
    plan = get_query_plan(
        data.log.read(
            ORDER_SPEC.topic, ms(3 * MINUTES_PER_DAY), ms(3 * MINUTES_PER_DAY + 10)
        )
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "EqualTo(topic,order-events)" in pushed_filters
        and "LessThan(msg_timestamp" in pushed_filters
    )
    assert (
        "GreaterThanOrEqual(msg_offset" in pushed_filters
        and "LessThanOrEqual(msg_offset" in pushed_filters
    )


def test_precomputed_bounds_are_pushed_down_to_target_table_scan(spark, new_table):
    table = new_table()
    messages = create_log_df(
        spark, *(Message(n, n * MINUTES_PER_DAY, {"id": n}) for n in range(3))
    )
    land(messages, SPEC, table)
    window = resolve_window(messages, ms(MINUTES_PER_DAY), ms(2 * MINUTES_PER_DAY))
    bounds = MessageBounds(
        SPEC.topic,
        window.ranges,
        ms(MINUTES_PER_DAY) * 1000,
        ms(MINUTES_PER_DAY) * 1000,
    )
    existing_df = filter_to_message_bounds(table.read(), window.messages, known=bounds)
    plan = get_query_plan(existing_df)
    assert re.search("PartitionFilters: .*event_date.* >= .*event_date.* <= ", plan)
    assert "GreaterThanOrEqual(kafka_offset,1)" in plan and "Join" not in plan
    assert values(existing_df, "kafka_offset") == [1]


def test_skip_empty_short_circuits_at_first_non_empty_partition(spark):
    sc = spark.sparkContext
    messages = spark.range(8, numPartitions=8).selectExpr("string(id) AS topic")
    sc.setLocalProperty("spark.jobGroup.id", "look")
    result = skip_empty(messages)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup("look"))
    assert result is messages and [
        tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds
    ] == [1]
    assert skip_empty(messages.filter("topic = '7'")) is not None
    assert skip_empty(messages.filter("topic = '8'")) is None


def test_window_assignment_does_not_shuffle(data):
    assert "Exchange" not in operators(
        get_query_plan(with_window_start(data.log.read()))
    )


@pytest.mark.parametrize(
    "report",
    [offsets.offset_gaps, offsets.window_offset_ranges, offsets.out_of_window_messages],
)
def test_offset_reports_prune_payload_column(data, report):
    assert "msg_value" not in get_query_plan(report(data.log.read()))


def test_archive_write_does_not_sort(spark, new_table):
    table = new_table(partition_by=["topic", "event_date"])
    messages = create_log_df(
        spark,
        *(
            Message(n, n % 3 * MINUTES_PER_DAY, {"n": n}, topic="ab"[n % 2])
            for n in range(60)
        ),
    )
    with insert_plans(table) as plans:
        archive_raw_messages(messages, table)
    (plan_nodes,) = map(operators, plans)
    assert "WriteFiles" in plan_nodes and "Sort" not in plan_nodes
    assert_same_rows(table.read().select(messages.columns), messages)
    assert table.files().count() == 6


@pytest.mark.parametrize("target, session_limit", [(2**16, "128m"), (2**27, "16k")])
def test_archive_splits_input_file_into_small_map_tasks(
    spark, tmp_path, new_table, target, session_limit
):
    table = new_table(partition_by=["topic", "event_date"], target_file_bytes=target)
    messages = roundtrip_single_file(
        create_log_df(spark, *(Message(n, n, {"n": n}) for n in range(10_000))),
        f"{tmp_path}/log",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": session_limit}):
        archive_raw_messages(messages.withColumn("task", spark_partition_id()), table)
    rows_per_task = values(table.read().groupBy("task").count(), "count")
    assert sum(rows_per_task) == 10_000 and max(rows_per_task) < 2_000


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 10_000)
    for text_bytes, expected_join in (
        (10, "BroadcastHashJoin"),
        (2_000, "SortMergeJoin"),
    ):
        lookup_df = spark.range(10).selectExpr(
            "id", f"struct(repeat('x', {text_bytes}) AS text) AS nested"
        )
        assert expected_join in operators(
            get_query_plan(
                spark.range(100).join(scratch.broadcast_if_small(lookup_df), "id")
            )
        )


@pytest.mark.parametrize(
    "name",
    [
        "recover_missed_windows",
        "ingest_with_quarantine",
        "daily_maintenance",
        "landing_latency",
        "missing_files",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, folders, monkeypatch, name
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            QUERIES[name](spark, folders["awkward"]),
            run_sql(folders["awkward"], STATEMENTS[name]),
        )


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_overridden_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 5,
        },
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": 3}):
            pass
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
