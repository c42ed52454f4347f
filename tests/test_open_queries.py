"""Test queries with no exact SQL equivalent against invariants, error bounds or brute-force implementations."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from contextlib import suppress

import pytest

from landfall.queries import landing, monitoring, profiling, steps, streams, upkeep
from landfall.queries.dataset import STANDARD_SPECS
from landfall.queries.shared_sql import ORDER_CTES, order_run_sql
from landfall.sinks import TARGET_FILE_BYTES
from landfall.spec import JobSpec, SpecError
from tests.comparing import (
    assert_matches_sql,
    to_records,
    run_sql,
    to_sorted_tuples,
    values,
)
from tests.laws import reference_snapshot_ancestry, assert_valid_bin_packing

HALF_TARGET_BYTES = TARGET_FILE_BYTES // 2


def load_specs(folder: str) -> dict[int, JobSpec | None]:
    specs = {}
    for spec_id, config in to_sorted_tuples(run_sql(folder, "FROM job_specs")):
        specs[spec_id] = None
        with suppress(SpecError):
            specs[spec_id] = JobSpec.from_json(config)
    return specs


def count_messages_by_topic(folder: str) -> Counter:
    return Counter(values(run_sql(folder, "SELECT topic FROM topic_log"), "topic"))


def test_skips_only_specs_with_empty_topics(spark, folder):
    topic_counts = count_messages_by_topic(folder)
    specs = {spec_id: spec for spec_id, spec in load_specs(folder).items() if spec}
    expected = [
        (spec_id, spec.topic, spec.topic not in topic_counts, topic_counts[spec.topic])
        for spec_id, spec in specs.items()
    ]
    assert to_sorted_tuples(steps.skip_empty(spark, folder)) == expected


def test_every_spec_is_rejected_empty_or_fully_ingested(spark, folder):
    statements = (
        f"WITH {ORDER_CTES} FROM {order_run_sql()}",
        landing.INGEST_BY_EVENT_TIME_SQL,
        landing.INGEST_ALL_TYPES_SQL,
        landing.INGEST_MINIMAL_SPEC_SQL,
    )
    dates_by_app = {
        spec.app_name: run_sql(folder, sql)["event_date"]
        for spec, sql in zip(STANDARD_SPECS, statements)
    }
    topic_counts = count_messages_by_topic(folder)
    specs = load_specs(folder)
    report = {
        row.pop("spec_id"): row
        for row in to_records(landing.ingest_topics(spark, folder))
    }
    assert report.keys() == specs.keys()
    for spec_id, row in report.items():
        spec = specs[spec_id]
        if spec is None:
            assert list(row.values()) == ["rejected", False, *[None] * 5]
        elif spec.topic not in topic_counts:
            assert list(row.values()) == ["empty", False, *[0] * 5]
        else:
            assert (row["outcome"], row["table_created"]) == ("landed", True)
            assert (
                topic_counts[spec.topic]
                == row["n_read"]
                == row["n_null_key"] + row["n_duplicate"] + row["n_written"]
            )
            if (expected_dates := dates_by_app.pop(spec.app_name, None)) is not None:
                assert (row["n_written"], row["n_dates"]) == (
                    len(expected_dates),
                    len(expected_dates.unique()),
                )
    assert not dates_by_app


def test_edge_case_specs_have_expected_outcomes(spark, folders):
    dates_sql = "SELECT DISTINCT event_date, kafka_partition FROM order_rows WHERE ordered_at IS NOT NULL"
    dates = values(
        run_sql(folders["awkward"], f"WITH {ORDER_CTES} {dates_sql}"), "event_date"
    )
    report = to_sorted_tuples(
        landing.ingest_topics(spark, folders["awkward"]),
        "spec_id",
        "outcome",
        "n_written",
        "n_dates",
    )
    assert report[len(STANDARD_SPECS) :] == [
        (4, "landed", len(dates), len(set(dates))),
        (5, "empty", 0, 0),
        (6, "landed", 0, 0),
        (7, "rejected", None, None),
        (8, "rejected", None, None),
    ]


def test_write_sized_files_preserves_rows_and_limits_file_count(spark, folder):
    result = upkeep.write_sized_files(spark, folder).toArrow()
    assert_matches_sql(result, folder, upkeep.MESSAGES_PER_DATE_SQL)
    assert all(
        row["n_files"] <= 1 + row["total_bytes"] / HALF_TARGET_BYTES
        for row in to_records(result)
    )


def test_maintenance_between_runs_preserves_rows(spark, folder):
    result = upkeep.ingest_and_maintain(spark, folder).toArrow()
    assert_matches_sql(result, folder, upkeep.THREE_ACTIVITY_RUNS_SQL)
    assert all(
        row["n_files"] <= 1 + row["total_bytes"] / HALF_TARGET_BYTES
        for row in to_records(result)
    )


def test_compaction_groups_fit_target_size_and_cannot_be_merged(spark, folder):
    plan = upkeep.plan_compaction(spark, folder).toArrow()
    assert_matches_sql(plan, folder, upkeep.COMPACTION_CANDIDATES_SQL)
    assert_valid_bin_packing(plan, TARGET_FILE_BYTES)


def test_snapshot_ancestry_matches_reference_traversal(spark, folder):
    assert to_sorted_tuples(
        upkeep.snapshot_ancestry(spark, folder)
    ) == reference_snapshot_ancestry(folder)


def test_forecast_error_on_holdout_day_is_within_baseline_tolerance(spark, folder):
    result = monitoring.forecast_topic_volume(spark, folder).toArrow()
    assert_matches_sql(result, folder, monitoring.MEDIAN_FORECAST_SQL)
    rows = to_records(result)
    assert all(0 <= row["predicted"] < math.inf for row in rows)
    errors = {
        name: sum(abs(row[name] - row["actual"]) for row in rows)
        for name in ("predicted", "baseline")
    }
    assert errors["predicted"] <= 1.25 * errors["baseline"]


def test_approx_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    delays = defaultdict(list)
    for topic, delay_ms in to_sorted_tuples(
        run_sql(folder, profiling.EVENT_DELAYS_SQL)
    ):
        delays[topic].append(delay_ms)
    estimates = to_sorted_tuples(profiling.approx_event_delay(spark, folder))
    assert [row[:2] for row in estimates] == [
        (topic, percentile) for topic in delays for percentile in (50, 90, 95, 99)
    ]
    for topic, percentile, n_delays, delay_ms in estimates:
        min_rank = bisect_left(delays[topic], delay_ms) + 1
        max_rank = bisect_right(delays[topic], delay_ms)
        tolerance = 0.002 * n_delays + 1
        assert n_delays == len(delays[topic]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_delays * percentile / 100 <= max_rank + tolerance
        )


def test_distinct_keys_are_estimated_within_five_percent(spark, folder):
    estimates = to_sorted_tuples(profiling.approx_distinct_keys(spark, folder))
    exact = to_sorted_tuples(run_sql(folder, profiling.DISTINCT_KEYS_SQL))
    for estimated, expected in zip(estimates, exact, strict=True):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(
            [int(count) for count in expected[3:]], rel=0.05, abs=2
        )


def test_approx_hot_keys_includes_all_frequent_keys_and_no_rare_keys(spark, folder):
    reported = {
        (topic, key): counts
        for topic, key, *counts in to_sorted_tuples(
            profiling.approx_hot_keys(spark, folder)
        )
    }
    for topic, key, n_messages, n_keyed in to_sorted_tuples(
        run_sql(folder, profiling.KEY_COUNTS_SQL)
    ):
        if reported_counts := reported.pop((topic, key), None):
            assert 200 * n_messages >= n_keyed
            assert reported_counts == [
                pytest.approx(n_messages, abs=int(n_keyed) / 200),
                n_keyed,
            ]
        else:
            assert 100 * n_messages < n_keyed
    assert not reported


def test_approx_already_landed_has_no_false_negatives_and_few_false_positives(
    spark, folder
):
    estimates = to_sorted_tuples(profiling.approx_already_landed(spark, folder))
    exact = to_sorted_tuples(run_sql(folder, profiling.ALREADY_LANDED_SQL))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    confusion_matrix = Counter(
        (expected[3], estimated[3]) for expected, estimated in zip(exact, estimates)
    )
    assert confusion_matrix[True, True] and not confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 5


def test_schema_drift_reports_missing_and_undeclared_fields(spark, folder):
    def normalize(name: str) -> str:
        return name.lower().replace("_", "")

    observed_fields = defaultdict(dict)
    for topic, name, *stats in to_sorted_tuples(
        run_sql(folder, profiling.SENT_FIELDS_SQL)
    ):
        observed_fields[topic][name] = stats
    expected = []
    for spec_id, spec in load_specs(folder).items():
        if spec is None:
            continue
        for name in set(spec.field_names) - observed_fields[spec.topic].keys():
            expected.append((spec_id, name, "never_sent", 0, None, None, None))
        for name in observed_fields[spec.topic].keys() - set(spec.field_names):
            similar_field = min(
                (
                    declared
                    for declared in spec.field_names
                    if normalize(declared) == normalize(name)
                ),
                default=None,
            )
            expected.append(
                (
                    spec_id,
                    name,
                    "undeclared",
                    *observed_fields[spec.topic][name],
                    similar_field,
                )
            )
    assert to_sorted_tuples(profiling.schema_drift(spark, folder)) == sorted(expected)


def test_sample_has_up_to_twenty_messages_per_stratum(spark, folder):
    population = to_sorted_tuples(run_sql(folder, profiling.STRATA_SQL))
    sample = to_sorted_tuples(profiling.sample_messages(spark, folder))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    sample_sizes = Counter((topic, *stratum) for topic, _, _, *stratum in sample)
    assert sample_sizes == {
        (topic, *stratum): min(20, stratum[-1]) for topic, _, _, *stratum in population
    }


def test_failure_clusters_count_each_bad_payload_once(spark, folder):
    clusters = to_records(profiling.cluster_bad_payloads(spark, folder))
    totals = Counter()
    for cluster in clusters:
        totals[cluster["failure"]] += cluster["n_messages"]
        if cluster["failure"] == "keyless":
            assert isinstance(json.loads(cluster["example_payload"]), dict)
    assert totals == dict(
        to_sorted_tuples(run_sql(folder, profiling.BAD_PAYLOAD_COUNTS_SQL))
    )
    assert len(clusters) < 25


def test_incremental_ingest_writes_earliest_message_per_event_once(spark, folder):
    result = streams.ingest_incremental(spark, folder).toArrow()
    assert_matches_sql(result, folder, streams.EARLIEST_ORDER_EVENTS_SQL)
    assert set(values(result, "n_key_rows")) <= {1, 2, 3}


def test_stream_dedup_writes_one_intact_message_per_id(spark, folder):
    written_rows = to_sorted_tuples(streams.stream_dedup(spark, folder))
    decoded_rows = set(to_sorted_tuples(run_sql(folder, streams.KEYED_ACTIVITY_SQL)))
    assert set(written_rows) <= decoded_rows
    assert [row[0] for row in written_rows] == sorted({row[0] for row in decoded_rows})


def test_expiring_dedup_accounts_for_every_event(spark, folder):
    result = streams.stream_dedup_expiring(spark, folder).toArrow()
    partition_offsets = to_sorted_tuples(result, "kafka_partition", "kafka_offset")
    events = run_sql(
        folder,
        f"WITH {ORDER_CTES} SELECT order_id, event_type FROM order_rows WHERE order_id IS NOT NULL",
    )
    assert len(set(partition_offsets)) == len(partition_offsets)
    assert {
        key
        for key in to_sorted_tuples(result, "order_id", "event_type")
        if key[0] is not None
    } == set(to_sorted_tuples(events))
    assert set(values(result, "outcome")) == {"landed", "too_late"}
