"""Ingest all configured topics in a single Spark application."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from math import ceil
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs.ingest import RunRange, RunReport, validate_spec
from landfall.scratch import has_shared_folder, temporarily_split
from landfall.session import concurrently, settings, get_config_bytes
from landfall.sinks import SchemaConflict, Table, open_table
from landfall.sinks.table import MAX_OPEN_FILES, SCAN_TASKS_PER_FILE
from landfall.sources import MessageSource, open_source
from landfall.spec import JobSpec, SpecError

logger = logging.getLogger(__name__)

# Writing a message to Parquet costs roughly as much as reading it this many times.
READS_PER_WRITE = 3

_SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_BYTES = "spark.sql.files.openCostInBytes"


@dataclass(frozen=True)
class TopicOutcome:
    """The result of one spec: 'landed', 'empty' if its topic had no messages, or 'rejected' with a reason."""

    outcome: Literal["landed", "empty", "rejected"]
    report: RunReport | None = None
    table: Table | None = None
    reason: str | None = None


def ingest_topics(
    spark: SparkSession,
    source: MessageSource | str,
    configs: Mapping[Hashable, JobSpec | str],
    start_ms: int | None,
    end_ms: int | None,
    *,
    table_for: Callable[[JobSpec], Table] | None = None,
    guarded: bool = False,
) -> dict[Hashable, TopicOutcome]:
    """Run several specs concurrently, each writing to its own table. A rejected spec does not stop the others.

    Archive offsets are read once for all specs, so a spec whose topic is empty triggers no Spark job. If that pass
    finds files containing multiple topics, the smaller topics are staged in a single scan and ingested first.

    Args:
        configs: Specs or their JSON text, keyed by caller-defined IDs. The outcomes use the same keys.
        table_for: Returns the target table for a spec. Defaults to the table named in the spec.
    """
    outcomes, runs, target_names = {}, {}, set()
    for config_id, config in configs.items():
        try:
            spec = validate_spec(spark, config)
            table = table_for(spec) if table_for else open_table(spark, spec.table)
            if table.name.lower() in target_names:
                raise SpecError(f"table {table.name} is the target of an earlier spec")
        except SpecError as error:
            outcomes[config_id] = _rejected_outcome(config_id, error)
        else:
            target_names.add(table.name.lower())
            runs[config_id] = spec, table

    n_specs = Counter(spec.topic for spec, _ in runs.values())
    run_range = RunRange(open_source(spark, source), set(n_specs), start_ms, end_ms)

    def run_spec(
        config_id: Hashable, staged_dfs: Mapping[str, DataFrame]
    ) -> TopicOutcome:
        spec, table = runs[config_id]
        try:
            report = run_range.land(
                spec.topic, spec, table, staged_dfs.get(spec.topic), guarded=guarded
            )
        except SchemaConflict as error:
            return _rejected_outcome(config_id, error)
        return TopicOutcome("landed" if report.n_read else "empty", report, table)

    def run_topics(
        topics: Collection[str], staged_dfs: Mapping[str, DataFrame]
    ) -> None:
        ids = [
            config_id for config_id, (spec, _) in runs.items() if spec.topic in topics
        ]
        outcomes.update(
            zip(
                ids,
                concurrently(
                    spark, lambda config_id: run_spec(config_id, staged_dfs), ids
                ),
            )
        )

    groups = [
        group
        for sizes in run_range.mixed_topics()
        for group in _select_topics_to_stage(sizes, n_specs)
    ]
    if groups and not has_shared_folder(spark):
        groups = []
    for group in groups:
        file_bytes = min(
            table.target_file_bytes
            for spec, table in runs.values()
            if spec.topic in group
        )
        with _stage_topics(
            run_range.archived_messages(), group, file_bytes
        ) as staged_dfs:
            run_topics(group, staged_dfs)
    run_topics(set(n_specs).difference(*groups), {})
    return {config_id: outcomes[config_id] for config_id in configs}


def _select_topics_to_stage(
    sizes: Mapping[str, int], n_specs: Mapping[str, int]
) -> list[tuple[str, ...]]:
    """Among topics that share files, return the groups for which staging costs less than the scans it avoids.

    A topic that makes up a large share of the files is cheaper to read in place.
    """
    n_scanned = sum(sizes.values())
    savings = {
        topic: n_specs[topic] * (n_scanned - size) - READS_PER_WRITE * size
        for topic, size in sizes.items()
    }
    groups = batched(
        sorted(topic for topic in savings if savings[topic] > 0), MAX_OPEN_FILES
    )
    return [
        group for group in groups if sum(savings[topic] for topic in group) > n_scanned
    ]


@contextmanager
def _stage_topics(
    messages: DataFrame, topics: Sequence[str], target_file_bytes: int
) -> Iterator[dict[str, DataFrame]]:
    """Stage each topic's messages so that an ingest task reads no more of them than it would from the archive.

    The archive scan is partitioned as for a table write, and each staged file is read by its own task.
    """
    spark = messages.sparkSession
    scan_bytes = min(
        ceil(target_file_bytes / SCAN_TASKS_PER_FILE),
        get_config_bytes(spark, _SCAN_BYTES),
    )
    with (
        settings(spark, {_SCAN_BYTES: scan_bytes}),
        temporarily_split(messages, "topic", topics) as staged_dfs,
        settings(spark, {_OPEN_COST_BYTES: scan_bytes}),
    ):
        yield staged_dfs


def _rejected_outcome(config_id: Hashable, error: ValueError) -> TopicOutcome:
    logger.warning("spec %s is rejected: %s", config_id, error)
    return TopicOutcome("rejected", reason=str(error))
