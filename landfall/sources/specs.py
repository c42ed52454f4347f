"""Load job specs from the job configuration table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from landfall.spec import JobSpec, SpecError

logger = logging.getLogger(__name__)


def read_job_configs(spark: SparkSession, path: str) -> dict[int, str]:
    """Read a Parquet table into a mapping from ``spec_id`` to its ``job_config`` JSON string."""
    df = spark.read.schema("spec_id bigint, job_config string").parquet(path)
    return dict(sorted(df.toLocalIterator()))


def parse_valid_specs(configs: Mapping[int, str]) -> dict[int, JobSpec]:
    """Parse configs into job specs. Invalid configs are skipped and logged with their validation error."""
    specs = {}
    for spec_id, config in configs.items():
        try:
            specs[spec_id] = JobSpec.from_json(config)
        except SpecError as error:
            logger.warning("spec %s is invalid: %s", spec_id, error)
    return specs
