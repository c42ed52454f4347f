"""Reports on the delay from event time to Kafka timestamp, for topics partitioned by a payload timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    percentile_approx,
    posexplode,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from landfall.functions.payloads import field_value
from landfall.functions.times import utc_date
from landfall.operators.decode import as_timestamp, with_computed_once
from landfall.operators.quantiles import exact_percentiles
from landfall.scratch import materialize
from landfall.spec import JobSpec, SpecError

# Timestamps are ranked in ten-second buckets.
_TIMESTAMP_BUCKET_US = 10_000_000


def with_event_time(messages: DataFrame, specs: Sequence[JobSpec]) -> DataFrame:
    """Filter to the specs' topics and add ``event_time``, decoded from each partition source field, in one scan."""
    event_time_exprs = []
    for spec in specs:
        source_field = next(
            (field for field in spec.fields if field.name == spec.partition_source),
            None,
        )
        if source_field is None:
            raise SpecError(
                f"{spec.app_name} isn't partitioned by a field of the payload"
            )
        value = field_value(col("msg_value"), source_field)
        event_time = as_timestamp(value, source_field.data_type, spec.timestamp_format)
        event_time_exprs.append(when(col("topic") == spec.topic, event_time))
    topic_messages = messages.filter(col("topic").isin([spec.topic for spec in specs]))
    return with_computed_once(topic_messages, "event_time", coalesce(*event_time_exprs))


def summarize_late_arrivals(
    messages: DataFrame, specs: Sequence[JobSpec], percentile: int = 99
) -> DataFrame:
    """Count late and early arrivals and compute the arrival time at ``percentile``, per topic and ``event_date``."""
    arrivals = materialize(
        with_event_time(messages, specs).select(
            "topic",
            utc_date("event_time").alias("event_date"),
            unix_micros("kafka_timestamp").alias("stamp_us"),
        )
    )
    arrival_date = utc_date(timestamp_micros("stamp_us"))
    count_conditions = {
        "n_rows": lit(True),
        "n_late": arrival_date > col("event_date"),
        "n_early": arrival_date < col("event_date"),
    }
    percentiles = {"settled_at": percentile, "last_arrival": 100}
    report = exact_percentiles(
        arrivals,
        ["topic", "event_date"],
        "stamp_us",
        percentiles,
        _TIMESTAMP_BUCKET_US,
        count_conditions,
    )
    return report.withColumns({name: timestamp_micros(name) for name in percentiles})


def estimate_event_delay(
    messages: DataFrame,
    specs: Sequence[JobSpec],
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate event-to-Kafka delay percentiles per topic, with a relative rank error of at most ``1 / accuracy``."""
    delay = unix_millis("kafka_timestamp") - unix_millis("event_time")
    estimates = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        with_event_time(messages, specs)
        .groupBy("topic")
        .agg(count(delay).alias("n_delays"), estimates.alias("estimates"))
        .select("topic", "n_delays", posexplode("estimates").alias("index", "delay_ms"))
        .select(
            "topic",
            get(lit(list(percentiles)), "index").alias("percent"),
            "n_delays",
            "delay_ms",
        )
    )
