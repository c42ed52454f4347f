"""Reports on each topic's traffic volume and its distribution across partitions, keys and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    sort_array,
    sqrt,
    struct,
    timestamp_millis,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from landfall.functions.payloads import payload_bytes
from landfall.functions.times import (
    DAY_MS,
    HOUR_MS,
    bucket_ms,
    timestamp_literal,
    time_sequence_ms,
    utc_date,
)
from landfall.messages import TOPIC_PARTITION_COLUMNS

# 2 ** 14 registers: a standard error of 0.8% in about 8 KB per sketch.
SKETCH_PRECISION = 14


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's load relative to its topic's mean, along with its most frequent key."""
    n, key = col("n"), col("msg_key")
    top_key = F.min(when(key.isNotNull(), struct((-n).alias("negated"), key)))
    return (
        messages.groupBy(*TOPIC_PARTITION_COLUMNS, key)
        .agg(
            F.count("*").alias("n"),
            F.sum(payload_bytes("msg_value")).alias("payload_bytes"),
        )
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            F.sum(n).alias("n_messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
            top_key.alias("top"),
            F.sum(when(key.isNull(), n).otherwise(0)).alias("n_keyless"),
        )
        .select(
            *TOPIC_PARTITION_COLUMNS,
            "n_messages",
            "payload_bytes",
            (
                col("n_messages") / avg("n_messages").over(Window.partitionBy("topic"))
            ).alias("load_ratio"),
            F.hex("top.msg_key").alias("top_key_hex"),
            coalesce(-col("top.negated"), lit(0)).alias("top_key_messages"),
            "n_keyless",
        )
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys sent to multiple partitions, whose messages can no longer be ordered by offset.

    ``main_partition`` holds the most messages for the key (the lowest partition wins ties), and ``n_elsewhere`` counts
    the key's messages in other partitions.
    """
    return (
        messages.filter("msg_key IS NOT NULL")
        .groupBy(*TOPIC_PARTITION_COLUMNS, "msg_key")
        .agg(F.count("*").alias("n"))
        .groupBy(xxhash64("msg_key"), "topic", "msg_key")
        .agg(
            F.count("*").alias("n_partitions"),
            F.sum("n").alias("n_messages"),
            expr("min(struct(-n, kafka_partition)).kafka_partition AS main_partition"),
            (F.sum("n") - F.max("n")).alias("n_elsewhere"),
        )
        .filter("n_partitions > 1")
        .selectExpr(
            "topic",
            "hex(msg_key) AS key_hex",
            "n_partitions",
            "n_messages",
            "main_partition",
            "n_elsewhere",
        )
    )


def find_hot_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all keys with at least ``share`` of their topic's keyed messages, excluding any below half that share.

    Builds a frequent-items sketch per topic in a single pass. Its size depends only on ``share`` and its error is less
    than ``share / 10``, so a threshold of ``0.75 * share`` is guaranteed to separate the two cases.
    """
    top_k = int(2 / share) + 1
    max_items_tracked = int(50 / share) + 1
    return (
        messages.filter(col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(
            expr(f"approx_top_k(hex(msg_key), {top_k}, {max_items_tracked}) AS top"),
            F.count("*").alias("n_keyed"),
        )
        .select("topic", inline("top").alias("key_hex", "est_messages"), "n_keyed")
        .filter(col("est_messages") >= 0.75 * share * col("n_keyed"))
    )


def build_daily_key_sketches(messages: DataFrame) -> DataFrame:
    """Return the message count and a HyperLogLog ``sketch`` of the keys per topic and ``message_date``."""
    # Hash the keys first: an empty key is valid, but the sketch ignores empty values.
    key_hash = when(col("msg_key").isNotNull(), xxhash64("msg_key"))
    return messages.groupBy(
        "topic", utc_date("kafka_timestamp").alias("message_date")
    ).agg(
        F.count("*").alias("n_messages"),
        hll_sketch_agg(key_hash, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's daily and cumulative distinct keys from the output of ``build_daily_key_sketches``."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("message_date")
    )
    return sketches.select(
        "topic",
        "message_date",
        "n_messages",
        hll_sketch_estimate("sketch").alias("day_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_to_date"),
    )


def _count_messages_by_hour(
    messages: DataFrame, start_ms: int, end_ms: int
) -> DataFrame:
    """Compute ``n_messages`` per topic and ``hour_ms`` in the range in a single pass, zero-filling empty hours."""
    timestamp = col("kafka_timestamp")
    hour = when(
        (timestamp >= timestamp_literal(start_ms))
        & (timestamp < timestamp_literal(end_ms)),
        bucket_ms(timestamp, HOUR_MS, start_ms),
    )
    counts = messages.groupBy("topic", hour.alias("hour_ms")).agg(
        F.count("*").alias("n")
    )
    hourly_entries = collect_list(
        when(col("hour_ms").isNotNull(), struct("hour_ms", "n"))
    )
    return (
        counts.groupBy("topic")
        .agg(map_from_entries(hourly_entries).alias("by_hour"))
        .withColumn("hour_ms", explode(time_sequence_ms(start_ms, end_ms, HOUR_MS)))
        .select(
            "topic",
            "hour_ms",
            pmod("hour_ms", lit(DAY_MS)).alias("clock_ms"),
            coalesce(try_element_at("by_hour", "hour_ms"), lit(0)).alias("n_messages"),
        )
    )


def _median(sorted_values: Column) -> Column:
    size = array_size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def detect_volume_anomalies(
    messages: DataFrame, start_ms: int, end_ms: int, factor: float = 2, margin: int = 10
) -> DataFrame:
    """Flag each hour as 'spike', 'drop' or 'normal' relative to the median for the same hour on the other days."""
    hour_of_day_window = Window.partitionBy("topic", "clock_ms").orderBy("hour_ms")
    preceding_counts = collect_list("n_messages").over(
        hour_of_day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    following_counts = collect_list("n_messages").over(
        hour_of_day_window.rowsBetween(1, Window.unboundedFollowing)
    )
    n, baseline = col("n_messages"), col("usual")
    flag = (
        when(n > factor * baseline + margin, "spike")
        .when(baseline > factor * n + margin, "drop")
        .otherwise("normal")
    )
    return (
        _count_messages_by_hour(messages, start_ms, end_ms)
        .withColumn("others", sort_array(concat(preceding_counts, following_counts)))
        .withColumn("usual", _median(col("others")))
        .select(
            "topic",
            timestamp_millis("hour_ms").alias("hour_start"),
            n,
            baseline,
            flag.alias("flag"),
        )
    )


def forecast_volume(
    messages: DataFrame, day_ms: int, training_days: int = 6
) -> DataFrame:
    """Forecast each topic's hourly message counts for the day starting at ``day_ms``, using the preceding days.

    For each hour of the day, ``predicted`` is the mean of the training counts within three Poisson standard deviations
    of their median, which excludes spikes and outages. It is then smoothed with the mean of the adjacent hours if the
    difference is within noise. ``baseline`` is the plain median and ``actual`` is the observed count.
    """
    count = col("n_messages")
    median = col("baseline")
    level = col("level")
    is_training = col("hour_ms") < day_ms

    def is_inlier(value: Column, centre: Column) -> Column:
        return F.abs(value - centre) <= 3 * sqrt(centre + 1)

    inliers = F.filter("history", lambda value: is_inlier(value, median))
    mean = try_divide(
        aggregate(inliers, lit(0.0), lambda total, value: total + value),
        array_size(inliers),
    )
    topic_window = Window.partitionBy("topic").orderBy("hour_ms")
    adjacent_mean = (lag(level).over(topic_window) + lead(level).over(topic_window)) / 2
    smoothed = when(
        F.abs(adjacent_mean - level) <= sqrt(level + 1), (level + adjacent_mean) / 2
    ).otherwise(level)
    return (
        _count_messages_by_hour(
            messages, day_ms - training_days * DAY_MS, day_ms + DAY_MS
        )
        .groupBy("topic", "clock_ms")
        .agg(
            F.max("hour_ms").alias("hour_ms"),
            F.max(when(~is_training, count)).alias("actual"),
            sort_array(collect_list(when(is_training, count))).alias("history"),
        )
        .withColumn(
            "peak", F.max(array_max("history")).over(Window.partitionBy("topic"))
        )
        .filter("peak > 0")
        .withColumn("baseline", _median(col("history")))
        .withColumn("level", coalesce(mean, median))
        .withColumns({"hour_start": timestamp_millis("hour_ms"), "predicted": smoothed})
        .select("topic", "hour_start", "actual", "baseline", "predicted")
    )
