"""Reports that profile producer payloads, for drafting job specs and keeping them up to date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    explode_outer,
    expr,
    get,
    inline,
    left,
    lit,
    lower,
    map_entries,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    rtrim,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)

from landfall.functions.payloads import (
    normalize_field_name,
    payload_kind,
    parse_payload,
    top_level_names,
    top_level_values,
    is_field_present,
)
from landfall.functions.times import utc_date
from landfall.messages import TOPIC_PARTITION_COLUMNS, PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import as_timestamp
from landfall.operators.dedup import keep_latest
from landfall.operators.lookups import semi_join_on_offsets
from landfall.scratch import broadcast_if_small, materialize
from landfall.session import create_config_df, settings
from landfall.sources.archive import to_archive_schema
from landfall.spec import METADATA_COLUMNS, JobSpec

# Parse state of a single field in a message.
_UNREADABLE, _MISSING, _UNFIT, _FILLED = range(4)


def profile_field_quality(messages: DataFrame, specs: Sequence[JobSpec]) -> DataFrame:
    """Count unreadable, missing, invalid and populated values per topic, ``message_date`` and declared field.

    Expects one spec per topic. All specs are applied in a single scan, and messages are pre-aggregated by their array
    of field states before exploding to one row per field.
    """
    topic = col("topic")
    field_states = coalesce(
        *(
            when(topic == spec.topic, _classify_fields(col("msg_value"), spec))
            for spec in specs
        )
    )
    field_names = coalesce(
        *(when(topic == spec.topic, lit(list(spec.field_names))) for spec in specs)
    )
    state_by_metric = {
        "n_unreadable": _UNREADABLE,
        "n_missing": _MISSING,
        "n_unfit": _UNFIT,
        "n_filled": _FILLED,
    }
    return (
        messages.filter(topic.isin([spec.topic for spec in specs]))
        .groupBy(
            topic,
            utc_date("kafka_timestamp").alias("message_date"),
            field_states.alias("states"),
        )
        .agg(count("*").alias("n"))
        .select("*", posexplode(field_names).alias("index", "field_name"))
        .withColumn("state", coalesce(get("states", "index"), lit(_UNREADABLE)))
        .groupBy(topic, "message_date", "field_name")
        .agg(
            *(
                expr(f"sum(IF(state = {state}, n, 0)) AS {name}")
                for name, state in state_by_metric.items()
            )
        )
    )


def _classify_fields(payload: Column, spec: JobSpec) -> Column:
    """Return an array with the parse state of each declared field, or null if the payload is unreadable."""

    def get_field_states(parsed: Column) -> Column:
        states = []
        for index, field in enumerate(spec.fields):
            value = parsed[field.name]
            if field.name == spec.parsed_field:
                value = as_timestamp(value, field.data_type, spec.timestamp_format)
            states.append(
                when(value.isNotNull(), _FILLED)
                .when(is_field_present(parsed, index), _UNFIT)
                .otherwise(_MISSING)
            )
        return array(*states)

    return get(transform(parse_payload(payload, spec.fields), get_field_states), 0)


def detect_schema_drift(messages: DataFrame, specs: Mapping[int, JobSpec]) -> DataFrame:
    """Find each spec's fields that are sent but not declared ('undeclared') or declared but not sent ('never_sent').

    ``resembles`` is a declared name that differs from an undeclared one only in case and underscores.
    """
    spark = messages.sparkSession
    spec_topics = create_config_df(
        spark,
        [(spec_id, spec.topic) for spec_id, spec in specs.items()],
        "spec_id bigint, topic string",
    )
    declared_fields = create_config_df(
        spark,
        [
            (spec_id, name, True)
            for spec_id, spec in specs.items()
            for name in spec.field_names
        ],
        "spec_id bigint, field_name string, is_declared boolean",
    )
    # Most payloads in a topic share the same field names, so pre-aggregate by that array before exploding it.
    observed_fields = (
        messages.filter(col("topic").isin([spec.topic for spec in specs.values()]))
        .groupBy("topic", top_level_names(col("msg_value")).alias("names"))
        .agg(
            count("*").alias("n"),
            F.min("kafka_timestamp").alias("first"),
            F.max("kafka_timestamp").alias("last"),
        )
        .withColumn("field_name", explode_outer("names"))
        .groupBy("topic", "field_name")
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .filter(col("field_name").isNotNull())
    )
    normalized_name = normalize_field_name(col("field_name")).alias("loose")
    similar_fields = declared_fields.groupBy("spec_id", normalized_name).agg(
        F.min("field_name").alias("resembles")
    )
    is_undeclared = col("is_declared").isNull()
    return (
        observed_fields.join(spec_topics, "topic")
        .join(declared_fields, ["spec_id", "field_name"], "full")
        .filter(is_undeclared | col("n_messages").isNull())
        .select("*", normalized_name)
        .join(similar_fields, ["spec_id", "loose"], "left")
        .select(
            "spec_id",
            "field_name",
            when(is_undeclared, "undeclared").otherwise("never_sent").alias("drift"),
            coalesce("n_messages", lit(0)).alias("n_messages"),
            "first_seen",
            "last_seen",
            when(is_undeclared, col("resembles")).alias("resembles"),
        )
    )


def infer_fields(messages: DataFrame) -> DataFrame:
    """Infer the narrowest type ('boolean', 'long', 'double' or 'string') per topic and top-level field.

    The type must fit every value. Payloads are not sampled, so a single outlier widens it.
    """
    typed_entries = map_entries(
        transform_values(
            top_level_values(col("msg_value"), "variant"), _infer_value_type
        )
    )
    schema_counts = messages.groupBy("topic", typed_entries.alias("shape")).agg(
        count("*").alias("n")
    )
    with settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": True}
    ):
        schema_counts = materialize(schema_counts).filter(col("shape").isNotNull())

    names = col("shape.key")
    last_entry_per_name = F.filter(
        "shape",
        lambda entry, index: ~array_contains(
            F.slice(names, index + 2, array_size(names)), entry["key"]
        ),
    )
    entries = when(names == array_distinct(names), col("shape")).otherwise(
        last_entry_per_name
    )
    value_type = col("value")
    field_type = (
        when(every(value_type == "boolean"), "boolean")
        .when(every(value_type == "long"), "long")
        .when(every(value_type.isin("long", "double")), "double")
        .otherwise("string")
    )
    readable_counts = schema_counts.groupBy("topic").agg(F.sum("n").alias("n_readable"))
    return (
        schema_counts.select("topic", "n", inline(entries))
        .groupBy("topic", col("key").alias("field_name"))
        .agg(
            field_type.alias("field_type"),
            expr("sum(IF(value IS NULL, 0, n)) AS n_values"),
        )
        .join(readable_counts, "topic")
        .selectExpr(
            "topic",
            "field_name",
            "field_type",
            "n_values < n_readable AS nullable",
            "n_values",
        )
    )


def _infer_value_type(_name: Column, value: Column) -> Column:
    """Infer a JSON value's spec type from the prefix of its variant type. Return null for JSON null."""
    # BOOLEAN, BIGINT, DECIMAL (a fraction, or an integer beyond 64 bits), DOUBLE and VOID; other types map to string.
    type_by_prefix = {
        "BOO": "boolean",
        "BIG": "long",
        "DEC": "double",
        "DOU": "double",
        "VOI": None,
    }
    decode_args = (lit(arg) for pair in type_by_prefix.items() for arg in pair)
    type_prefix = left(schema_of_variant(value), lit(3))
    return transform(
        array(type_prefix),
        lambda prefix: call_function("decode", prefix, *decode_args, lit("string")),
    )[0]


def build_draft_specs(
    fields: DataFrame, namespace: str = "raw", part_fields: int = 100_000
) -> DataFrame:
    """Build each topic's draft ``job_config`` JSON from the output of ``infer_fields``.

    The JSON is split into chunks of about ``part_fields`` fields, ordered by ``part``. Only topics that use data as
    field names need more than one chunk. Each draft is a valid spec: names that differ only in case are deduplicated
    to the most frequent spelling, and names that collide with ingestion metadata columns are dropped.
    """
    column_name = lower("field_name")
    candidate_fields = fields.filter(~column_name.isin(*METADATA_COLUMNS)).withColumn(
        "column_name", column_name
    )
    fields = keep_latest(
        candidate_fields, ["topic", "column_name"], order=["n_values", "field_name"]
    )
    part_counts = broadcast_if_small(
        fields.groupBy("topic").agg(ceil(count("*") / part_fields).alias("n_parts"))
    )
    field = struct(
        col("field_name").alias("name"), col("field_type").alias("type"), "nullable"
    )
    parts = (
        fields.join(part_counts, "topic")
        .groupBy("topic", pmod(xxhash64("field_name"), "n_parts").alias("part"))
        .agg(btrim(to_json(sort_array(collect_list(field))), lit("[]")).alias("fields"))
    )
    header = struct(
        concat(lit("land-"), "topic").alias("app_name"),
        "topic",
        concat(lit(f"{namespace}."), regexp_replace(lower("topic"), r"\W", "_")).alias(
            "table"
        ),
    )
    is_first, is_last = (
        col("part") == agg_func("part").over(Window.partitionBy("topic"))
        for agg_func in (F.min, F.max)
    )
    json_prefix = when(
        is_first, concat(rtrim(to_json(header), lit("}")), lit(',"fields":['))
    ).otherwise(",")
    json_chunk = concat(json_prefix, "fields", when(is_last, "]}").otherwise(""))
    return parts.select("topic", "part", json_chunk.alias("job_config"))


def write_draft_specs(fields: DataFrame, folder: str, **options) -> None:
    """Write each topic's draft spec to ``<folder>/topic=<topic>``. Concatenate the files in name order for the JSON."""
    sorted_parts = build_draft_specs(fields, **options).orderBy("topic", "part")
    sorted_parts.drop("part").write.partitionBy("topic").text(folder)


def sample_messages(
    messages: DataFrame, path: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Write a sample stratified by topic, day and payload kind to ``path`` as an archived log.

    Selects the messages with the lowest hash of topic, partition and offset, so the sample is deterministic regardless
    of row order. Returns those three columns with ``message_date``, ``payload_kind`` and ``stratum_size``.
    """
    stratum_columns = ["topic", "message_date", "payload_kind"]
    offsets = materialize(
        messages.select(
            "topic",
            *PARTITION_OFFSET_COLUMNS,
            utc_date("kafka_timestamp").alias("message_date"),
            payload_kind(col("msg_value")).alias("payload_kind"),
        )
    )
    # Spark applies the rank limit before the shuffle, so each task emits only its local top N rows per stratum.
    sample_window = Window.partitionBy(*stratum_columns).orderBy(
        xxhash64(lit(seed), "topic", *PARTITION_OFFSET_COLUMNS),
        *PARTITION_OFFSET_COLUMNS,
    )
    sampled_offsets = materialize(
        offsets.withColumn("rank", row_number().over(sample_window))
        .filter(col("rank") <= per_stratum)
        .join(
            offsets.groupBy(*stratum_columns).agg(count("*").alias("stratum_size")),
            stratum_columns,
        )
        .select(*offsets.columns, "stratum_size")
    )
    to_archive_schema(
        semi_join_on_offsets(messages, sampled_offsets, within=TOPIC_PARTITION_COLUMNS)
    ).hint("rebalance").write.parquet(path)
    return sampled_offsets
