"""JSON payload parsing.

A payload is *readable* if it is one complete JSON object. Single quotes and trailing text are tolerated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    octet_length,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from landfall.functions.conversions import try_convert_sql, parsed_type
from landfall.functions.names import quoted, sql_literal
from landfall.spec import Field

# The parser populates this extra field when a payload is malformed or a value doesn't match its field's type.
_CORRUPT_RECORD_FIELD = "__landfall_flaw"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
    "timeZone": "UTC",
    "maxStringLen": str(2**31 - 1),
}
_PRESENCE_FIELD = "__landfall_sent"


def is_readable(payload: Column) -> Column:
    """Return whether ``payload`` is readable (never null). With no fields to convert, the parser only checks syntax."""
    parsed = from_json(
        payload.cast("string"), f"{_CORRUPT_RECORD_FIELD} string", _JSON_OPTIONS
    )
    return parsed.eqNullSafe(
        struct(lit(None).cast("string").alias(_CORRUPT_RECORD_FIELD))
    )


def payload_kind(payload: Column) -> Column:
    """Classify a payload as 'tombstone', 'readable' or 'unreadable'."""
    return (
        when(payload.isNull(), "tombstone")
        .when(is_readable(payload), "readable")
        .otherwise("unreadable")
    )


def parse_payload(payload: Column, fields: Sequence[Field]) -> Column:
    """Parse a payload into an array holding one struct of the declared fields, or an empty array if unreadable.

    Missing and invalid values become null. The parser reports type mismatches and syntax errors the same way, and
    may return partial results for either, so the few ambiguous payloads are reparsed with every field as a string.
    """
    field_types = {field.name: field.data_type for field in fields}
    float_fields = [
        name
        for name, data_type in field_types.items()
        if isinstance(data_type, (FloatType, DoubleType))
    ]
    variant_fields = [
        name
        for name, data_type in field_types.items()
        if parsed_type(data_type) == VariantType()
    ]

    def with_string_values(record: Column) -> Column:
        needs_reparse = record[_CORRUPT_RECORD_FIELD].isNotNull()
        for name in float_fields:
            needs_reparse |= F.abs(record[name]) == float("inf")
        raw_strings = when(
            needs_reparse, _parse(payload, dict.fromkeys(field_types, StringType()))
        )
        variant_strings = struct(
            *(record[name].cast("string").alias(name) for name in variant_fields)
        )
        return struct(
            record.alias("typed"),
            raw_strings.alias("texts"),
            variant_strings.alias("spelled"),
        )

    field_exprs, presence_exprs = [], []
    for name, data_type in field_types.items():
        parsed, text, variant_text = (
            f"one.{struct_name}.{quoted(name)}"
            for struct_name in ("typed", "texts", "spelled")
        )
        field_exprs.append(
            f"{sql_literal(name)}, {try_convert_sql(data_type, parsed, variant_text if name in variant_fields else text)}"
        )
        presence_exprs.append(
            f"{text} IS NOT NULL OR {variant_text if name in variant_fields else parsed} IS NOT NULL"
        )
    field_exprs.append(f"'{_PRESENCE_FIELD}', array({', '.join(presence_exprs)})")

    first_pass = _parse(
        payload,
        {name: parsed_type(data_type) for name, data_type in field_types.items()},
    )
    is_well_formed = expr(
        f"one -> one.typed IS NOT NULL AND one.texts.{_CORRUPT_RECORD_FIELD} IS NULL"
    )
    readable = call_function(
        "filter", transform(array(first_pass), with_string_values), is_well_formed
    )
    return call_function(
        "transform", readable, expr(f"one -> named_struct({', '.join(field_exprs)})")
    )


def _parse(payload: Column, field_types: Mapping[str, DataType]) -> Column:
    schema = StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )
    return from_json(
        payload.cast("string"),
        schema.add(_CORRUPT_RECORD_FIELD, "string"),
        _JSON_OPTIONS,
    )


def is_field_present(record: Column, index: int) -> Column:
    """Return whether the field at ``index`` of a ``parse_payload`` record had a non-null JSON value, valid or not."""
    return record[_PRESENCE_FIELD][index]


def select_declared_fields(record: Column, fields: Sequence[Field]) -> Column:
    """Return a ``parse_payload`` record with only the declared fields."""
    return (
        record.dropFields(_PRESENCE_FIELD)
        if fields
        else when(record.isNotNull(), struct())
    )


def field_value(payload: Column, field: Field) -> Column:
    """Extract one payload field. Returns null if it is missing or invalid, or if the payload is unreadable."""
    return get(parse_payload(payload, [field]), 0)[field.name]


def top_level_values(payload: Column, value_type: str = "string") -> Column:
    """Parse a payload's top-level fields into a map that may contain duplicate keys. Returns null if unreadable."""
    return from_json(payload.cast("string"), f"map<string,{value_type}>", _JSON_OPTIONS)


def top_level_names(payload: Column) -> Column:
    """Return a payload's distinct top-level field names, or null if it is unreadable."""
    return array_distinct(map_keys(top_level_values(payload)))


def normalize_field_name(name: Column) -> Column:
    """Lowercase a field name and remove underscores, so ``orderId`` and ``ORDER_ID`` match ``order_id``."""
    return translate(lower(name), "_", "")


def payload_bytes(payload: Column | str) -> Column:
    """Return the payload size in bytes, or 0 for a tombstone."""
    return coalesce(octet_length(payload), lit(0))
