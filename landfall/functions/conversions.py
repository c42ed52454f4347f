"""Strict type conversion of JSON values, for cases where Spark's JSON parser is too lenient.

Spark parses "12,5" as 125, "7" as a date in 1970 and "12:30:00" as a time today, and lets epoch seconds overflow.
Decimals, dates and timestamps are therefore parsed as raw values and converted here. All expressions are SQL strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    StringType,
    TimestampType,
    VariantType,
)

from landfall.functions.names import sql_literal
from landfall.functions.times import MAX_TIMESTAMP_MS

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parsed_type(declared_type: DataType) -> DataType:
    """Return the type used to parse a field from JSON. A variant preserves all digits and distinguishes 7 from "7"."""
    if isinstance(declared_type, (DecimalType, TimestampType)):
        return VariantType()
    return StringType() if isinstance(declared_type, DateType) else declared_type


def try_convert_sql(declared_type: DataType, parsed: str, text: str) -> str:
    """Build SQL that converts ``parsed`` from its ``parsed_type`` to ``declared_type``, yielding null if invalid.

    ``text`` is the field as a string and is always available for variants. For other types it is null unless the
    payload was reparsed, which detects a quoted "Infinity" or a stale value left by an earlier duplicate key.
    """
    if isinstance(declared_type, StringType):
        return parsed
    if isinstance(declared_type, DateType):
        return f"IF({_full_match_sql(parsed, f'{_DATE_PATTERN}([T ].*)?')}, try_cast({parsed} AS date), NULL)"
    if isinstance(declared_type, DecimalType):
        return f"IF({_full_match_sql(text, _NUMBER_PATTERN)}, try_cast({text} AS {declared_type.simpleString()}), NULL)"
    if isinstance(declared_type, TimestampType):
        return _timestamp_sql(parsed, text)
    if isinstance(declared_type, BinaryType):
        reparsed = f"try_to_binary({text}, 'base64')"
    elif isinstance(declared_type, FractionalType):
        reparsed = f"IF({_full_match_sql(text, f'{_NUMBER_PATTERN}|NaN')}, try_cast({text} AS {declared_type.simpleString()}), NULL)"
    elif isinstance(declared_type, ByteType):
        reparsed = (
            f"IF({text} IN (string({parsed}), string({parsed} & 255)), {parsed}, NULL)"
        )
    else:
        reparsed = f"IF({text} = string({parsed}), {parsed}, NULL)"
    return f"IF({text} IS NULL OR {reparsed} = {parsed}, {parsed}, NULL)"


def _full_match_sql(text: str, pattern: str) -> str:
    return f"{text} RLIKE " + sql_literal(rf"\A(?:{pattern})\z")


def _timestamp_sql(parsed: str, text: str) -> str:
    """Build SQL that parses an ISO string (UTC unless it has an offset) or integer epoch seconds in timestamp range."""
    with_seconds = (
        f"IF(substring({text}, 17, 1) = ':', {text}, overlay({text}, ':00', 17, 0))"
    )
    micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', try_cast({text} AS timestamp_ntz))"
    return f"""CASE
        WHEN {_full_match_sql(text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN)} THEN try_cast({with_seconds} AS timestamp_ltz)
        WHEN {_full_match_sql(text, f"{_DATE_PATTERN}({_TIME_PATTERN})?")} THEN timestamp_micros({micros})
        WHEN schema_of_variant({parsed}) = 'BIGINT' AND abs(double({parsed})) <= {MAX_TIMESTAMP_MS // 1000}
        THEN timestamp_seconds(bigint({parsed}))
    END"""
