"""Time arithmetic in UTC. Instants are passed as epoch milliseconds and durations as milliseconds."""

from __future__ import annotations

import re
import time
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    try_to_timestamp,
    unix_millis,
    unix_seconds,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WINDOW_MS = 10 * MINUTE_MS

# Spark stores timestamps as 64-bit microseconds, so this is the maximum offset from the epoch.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def epoch_ms(value: str | date | datetime) -> int:
    """Convert an ISO string, date or datetime to epoch milliseconds, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return (
        int(parsed.replace(microsecond=0).timestamp()) * 1000
        + parsed.microsecond // 1000
    )


def now_ms() -> int:
    return time.time_ns() // 1_000_000


def clamp_epoch_ms(ms: int) -> int:
    """Clamp ``ms`` to Spark's timestamp range, for sentinel values that mean "unbounded"."""
    return max(-MAX_TIMESTAMP_MS, min(ms, MAX_TIMESTAMP_MS))


def timestamp_literal(ms: int) -> Column:
    """Return a timestamp literal. Comparing against it allows predicate pushdown; comparing epoch values does not."""
    return timestamp_millis(lit(ms))


def floor_to(value: Column, width: int, origin: int = 0) -> Column:
    """Round ``value`` down to the nearest ``origin + n * width``."""
    return value - pmod(value - origin, lit(width))


def bucket_ms(timestamp: Column | str, width_ms: int, origin_ms: int = 0) -> Column:
    """Return the start of the ``width_ms`` bucket containing ``timestamp``, in epoch milliseconds."""
    return floor_to(unix_millis(timestamp), width_ms, origin_ms)


def time_sequence_ms(start_ms: int, end_ms: int, step_ms: int) -> Column:
    """Return an array of epoch milliseconds in [start_ms, end_ms), in steps of ``step_ms``."""
    return sequence(lit(start_ms).cast("long"), lit(end_ms - 1), lit(step_ms))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``. A plain cast would use the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern``, as UTC unless the pattern has a zone. Returns null unless all of it is valid."""
    has_zone = re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern))
    if has_zone:
        return try_to_timestamp(text, lit(pattern))
    return try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X"))
