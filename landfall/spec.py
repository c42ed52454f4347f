"""Job specs: the schema and cleaning rules for ingesting a topic."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

logger = logging.getLogger(__name__)

# Supported field types, in addition to decimal(precision,scale).
FIELD_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "integer": IntegerType(),
    "int": IntegerType(),
    "short": ShortType(),
    "byte": ByteType(),
    "double": DoubleType(),
    "float": FloatType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "binary": BinaryType(),
}
MAX_DECIMAL_PRECISION = 38
DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Columns added to the declared fields during ingestion. LINEAGE_COLUMNS also sorts messages from earliest to latest.
LINEAGE_COLUMNS = ("kafka_timestamp", "kafka_partition", "kafka_offset")
METADATA_COLUMNS = (*LINEAGE_COLUMNS, "event_date", "processed_at")


class SpecError(ValueError):
    """Raised when a job spec is invalid."""


@dataclass(frozen=True)
class Field:
    """A top-level payload field. ``nullable`` is not enforced; only a null in the spec's ``primary_key`` drops a row."""

    name: str
    type: str
    nullable: bool = True

    @property
    def data_type(self) -> DataType:
        type_name = self.type.strip().lower()
        if type_name in FIELD_TYPES:
            return FIELD_TYPES[type_name]
        if match := re.fullmatch(r"decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)", type_name):
            precision, scale = map(int, match.groups())
            if max(scale, 1) <= precision <= MAX_DECIMAL_PRECISION:
                return DecimalType(precision, scale)
        raise SpecError(
            f"field {self.name!r} has type {self.type!r}; use {', '.join(FIELD_TYPES)} or decimal(p,s)"
        )


def payload_schema(fields: Iterable[Field]) -> StructType:
    """Build the Spark schema for a payload with the given fields."""
    return StructType([StructField(field.name, field.data_type) for field in fields])


@dataclass(frozen=True)
class JobSpec:
    """Ingestion config for one topic. Validated on construction, so an invalid spec fails before any data is read.

    Attributes:
        primary_key: rows in which this column is null are dropped. Uniqueness is not enforced.
        dedup_keys: columns to deduplicate on within a run, keeping the earliest row.
        timestamp_field: a declared field to parse with ``timestamp_format``.
        partition_source: the column whose UTC date becomes ``event_date``.
    """

    app_name: str
    topic: str
    table: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    dedup_keys: tuple[str, ...] = ()
    timestamp_field: str | None = None
    timestamp_format: str = DEFAULT_TIMESTAMP_FORMAT
    partition_source: str = "kafka_timestamp"

    def __post_init__(self) -> None:
        payload_schema(self.fields)
        self._check_field_names()
        for name in (*self.key_columns, self.partition_source):
            if name not in self.columns:
                raise SpecError(
                    f"{name!r} is neither a declared field nor an added column"
                )

    def _check_field_names(self) -> None:
        # Catalogs are case-insensitive, so column names that differ only in case would collide.
        used_names = set(METADATA_COLUMNS)
        if self.partition_source == "event_date" and "event_date" in self.field_names:
            used_names.remove("event_date")
        for name in self.field_names:
            if name.lower() in used_names:
                raise SpecError(
                    f"field {name!r} is declared twice or named like an added column"
                )
            used_names.add(name.lower())

    @classmethod
    def from_json(cls, json_str: str) -> JobSpec:
        """Parse a spec from a JSON string. Unknown keys are ignored, and null options are treated as unset."""
        try:
            config = json.loads(json_str)
        except (TypeError, ValueError) as error:
            raise SpecError(f"the spec is not JSON: {error}") from error
        required_args = {
            key: _get_required(config, key, str)
            for key in ("app_name", "topic", "table")
        }
        fields = tuple(
            Field(
                _get_required(entry, "name", str),
                _get_required(entry, "type", str),
                entry.get("nullable") is not False,
            )
            for entry in _get_required(config, "fields", list)
        )
        options = {
            key: _get_required(config, key, str)
            for key in (
                "primary_key",
                "timestamp_field",
                "timestamp_format",
                "partition_source",
            )
            if config.get(key) is not None
        }
        dedup_keys = (
            ()
            if config.get("dedup_keys") is None
            else tuple(_get_required(config, "dedup_keys", list))
        )
        spec = cls(**required_args, fields=fields, dedup_keys=dedup_keys, **options)
        if spec.timestamp_field != spec.parsed_field:
            logger.warning(
                "%s: timestamp_field %r is not declared and is skipped",
                spec.app_name,
                spec.timestamp_field,
            )
        return spec

    def to_json(self) -> str:
        """Serialize the spec to the JSON format accepted by ``from_json``."""
        return json.dumps(
            {key: value for key, value in asdict(self).items() if value is not None}
        )

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def columns(self) -> tuple[str, ...]:
        """The output column names, in order."""
        return (
            *(name for name in self.field_names if name != "event_date"),
            *METADATA_COLUMNS,
        )

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The primary key and deduplication keys, which determine whether a row is written."""
        return (
            tuple(self.dedup_keys)
            if self.primary_key is None
            else (self.primary_key, *self.dedup_keys)
        )

    @property
    def parsed_field(self) -> str | None:
        """``timestamp_field`` if it is declared, else None."""
        return (
            self.timestamp_field if self.timestamp_field in self.field_names else None
        )

    @property
    def is_dated_by_stamp(self) -> bool:
        """Whether ``event_date`` is derived from the Kafka timestamp, so a timestamp range can prune partitions."""
        return self.partition_source == "kafka_timestamp"

    def with_fields(self, *new_fields: Field, without: Iterable[str] = ()) -> JobSpec:
        """Return a copy of this spec with fields added or removed."""
        removed_names = set(without)
        return replace(
            self,
            fields=(
                *(field for field in self.fields if field.name not in removed_names),
                *new_fields,
            ),
        )

    def without_dedup(self) -> JobSpec:
        """Return a copy of this spec with deduplication disabled."""
        return replace(self, dedup_keys=())

    def narrowed(self, *columns: str) -> JobSpec:
        """Return a spec pruned to the fields needed for ``columns``, so the JSON parser skips the rest."""
        source = self.partition_source if "event_date" in columns else "kafka_timestamp"
        fields = tuple(
            field for field in self.fields if field.name in (*columns, source)
        )
        return replace(
            self,
            fields=fields,
            primary_key=None,
            dedup_keys=(),
            partition_source=source,
        )


def _get_required(config: object, key: str, expected_type: type):
    if not isinstance(config, dict):
        raise SpecError(f"expected a JSON object with {key!r}")
    if config.get(key) is None:
        raise SpecError(f"required key {key!r} is missing")
    if not isinstance(config[key], expected_type):
        raise SpecError(
            f"{key!r} must be {'text' if expected_type is str else 'a list'}"
        )
    return config[key]
