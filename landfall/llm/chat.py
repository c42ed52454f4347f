"""Render conversations as training text that is guaranteed to parse back into the same turns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    try_divide,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.scratch import broadcast_if_small

PART_FIELDS = "part int, text string, loss_spans array<struct<start: long, end: long>>, n_turns long, n_escaped long"
_BATCH_ROWS = 64


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for the grammar ``conversation = (opening role separator text closing newline)*``.

    A marker inside a role or text is escaped by inserting ``escape`` before its last character, as in ``</turn\\>``, so
    markers appear in the output only as delimiters. The separator has no special meaning inside a text. The escape
    character is literal unless followed by a marker's last character or another escape.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            not marker or self.escape in marker for marker in self.markers
        ):
            raise ValueError(
                "the escape must be one character, and markers must be non-empty and free of it"
            )
        terminators = (self.separator, self.closing)
        suffixes = [
            marker[start:] for marker in self.markers for start in range(1, len(marker))
        ]
        pairs = [*product([self.opening, *suffixes], terminators), terminators]
        if any(
            left.startswith(right) or right.startswith(left) for left, right in pairs
        ):
            raise ValueError(
                "no marker may overlap the separator or the closing, or the end of a field is ambiguous"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing


class ChatGrammar:
    """Renderer and deterministic, single-pass parser for a chat template."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        escape = re.escape(template.escape)
        escape_pattern = f"{escape}([{escape}{re.escape(''.join(marker[-1] for marker in template.markers))}])"
        self._escaped = re.compile(escape_pattern)
        self._reserved = (template.markers, (template.opening, template.closing))
        self._scanners = [
            re.compile("|".join([escape_pattern, *map(re.escape, markers)]))
            for markers in self._reserved
        ]

    def unescape(self, field: str) -> str:
        return self._escaped.sub(r"\1", field)

    def parse(self, rendered: str) -> list[Turn] | None:
        """Parse ``rendered`` into turns, or return None if it does not match the grammar."""
        template, turns, position = self.template, [], 0
        while position < len(rendered):
            if not rendered.startswith(template.opening, position):
                return None
            position += len(template.opening)
            fields = []
            for scanner, terminator in zip(
                self._scanners, (template.separator, template.closing)
            ):
                marker = next(
                    (
                        match
                        for match in scanner.finditer(rendered, position)
                        if match[1] is None
                    ),
                    None,
                )
                if marker is None or marker[0] != terminator:
                    return None
                fields.append(self.unescape(rendered[position : marker.start()]))
                position = marker.end()
            if not rendered.startswith("\n", position):
                return None
            position += 1
            turns.append(Turn(*fields))
        return turns

    def render(self, escaped_turn: Turn) -> tuple[str, str, str]:
        """Return the prefix, body and suffix of a turn whose fields are already escaped."""
        template = self.template
        return (
            f"{template.opening}{escaped_turn.role}{template.separator}",
            escaped_turn.text,
            f"{template.closing}\n",
        )

    def round_trip(self, turn: Turn) -> Turn:
        """Return the least-escaped variant of ``turn`` that parses back to the original."""
        return next(
            variant
            for variant in self._spellings(turn)
            if self.parse("".join(self.render(variant))) == [turn]
        )

    def _spellings(self, turn: Turn) -> Iterator[Turn]:
        """Yield ``turn`` as is, then with markers escaped, then with escapes doubled too, which always round-trips."""
        escape = self.template.escape
        yield turn
        yield Turn(*map(self._broken, turn, self._reserved))
        yield Turn(
            *map(
                self._broken,
                (field.replace(escape, 2 * escape) for field in turn),
                self._reserved,
            )
        )

    def _broken(self, field: str, markers: tuple[str, ...]) -> str:
        insertion_pattern = "|".join(
            f"(?<={re.escape(marker[:-1])})(?={re.escape(marker[-1])})"
            for marker in markers
        )
        return re.sub(insertion_pattern, lambda _: self.template.escape, field)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    part_chars: int = 2**20,
    section_turns: int = 4096,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping only where needed to round-trip.

    Returns ``conv_id``, ``section``, ``part``, ``text``, ``loss_spans`` (the code point ranges of ``text`` containing
    messages from ``trained_roles``), ``n_turns``, ``n_escaped`` and ``is_whole``. A conversation normally produces one
    row with ``is_whole`` set. One with more than ``section_turns`` turns is split by turn number into sections that are
    rendered by separate tasks, and a section that exceeds ``part_chars`` is split into parts at turn boundaries. Order
    by section and part to reassemble it.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    fields = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name) for name in Turn._fields
    )
    sectioned_df = _with_section(
        turns.select("conv_id", "turn", *fields), section_turns
    )
    order_by = [col("turn").asc_nulls_last(), "role", "text"]
    render = partial(_render_parts, ChatGrammar(template), trained_roles, part_chars)
    return map_sorted_groups(
        sectioned_df,
        ["conv_id", "section"],
        order_by,
        render,
        f"{PART_FIELDS}, is_whole boolean",
    )


def _with_section(turns: DataFrame, section_turns: int) -> DataFrame:
    """Bucket each long conversation's turn numbers into equal ranges, one per ``section_turns`` turns, nulls last."""
    turn = col("turn").cast("double")
    turn_ranges = turns.groupBy(col("conv_id").alias("long_id")).agg(
        ceil(count("*") / section_turns).alias("n_sections"),
        F.min(turn).alias("low"),
        F.max(turn).alias("high"),
    )
    long_conversations = broadcast_if_small(turn_ranges.where("n_sections > 1"))
    relative_position = try_divide(turn - col("low"), col("high") - col("low"))
    section = least(floor(relative_position * col("n_sections")), col("n_sections") - 1)
    joined_df = turns.join(
        long_conversations, col("conv_id").eqNullSafe(col("long_id")), "left"
    )
    is_split = isnotnull("n_sections").alias("is_cut")
    return joined_df.select(
        *turns.columns, coalesce(section, lit(0)).alias("section"), is_split
    )


def _render_parts(
    grammar: ChatGrammar,
    trained_roles: tuple[str, ...],
    part_chars: int,
    rows: Iterable[dict],
) -> Iterator[dict]:
    def new_part(index: int) -> dict:
        return {
            "part": index,
            "text": [],
            "loss_spans": [],
            "n_turns": 0,
            "n_escaped": 0,
            "is_whole": False,
        }

    part, length, is_split = new_part(0), 0, False
    for row in rows:
        is_split |= row["is_cut"] or length >= part_chars
        if length >= part_chars:
            yield part | {"text": "".join(part["text"])}
            part, length = new_part(part["part"] + 1), 0
        turn = Turn(row["role"], row["text"])
        escaped_turn = grammar.round_trip(turn)
        prefix, body, suffix = grammar.render(escaped_turn)
        if turn.role in trained_roles:
            part["loss_spans"].append(
                (length + len(prefix), length + len(prefix) + len(body))
            )
        part["text"] += prefix, body, suffix
        part["n_turns"] += 1
        part["n_escaped"] += escaped_turn != turn
        length += len(prefix) + len(body) + len(suffix)
    yield part | {"text": "".join(part["text"]), "is_whole": not is_split}


def map_sorted_groups(
    rows: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    func: Callable[[Iterable[dict]], Iterable[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Group by ``keys`` and stream each sorted group through ``func``. Returns the keys and ``fields_ddl`` columns."""
    return map_consecutive_groups(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        keys,
        func,
        fields_ddl,
    )


def map_consecutive_groups(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[Iterable[dict]], Iterable[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Like ``map_sorted_groups`` without the shuffle: each run of consecutive rows with equal ``keys`` is a group."""
    schema = StructType([*rows.select(keys).schema, *StructType.fromDDL(fields_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        records = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(
            records, lambda row: {name: row[name] for name in keys}
        ):
            for result in func(group):
                results.append(result | key)
                if len(results) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)
                    results = []
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(process_partition, schema)
