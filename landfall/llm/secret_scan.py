"""Finding credentials in text by known shapes and by sliding-window entropy, in built-in expressions only."""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    instr,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from landfall.llm.columns import all_matches, let, prefix_scan, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A known form of secret: the leftmost matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``alphabet`` is a secret if it holds each of ``required`` and some window of it has ``min_bits``."""

    kind: str
    alphabet: str
    required: tuple[str, ...]
    window: int
    min_bits: float


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_BASE64 = string.ascii_letters + string.digits + "+/_-"

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, group=2, min_length=6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Each threshold lies about two standard deviations below the entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", _BASE64, ("[a-z]", "[A-Z]", "[0-9]"), 20, 3.8),
    CharacterClass(
        "entropy_lower",
        string.ascii_lowercase + string.digits,
        ("[a-z][0-9]+[a-z]+[0-9]",),
        20,
        3.5,
    ),
    CharacterClass(
        "entropy_upper",
        string.ascii_uppercase + string.digits,
        ("[A-Z][0-9]+[A-Z]+[0-9]",),
        20,
        3.5,
    ),
    CharacterClass("entropy_hex", string.hexdigits, ("[A-Fa-f]", "[0-9]"), 20, 3.0),
)

# Strings that look random and are no secrets: UUIDs, integrity digests, placeholders and spelled-out alphabets.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|dummy|xxxxx",
    r"(?i)abcdefgh|01234567",
)

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, entropy: double>>"
)
_FIXED_POINT_SCALE = 2**40


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Set ``secrets``: the ``kind``, ``start``, ``end`` and peak ``entropy`` of each find in ``text``.

    Offsets are code points, the end exclusive. Finds are ordered by start, then as their kinds are listed. Matches of
    ``shapes`` always stay, even where they overlap. Entropy adds runs of ``classes``, except in a candidate string in
    which a pattern of ``allow_list`` occurs, and except where another find covers them. Nothing is shuffled.

    A null text is empty, and a text of any length is read whole. Each row is judged by itself. A column named
    ``secrets`` is replaced and all others are kept; no rows give no rows.
    """
    text = text_or_empty()
    finds = [_pattern_spans(text, shape, rank) for rank, shape in enumerate(shapes)]
    if classes:
        finds.append(_entropy_spans(text, classes, allow_list, len(shapes)))
    spans = sort_array(
        _drop_nested_spans(concat(array().cast(_SPANS_TYPE), *finds), len(shapes))
    )
    fields = ("kind", "start", "end", "entropy")
    return docs.withColumn(
        "secrets",
        transform(spans, lambda span: struct(*(span[f].alias(f) for f in fields))),
    )


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """The greatest Shannon entropy, in bits, of any ``window`` consecutive characters of ``run``; null if shorter.

    A window's entropy is log2(window) - sum(c log2 c) / window over its character counts c. Each step moves two
    counts and adjusts that sum, in fixed point so that no error builds up along a long run.
    """
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    gains = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(counts, total, least).cast(
            "struct<counts: array<int>, total: long, least: long>"
        )

    def least_total(codes: Column) -> Column:
        def slide(before: Column, position: Column) -> Column:
            entering = get(codes, position)
            leaving = coalesce(get(codes, position - window), lit(-1))
            gained = get(gains, get(before["counts"], entering))
            lost = coalesce(get(gains, get(before["counts"], leaving) - 1), lit(0))
            total = before["total"] + when(
                entering != leaving, gained - lost
            ).otherwise(0)
            counts = transform(
                before["counts"],
                lambda n, code: n
                + (code == entering).cast("int")
                - (code == leaving).cast("int"),
            )
            return state(
                counts,
                total,
                when(position >= window - 1, F.least(before["least"], total)),
            )

        empty = state(array_repeat(lit(0), len(alphabet)), lit(0), lit(None))
        return aggregate(transform(codes, lambda _, position: position), empty, slide)[
            "least"
        ]

    codes = transform(
        split(run, ""), lambda character: instr(lit(alphabet), character) - 1
    )
    return math.log2(window) - let(codes, least_total) / float(
        window * _FIXED_POINT_SCALE
    )


def _find_matches_with_offsets(
    text: Column, pattern: str, is_wanted: Callable[[Column], Column]
) -> Column:
    """``value``, ``start`` and ``end`` of the wanted matches. Ends are running sums over the matches and the gaps."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        matches = zip_with(
            values, ends, lambda value, end: struct(value, end - length(value), end)
        )
        typed = matches.cast("array<struct<value: string, start: int, end: int>>")
        wanted = F.filter(typed, lambda match: is_wanted(match["value"]))
        return when(exists(values, is_wanted), wanted).otherwise(array())

    return let(all_matches(text, pattern), locate)


def _pattern_spans(text: Column, shape: SecretPattern, rank: int) -> Column:
    def is_long_enough(value: Column) -> Column:
        return (
            length(regexp_extract(value, shape.pattern, shape.group))
            >= shape.min_length
        )

    def span(match: Column) -> Column:
        return struct(
            match["start"], lit(rank), match["end"], lit(shape.kind), lit(None)
        )

    return transform(
        _find_matches_with_offsets(text, shape.pattern, is_long_enough), span
    ).cast(_SPANS_TYPE)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """A pattern for the maximal runs of ``alphabet``, which looks at a shorter run only once."""
    member = "[" + re.escape("".join(sorted(set(alphabet)))) + "]"
    return f"(?<!{member}){member}{{{min_length},}}"


def _entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    rank: int,
) -> Column:
    """Candidates are the long runs of any class's characters. Each class then measures its own runs inside them."""

    def is_suspect(value: Column) -> Column:
        is_mixed = reduce(
            operator.or_, (_matches_all(value, own.required) for own in classes)
        )
        return reduce(
            operator.and_, (~value.rlike(pattern) for pattern in allow_list), is_mixed
        )

    def finds(candidate: Column) -> Column:
        return concat(
            *(
                _class_spans(candidate, own, rank + number)
                for number, own in enumerate(classes)
            )
        )

    pattern = _build_run_pattern(
        "".join(own.alphabet for own in classes), min(own.window for own in classes)
    )
    return flatten(
        transform(_find_matches_with_offsets(text, pattern, is_suspect), finds)
    )


def _class_spans(candidate: Column, own: CharacterClass, rank: int) -> Column:
    def span(run: Column) -> Column:
        start = candidate["start"] + run["start"]
        end = candidate["start"] + run["end"]
        return struct(
            start,
            lit(rank),
            end,
            lit(own.kind),
            peak_entropy(run["value"], own.alphabet, own.window),
        )

    runs = _find_matches_with_offsets(
        candidate["value"],
        _build_run_pattern(own.alphabet, own.window),
        lambda run: _matches_all(run, own.required),
    )
    return F.filter(
        transform(runs, span).cast(_SPANS_TYPE),
        lambda found: found["entropy"] >= own.min_bits,
    )


def _matches_all(value: Column, patterns: Sequence[str]) -> Column:
    return reduce(
        operator.and_, (value.rlike(pattern) for pattern in patterns), lit(True)
    )


def _drop_nested_spans(spans: Column, n_shapes: int) -> Column:
    """Drop each entropy span that lies within another span. Wider spans sort first, so a running maximum finds them."""

    def keyed(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            span.alias("span"),
        )

    def uncovered(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: (span["rank"] < n_shapes)
            | (i == 0)
            | (span["end"] > get(reach, i - 1)),
        )

    return let(
        sort_array(transform(spans, keyed))["span"],
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda reach: uncovered(ordered, reach),
        ),
    )
