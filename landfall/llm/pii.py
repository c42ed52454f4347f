"""Detection and redaction of personally identifiable information (PII).

Patterns match email addresses, IP addresses, card numbers and phone numbers. A skip-chain CRF also detects names and
usernames: a mention with a cue, such as a title or an email local part, propagates its label to the other mentions in
the same document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from landfall.llm.batches import map_text_batches
from landfall.llm.columns import text_or_empty
from landfall.llm.fitting import minimize_with_adam, sample_excerpts
from landfall.llm.pii_examples import Example, generate_synthetic_examples
from landfall.llm.pii_features import N_FEATURES, Featurizer, flatten_spans
from landfall.llm.pii_patterns import Span, pattern_spans
from landfall.llm.skip_chain import SkipChainCrf

TAGGED_KINDS = ("person", "username")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_EXCERPT_CHARS = 160


@dataclass(frozen=True)
class PiiTagger:
    featurizer: Featurizer
    field: SkipChainCrf

    @classmethod
    def fit(cls, examples: Sequence[Example], steps: int = 50) -> PiiTagger:
        """Train on texts annotated with spans of ``TAGGED_KINDS``."""
        texts = [text for text, _ in examples]
        featurizer = Featurizer(texts)
        crf = SkipChainCrf(len(TAGGED_KINDS) + 1, N_FEATURES)
        tokens = featurizer.tokenize(texts)
        graph = featurizer.graph(texts, tokens, list(map(pattern_spans, texts)))
        labels = np.zeros(graph.n_nodes, np.int64)
        for label, kind in enumerate(TAGGED_KINDS, start=1):
            kind_spans = [
                [span for span in spans if span.kind == kind] for _, spans in examples
            ]
            labels[tokens.within(flatten_spans(kind_spans))] = label
        minimize_with_adam(
            crf.weights, lambda: crf.gradients(graph, labels), steps, rate=0.6
        )
        return cls(featurizer, crf)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's PII spans, ordered by kind (pattern matches first) and then by start offset."""
        spans = list(map(pattern_spans, texts))
        tokens = self.featurizer.tokenize(texts)
        marginals = self.field.marginals(self.featurizer.graph(texts, tokens, spans))
        is_unmatched = ~tokens.within(flatten_spans(spans))
        is_attached = tokens.is_attached
        for kind, probability in zip(TAGGED_KINDS, marginals[1:]):
            is_tagged = (probability > 0.5) & is_unmatched
            is_continuation = is_tagged & np.roll(is_tagged, 1) & is_attached
            is_first = is_tagged & ~is_continuation
            is_last = is_tagged & ~np.roll(is_continuation, -1)
            for text_idx, start, end in zip(
                tokens.text[is_first], tokens.start[is_first], tokens.end[is_last]
            ):
                spans[text_idx].append(Span(kind, int(start), int(end)))
        return spans


def train_pii_tagger(
    docs: DataFrame, n_examples: int = 400, seed: int = 0
) -> PiiTagger:
    """Train on synthetic mentions injected into excerpts from at most ``n_examples`` sampled documents.

    The excerpts provide typical background text for the corpus; if there are none, only the mentions are used. If
    labelled data is available, pass it to ``PiiTagger.fit`` instead.
    """
    sample = sample_excerpts(
        docs,
        lit(""),
        per_label=n_examples,
        max_labels=1,
        chars=_EXCERPT_CHARS,
        seed=seed,
    )
    return PiiTagger.fit(
        generate_synthetic_examples(
            [excerpt for _, excerpt in sample], n_examples, seed
        )
    )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``pii``: the ``kind``, ``start`` and exclusive ``end`` (in code points) of each PII span in ``text``.

    Spans are ordered by kind (``PATTERN_KINDS``, then ``TAGGED_KINDS``) and start. Matches of different patterns may
    overlap, and the CRF only tags tokens outside those matches. No shuffle is required.

    Null texts are treated as empty, and each text is processed independently as one graph, regardless of length. An
    existing ``pii`` column is overwritten and all others are preserved. Empty input produces empty output.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(tagger.find(texts.to_pylist()), _SPANS_TYPE)

    text = make_valid_utf8(text_or_empty())
    return docs.withColumn(
        "pii",
        map_text_batches(
            find_spans, text, "array<struct<kind: string, start: int, end: int>>"
        ),
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. No rows are dropped. Other columns, null texts and
    texts with no detected PII are unchanged.
    """

    def redact(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        redacted = [
            _redact_spans(text, spans) if spans else None
            for text, spans in zip(texts, tagger.find(texts))
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text",
        coalesce(
            map_text_batches(redact, make_valid_utf8(text_or_empty()), "string"), "text"
        ),
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
