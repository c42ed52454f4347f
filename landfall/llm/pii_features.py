"""Tokenization, feature extraction and graph construction for the CRF that detects names and usernames."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_starts,
    sliding_uint64,
)
from landfall.llm.pii_patterns import Span, pattern_spans
from landfall.llm.skip_chain import Edges, Graph

# Unigrams and bigrams, grouped by what they indicate about adjacent tokens. "common" words are never names themselves.
LEXICON = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "professor",
        "herr",
        "frau",
        "mme",
        "monsieur",
        "madame",
        "sr",
        "sra",
    ),
    "naming": (
        "dear",
        "hello",
        "name",
        "surname",
        "name is",
        "contact",
        "signed",
        "signed by",
        "written by",
        "regards",
        "sincerely",
        "author",
        "patient",
        "attn",
        "name ist",
        "m'appelle",
        "me llamo",
    ),
    "account": (
        "username",
        "user name",
        "user id",
        "login",
        "nickname",
        "benutzername",
        "identifiant",
        "usuario",
    ),
    "speech": ("said", "says", "wrote", "replied", "sagte", "schrieb", "dijo"),
    "common": (
        "the",
        "this",
        "that",
        "he",
        "she",
        "it",
        "we",
        "you",
        "they",
        "us",
        "all",
        "everyone",
        "world",
        "sir",
        "madam",
        "customer",
        "team",
        "support",
        "info",
        "admin",
        "sales",
        "office",
        "mail",
        "noreply",
    ),
}
_CUE_IDS = {name: cue_id for cue_id, name in enumerate(LEXICON, start=1)}

_LOWER, _UPPER, _DIGIT = 1, 2, 4
_PLAIN, _CAPITALISED, _INITIAL, _SHOUTED, _NUMBER, _MIXED = _SHAPES = range(6)
_OTHER_GAP, _SPACE, _JOINER, _DOT, _COLON, _COMMA, _AT = _GAPS = range(7)
_GAP_BY_FIRST_CHAR = (
    {" ": _SPACE, ".": _DOT, ",": _COMMA}
    | dict.fromkeys("-'’", _JOINER)
    | dict.fromkeys(":=", _COLON)
)

# Each template is a conjunction of categorical properties; the tuple gives their cardinalities.
_FEATURE_TEMPLATES = {
    "shape": (len(_SHAPES), 2),
    "cue before": (len(_SHAPES), len(_CUE_IDS) + 1, len(_GAPS)),
    "speech after": (len(_SHAPES), 2),
    "mailbox": (len(_SHAPES),),
    "at sign": (len(_SHAPES),),
}
*_STARTS, N_FEATURES = lengths_to_offsets(
    [math.prod(sizes) for sizes in _FEATURE_TEMPLATES.values()]
).tolist()
_FEATURE_OFFSETS = dict(zip(_FEATURE_TEMPLATES, _STARTS))

_MAX_NAME_WORDS = 4
_N_CHARACTERS = 2**16


class Tokens(NamedTuple):
    """Tokens (runs of letters, digits and underscores) from a batch of texts, with code point offsets into each text.

    Tokens that differ only in case and accents have the same ``key``. ``gap`` is the type of the preceding separator.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    shape: np.ndarray
    gap: np.ndarray

    @property
    def is_attached(self) -> np.ndarray:
        """Whether each token could belong to the same name as the previous token."""
        return (
            (self.gap == _SPACE)
            | (self.gap == _JOINER)
            | (self.gap == _DOT) & (np.roll(self.shape, 1) == _INITIAL)
        )

    def within(self, spans: Sequence[tuple[int, int, int]]) -> np.ndarray:
        """Return a mask of the tokens that overlap any ``(text index, start, end)`` span."""
        text_idx, start, end = np.array(spans, np.int64).reshape(-1, 3).T
        token_starts = np.searchsorted(
            self.text << 32 | self.end, text_idx << 32 | start, "right"
        )
        token_stops = np.searchsorted(
            self.text << 32 | self.start, text_idx << 32 | end
        )
        mask = np.zeros(len(self.key), bool)
        for token_start, token_stop in zip(token_starts, token_stops):
            mask[token_start:token_stop] = True
        return mask


class Featurizer:
    """Extracts tokens and features. Words seen in lowercase in two or more ``known_texts`` are ordinary vocabulary."""

    def __init__(self, known_texts: Sequence[str]) -> None:
        characters = list(map(chr, range(_N_CHARACTERS)))
        self._classes = np.array(list(map(_classify_character, characters)), np.uint8)
        self._folded = np.array(
            [ord(unicodedata.normalize("NFD", c.lower())[0]) % 251 for c in characters],
            np.uint8,
        )
        self._gaps = np.array(
            [_GAP_BY_FIRST_CHAR.get(character, _OTHER_GAP) for character in characters],
            np.int8,
        )
        phrases = self.tokenize(
            [phrase for entries in LEXICON.values() for phrase in entries]
        )
        last_idx = np.flatnonzero(np.diff(phrases.text, append=-1))
        is_bigram = phrases.text[last_idx - 1] == phrases.text[last_idx]
        self._phrase_keys = np.where(
            is_bigram, _bigram_keys(phrases.key)[last_idx], phrases.key[last_idx]
        )
        self._phrase_cues = np.array(
            [
                *(_CUE_IDS[name] for name, entries in LEXICON.items() for _ in entries),
                0,
            ],
            np.int8,
        )
        tokens = self.tokenize(known_texts)
        lowercase_words = _find_lowercase_words(
            tokens,
            list(map(pattern_spans, known_texts)),
            np.ones(len(tokens.key), bool),
        )
        self._ordinary = {
            key
            for key, n_texts in Counter(key for _, key in lowercase_words).items()
            if n_texts > 1
        }

    def tokenize(self, texts: Sequence[str]) -> Tokens:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        classes = self._classes.take(code_points, mode="clip")
        start, end = (np.flatnonzero(np.diff(classes > 0)) + 1).reshape(-1, 2).T.copy()
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
        )

        length = end - start
        windows = sliding_uint64(self._folded.take(code_points, mode="clip"))
        key = windows[start] << (8 * np.maximum(8 - length, 0)).astype(np.uint64)
        key[length > 8] ^= (
            windows[end[length > 8] - 8] + length[length > 8].astype(np.uint64)
        ) * GOLDEN_RATIO_64

        class_bits = np.bitwise_or.reduceat(classes, start)
        cases = [
            class_bits == _DIGIT,
            class_bits > _DIGIT,
            classes[start] == _LOWER,
            length == 1,
            class_bits == _UPPER,
        ]
        shape = np.select(
            cases,
            np.int8([_NUMBER, _MIXED, _PLAIN, _INITIAL, _SHOUTED]),
            np.int8(_CAPITALISED),
        )

        gap_start = np.append(0, end)[:-1]
        gap = self._gaps.take(code_points[gap_start], mode="clip")
        is_multi_char = start - gap_start > 1
        gap[is_multi_char & (gap <= _JOINER) | (gap_start < text_offsets[text_idx])] = (
            _OTHER_GAP
        )
        gap[is_multi_char & (code_points[start - 1] == ord("@"))] = _AT
        return Tokens(
            text_idx,
            start - text_offsets[text_idx],
            end - text_offsets[text_idx],
            key,
            shape,
            gap,
        )

    def graph(
        self, texts: Sequence[str], tokens: Tokens, matches: Sequence[Sequence[Span]]
    ) -> Graph:
        """Build the CRF graph over ``tokens``, given the pattern ``matches`` in each text.

        Shape and neighbour evidence is divided among a word's mentions, while each cue has full weight. One cue is
        therefore enough to label any number of mentions, and repetition alone never makes a word a name. Email local
        parts are not cues for ordinary vocabulary; otherwise ``die.post@`` would tag every "Die" as a name.
        """
        shape = tokens.shape
        gap = tokens.gap
        cue = self._cues(tokens)
        local_parts = [
            (text_idx, span.start, texts[text_idx].index("@", span.start))
            for text_idx, spans in enumerate(matches)
            for span in spans
            if span.kind == "email"
        ]
        is_non_cue = cue == 0
        in_local_part = tokens.within(local_parts) & is_non_cue
        is_email_name = self._unless_ordinary(in_local_part, tokens, matches)
        is_candidate = (
            (shape != _PLAIN) & (shape != _NUMBER) | is_email_name | (gap == _AT)
        )
        skip_edges, weights = _skip_edges(
            tokens, is_candidate & is_non_cue & (tokens.end - tokens.start > 2)
        )

        is_attached = tokens.is_attached & ~in_local_part
        run_start, run_end = _name_runs(
            is_non_cue & ((shape == _CAPITALISED) | (shape == _INITIAL)), is_attached
        )
        accepts_cue = is_non_cue & (run_end - run_start <= _MAX_NAME_WORDS)
        cue_before = cue[run_start - 1]
        gap_before = gap[run_start]
        is_speaker = np.append((cue == _CUE_IDS["speech"]) & (gap == _SPACE), False)[
            run_end
        ]

        def encode_features(
            template: str, strength: np.ndarray, *values: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            nodes = np.flatnonzero(strength)
            feature_idx = np.ravel_multi_index(
                [value[nodes] for value in values], _FEATURE_TEMPLATES[template]
            )
            return (
                nodes,
                _FEATURE_OFFSETS[template] + feature_idx,
                strength[nodes].astype(np.float32),
            )

        features = [
            encode_features("shape", weights, shape, is_non_cue),
            encode_features(
                "cue before",
                accepts_cue & (cue_before > 0) & (gap_before > 0),
                shape,
                cue_before,
                gap_before,
            ),
            encode_features(
                "speech after", accepts_cue & is_speaker, shape, run_end - run_start > 1
            ),
            encode_features("mailbox", is_email_name, shape),
            encode_features("at sign", is_non_cue & (gap == _AT), shape),
        ]
        attached = np.flatnonzero(is_attached)
        chain_edges = Edges(
            np.stack([attached - 1, attached]),
            np.minimum(weights[attached - 1], weights[attached]),
        )
        return Graph(
            len(shape),
            *map(np.concatenate, zip(*features)),
            {"skip": skip_edges, "chain": chain_edges},
        )

    def _unless_ordinary(
        self, mask: np.ndarray, tokens: Tokens, matches: Sequence[Sequence[Span]]
    ) -> np.ndarray:
        """Return ``mask`` excluding ordinary vocabulary and words that appear in lowercase in the same text."""
        lowercase_words = _find_lowercase_words(
            tokens,
            matches,
            np.asarray(pc.is_in(tokens.key, pa.array(tokens.key[mask]))),
        )
        words = zip(tokens.text[mask].tolist(), tokens.key[mask].tolist())
        filtered = mask.copy()
        filtered[mask] = [
            key not in self._ordinary and (text_idx, key) not in lowercase_words
            for text_idx, key in words
        ]
        return filtered

    def _cues(self, tokens: Tokens) -> np.ndarray:
        """Return the lexicon class ID of the phrase ending at each token, or 0 if there is none."""
        unigram_cues, bigram_cues = (
            self._phrase_cues[
                pc.index_in(keys, pc.cast(self._phrase_keys, "uint64"))
                .fill_null(-1)
                .to_numpy()
            ]
            for keys in (tokens.key, _bigram_keys(tokens.key))
        )
        return np.where(
            (bigram_cues > 0) & (tokens.gap != _OTHER_GAP), bigram_cues, unigram_cues
        )


def _find_lowercase_words(
    tokens: Tokens, matches: Sequence[Sequence[Span]], mask: np.ndarray
) -> set[tuple[int, int]]:
    """Return ``(text index, key)`` for lowercase tokens selected by ``mask``, excluding addresses and handles."""
    is_lowercase = (
        mask
        & (tokens.shape == _PLAIN)
        & (tokens.gap == _SPACE)
        & ~tokens.within(flatten_spans(matches))
    )
    return set(
        zip(tokens.text[is_lowercase].tolist(), tokens.key[is_lowercase].tolist())
    )


def flatten_spans(
    spans_by_text: Sequence[Sequence[Span]],
) -> list[tuple[int, int, int]]:
    """Flatten per-text spans into the ``(text index, start, end)`` tuples that ``Tokens.within`` expects."""
    return [
        (text_idx, span.start, span.end)
        for text_idx, spans in enumerate(spans_by_text)
        for span in spans
    ]


def _classify_character(character: str) -> int:
    if character.isdigit() or character == "_":
        return _DIGIT
    return (
        _UPPER
        if character.isupper()
        else _LOWER if unicodedata.category(character)[0] in "LM" else 0
    )


def _bigram_keys(keys: np.ndarray) -> np.ndarray:
    return np.roll(keys, 1).byteswap() * GOLDEN_RATIO_64 + keys


def _name_runs(
    is_name_like: np.ndarray, is_attached: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each token's run of name-like words. Other tokens form runs of length 1."""
    is_run_start = ~(is_attached & is_name_like & np.roll(is_name_like, 1))
    bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    run_ids = np.cumsum(is_run_start)
    return bounds[run_ids - 1], bounds[run_ids]


def _skip_edges(tokens: Tokens, is_linkable: np.ndarray) -> tuple[Edges, np.ndarray]:
    """Return edges linking repeat mentions to the first in their text, and token weights of 1 / mention count."""
    mentions = np.flatnonzero(is_linkable)
    mentions = mentions[np.argsort(tokens.key[mentions], kind="stable")]
    group_starts = run_starts(tokens.key[mentions], tokens.text[mentions])
    counts = np.diff(group_starts, append=len(mentions))
    weights = np.ones(len(is_linkable), np.float32)
    weights[mentions] = np.repeat(1 / counts, counts)
    endpoints = np.delete(
        np.stack([mentions, np.repeat(mentions[group_starts], counts)]),
        group_starts,
        axis=1,
    )
    return (
        Edges(np.ascontiguousarray(endpoints), np.ones(endpoints.shape[1], np.float32)),
        weights,
    )
