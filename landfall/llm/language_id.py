"""Language identification with a byte-level recurrent network (Kocmi and Bojar, 2017)."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from landfall.llm.batches import ASCII_LOWER, TextBatch, map_text_batches, expand_counts
from landfall.llm.columns import unique_column_name, with_fields
from landfall.llm.fitting import has_letter, minimize_with_adam, sample_excerpts
from landfall.llm.gru import PAD, BiGru

UNDETERMINED = "und"

_READING_WINDOW, _WINDOWS_AT_ONCE = 256, 768
_TRAINING_WINDOW, _WINDOWS_PER_STEP = 48, 64
_EXCERPT_CHARS = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: BiGru

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, str]], n_units: int, steps: int, seed: int
    ) -> LanguageIdentifier:
        """Train on random windows of ``(language, non-empty text)`` pairs."""
        languages, labels = np.unique(
            np.array([language for language, _ in examples], object),
            return_inverse=True,
        )
        texts = TextBatch.of(pa.array([text for _, text in examples], pa.string()))
        rng = np.random.default_rng(seed)
        network = BiGru(len(languages), n_units, rng)

        def compute_gradients() -> dict[str, np.ndarray]:
            batch = rng.integers(len(labels), size=_WINDOWS_PER_STEP)
            starts = rng.integers(
                np.maximum(texts.lengths[batch] - _TRAINING_WINDOW // 8, 1)
            )
            return network.gradients(
                _extract_windows(texts, batch, starts, _TRAINING_WINDOW), labels[batch]
            )

        minimize_with_adam(
            network.weights,
            compute_gradients,
            steps if len(languages) > 1 else 0,
            rate=0.04,
        )
        return cls(tuple(languages), network)

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes in consecutive windows."""
        text_idx, window_idx = expand_counts(-(-texts.lengths // _READING_WINDOW))
        sums = np.zeros((len(texts.lengths), len(self.languages)))
        for batch in np.array_split(
            np.arange(len(text_idx)), len(text_idx) // _WINDOWS_AT_ONCE + 1
        ):
            windows = _extract_windows(
                texts,
                text_idx[batch],
                window_idx[batch] * _READING_WINDOW,
                _READING_WINDOW,
            )
            np.add.at(
                sums,
                text_idx[batch],
                self.network.label_positions(windows).sum(axis=0).T,
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability. Null and empty texts are undetermined."""
        texts = TextBatch.of(column)
        probs = (
            self.probabilities(texts) if self.languages else np.empty((len(column), 0))
        )
        probs = np.column_stack([np.zeros(len(column)), probs])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang_pred", "score"]
        )


def _extract_windows(
    texts: TextBatch, text_idx: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    positions = texts.offsets[text_idx] + starts + np.arange(length)[:, None]
    is_text = positions < texts.offsets[text_idx + 1]
    windows = np.full(positions.shape, PAD, np.int16)
    windows[is_text] = ASCII_LOWER.take(texts.data.take(positions[is_text]))
    return windows


def train_language_identifier(
    docs: DataFrame,
    *,
    per_language: int = 2000,
    max_languages: int = 256,
    n_units: int = 12,
    steps: int = 200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, sampling excerpts from about ``per_language`` documents per language.

    The ``max_languages`` most frequent languages are learned; for more than a handful, raise ``n_units`` and ``steps``.
    Rows with no language or no letters are skipped. If no rows remain, the model predicts ``und`` for every text.
    """
    examples = sample_excerpts(
        docs,
        col("lang"),
        per_label=per_language,
        max_labels=max_languages,
        chars=_EXCERPT_CHARS,
        seed=seed,
    )
    return LanguageIdentifier.fit(examples, n_units, steps, seed)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over all bytes of ``text``, without a shuffle.

    Texts that are null or have no letters get ``und`` with a score of 0. Ties are broken by language name. Rows are
    classified independently. Existing columns with either name are overwritten and all others are preserved. Empty
    input produces empty output.
    """
    return with_fields(docs, _prediction(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: any) with a score of at least ``min_score``.

    Predictions match ``identify_languages``. Undetermined rows are dropped, and retained rows are unchanged.
    """
    temp_col = unique_column_name(docs, "prediction")
    prediction = col(temp_col)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    is_accepted = prediction["lang_pred"].isin(sorted(allowed)) & (
        prediction["score"] >= min_score
    )
    return (
        docs.withColumn(temp_col, _prediction(model)).filter(is_accepted).drop(temp_col)
    )


def _prediction(model: LanguageIdentifier) -> Column:
    text = when(has_letter(col("text")), col("text").cast("binary"))
    return map_text_batches(model.predict, text, "lang_pred string, score double")
