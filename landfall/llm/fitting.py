"""Shared training utilities for the small models: bounded corpus sampling and an optimizer."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    substring,
    try_element_at,
    xxhash64,
)

from landfall.llm.columns import uniform

Weights = dict[str, np.ndarray]


def has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def sample_excerpts(
    docs: DataFrame,
    label: Column,
    *,
    per_label: int,
    max_labels: int,
    chars: int,
    seed: int,
) -> list[tuple[str, str]]:
    """Sample about ``per_label`` ``(label, excerpt)`` pairs for each of the ``max_labels`` most frequent labels.

    An excerpt is ``chars`` characters from a pseudorandom offset in a document. At most ``per_label`` times the number
    of labels are collected to the driver. Documents with a null label or no letters are excluded. The sample does not
    depend on the partitioning.
    """
    labelled_df = docs.select(
        "doc_id", "text", label.cast("string").alias("label")
    ).filter("label IS NOT NULL")
    counts = dict(
        labelled_df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_labels)
    )
    if not counts:
        return []
    label_count = try_element_at(
        map_from_arrays(lit(list(counts)), lit(list(counts.values()))), col("label")
    )
    text = make_valid_utf8("text")
    start = (
        pmod(xxhash64("text"), greatest(length(text) - chars, lit(0)) + 1).cast("int")
        + 1
    )
    sample_df = (
        labelled_df.withColumn("place", uniform(seed, "doc_id", "text") * label_count)
        .filter((col("place") < per_label) & has_letter(col("text")))
        .select("place", "label", substring(text, start, chars).alias("excerpt"))
        .distinct()
    )
    return [
        (row.label, row.excerpt)
        for row in sample_df.orderBy(sample_df.columns).take(per_label * len(counts))
    ]


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs


def minimize_with_adam(
    weights: Weights, compute_gradients: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        for name, gradient in compute_gradients().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.05 * (gradient**2 - second_moments[name])
            m_hat = first_moments[name] / (1 - 0.9**step)
            v_hat = second_moments[name] / (1 - 0.95**step)
            weights[name] -= (
                rate * (1 - (step - 1) / steps) * m_hat / (np.sqrt(v_hat) + 1e-8)
            )
