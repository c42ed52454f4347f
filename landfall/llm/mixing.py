"""Sample a corpus to match target token shares across several columns, using iterative proportional fitting.

A document's sampling probability is the product of one factor per column, capped at 1. The corpus is aggregated once
into token counts per cell (an observed combination of categories). Raking (Deming and Stephan, 1940) then rescales the
factors one column at a time until the expected token counts match every marginal. Only the DataFrame API is used.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from landfall.functions.names import column
from landfall.llm.columns import (
    WHITESPACE_TOKEN_PATTERN,
    all_matches,
    let,
    text_or_empty,
    uniform,
    unique_column_name,
    with_fields,
)
from landfall.scratch import checkpoint_with_metrics, broadcast_if_small_with_metrics

log = logging.getLogger(__name__)

_CELLS_PER_TASK = 1_000_000
_MAX_FACTOR = 1e30


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to ``tokens ** exponent``: 1 keeps the original mix and 0 makes it uniform."""

    exponent: float


Target = Mapping[object, float] | TemperedTarget


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens``, the word count, and ``topic``, a proxy label for corpora without topic labels.

    The topic is the bucketed MinHash of the words with five or more bytes, so texts with more vocabulary in common are
    more likely to share a topic. It is null if the text has no such word.
    """

    def summarize_words(words: Column) -> Column:
        min_hash = array_min(
            transform(words, lambda word: when(octet_length(word) >= 5, xxhash64(word)))
        )
        topic = pmod(min_hash, n_topics).cast("int")
        return struct(size(words).cast("long").alias("n_tokens"), topic.alias("topic"))

    return with_fields(
        docs,
        explode(
            array(
                let(
                    all_matches(text_or_empty(), WHITESPACE_TOKEN_PATTERN),
                    summarize_words,
                )
            )
        ),
    )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget_share: float,
    *,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> DataFrame:
    """Add each document's calibrated ``probability`` and a ``sampled`` flag drawn deterministically from ``doc_id``.

    In expectation, the sample contains ``budget_share`` of all ``n_tokens``, distributed by the weights of each column
    in ``targets``. Categories missing from a mapping are excluded. A category with fewer tokens than its allocation is
    sampled in full, and the shortfall is redistributed to the others. Raking stops when at most ``tolerance`` of the
    budget is misallocated. Conflicting targets are met on a best-effort basis and log a warning.

    Null is treated as its own category. Null or negative ``n_tokens`` count as 0, and a category with no tokens has
    probability 0. Duplicate rows are all counted, and rows with equal or null IDs share the same random draw. Existing
    columns with either output name are overwritten and all others are preserved. Empty input produces empty output.
    """
    if not targets or not 0 <= budget_share <= 1:
        raise ValueError("give at least one target, and a budget share between 0 and 1")
    keys = [f"key_{i}" for i in range(len(targets))]
    token_sum = F.sum(greatest("n_tokens", lit(0))).cast("double").alias("tokens")
    grouped = docs.groupBy(
        *(column(name).alias(key) for name, key in zip(targets, keys))
    ).agg(token_sum)
    cells, metrics = checkpoint_with_metrics(
        grouped.filter("tokens > 0"), n_cells=count("*"), tokens=F.sum("tokens")
    )
    cells = cells.coalesce(metrics["n_cells"] // _CELLS_PER_TASK + 1)

    marginals = [
        _compute_marginal(cells, key, target)
        for key, target in zip(keys, targets.values())
    ]
    budget = min(
        budget_share * (metrics["tokens"] or 0),
        *(available for _, available in marginals),
    )
    probability = lit(0.0)
    temp_prefix = unique_column_name(docs, "margin")
    if budget > 0:
        factors = _rake(
            cells,
            keys,
            [_allocate_budget(marginal, budget) for marginal, _ in marginals],
            tolerance,
            max_sweeps,
        )
        docs, probability = _join_factors(
            docs, list(map(column, targets)), factors, temp_prefix
        )
    result = docs.withColumns(
        {"probability": probability, "sampled": uniform(seed, "doc_id") < probability}
    )
    return result.drop(
        *(name for name in result.columns if name.startswith(temp_prefix))
    )


def _compute_marginal(
    cells: DataFrame, key: str, target: Target
) -> tuple[DataFrame, float]:
    """Return ``tokens`` and ``weight`` for each positively weighted ``category`` of ``key``, and their token total."""
    if isinstance(target, TemperedTarget):
        weight = F.pow("tokens", target.exponent)
    else:
        cases = (
            when(col("category").eqNullSafe(value), float(share))
            for value, share in target.items()
        )
        weight = coalesce(*cases, lit(0.0))
    totals = cells.groupBy(col(key).alias("category")).agg(
        F.sum("tokens").alias("tokens")
    )
    marginal, metrics = broadcast_if_small_with_metrics(
        totals.withColumn("weight", weight).filter("weight > 0"), tokens=F.sum("tokens")
    )
    return marginal, metrics["tokens"] or 0


def _allocate_budget(marginal: DataFrame, budget: float) -> DataFrame:
    """Allocate ``budget`` by weight, redistributing the shortfall of exhausted categories (water-filling)."""
    level = 0.0
    while True:
        is_exhausted = col("tokens") < level * col("weight")
        exhausted_tokens, remaining_weight = marginal.agg(
            F.sum(when(is_exhausted, col("tokens"))),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        next_level = (
            (budget - (exhausted_tokens or 0)) / remaining_weight
            if remaining_weight
            else level
        )
        if math.isclose(next_level, level):
            allocation = least("tokens", level * col("weight"))
            return marginal.select(
                "category",
                allocation.alias("goal"),
                (allocation / col("tokens")).alias("factor"),
            )
        level = next_level


def _rake(
    cells: DataFrame,
    keys: Sequence[str],
    factors: list[DataFrame],
    tolerance: float,
    max_sweeps: int,
) -> list[DataFrame]:
    """Iteratively rescale each column's ``factor`` by the ratio of ``goal`` to the expected token count."""
    max_error = math.inf
    for _ in range(max_sweeps):
        prev_error, max_error = max_error, 0.0
        for i in range(len(keys)):
            joined, probability = _join_factors(
                cells, list(map(col, keys)), factors, "margin"
            )
            group_cols = [
                col(f"margin_{i}_{name}").alias(name)
                for name in ("category", "goal", "factor")
            ]
            sums = (
                joined.groupBy(*group_cols)
                .agg(F.sum(col("tokens") * probability).alias("expected"))
                .filter("goal > 0")
            )
            rescaled = col("factor") * coalesce(
                try_divide("goal", "expected"), lit(1.0)
            )
            factors[i], metrics = broadcast_if_small_with_metrics(
                sums.withColumn("factor", least(rescaled, lit(_MAX_FACTOR))),
                error=F.sum(F.abs(col("expected") - col("goal"))) / F.sum("goal"),
            )
            max_error = max(max_error, metrics["error"] / 2)
        if max_error <= tolerance:
            return factors
        if math.isclose(max_error, prev_error, rel_tol=0.01):
            break
    log.warning(
        "the targets could not all be met: %.2f%% of the token budget is misplaced",
        100 * max_error,
    )
    return factors


def _join_factors(
    df: DataFrame, keys: Sequence[Column], factors: Sequence[DataFrame], prefix: str
) -> tuple[DataFrame, Column]:
    """Left-join the factor tables to ``df`` and return the result and the sampling probability expression.

    Each table's columns are prefixed with ``prefix`` and the table's index.
    """
    product = lit(1.0)
    for i, (key, factor_df) in enumerate(zip(keys, factors)):
        renamed = factor_df.toDF(
            *(f"{prefix}_{i}_{name}" for name in factor_df.columns)
        )
        df = df.join(renamed, key.eqNullSafe(col(f"{prefix}_{i}_category")), "left")
        product = product * coalesce(f"{prefix}_{i}_factor", lit(0.0))
    return df, least(product, lit(1.0))
