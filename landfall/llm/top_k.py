"""Exact top-k inner-product search by branch and bound on vertically stored vectors (de Vries et al., 2002).

Queries and candidates are partitioned into blocks, and each pair of blocks forms a *tile* processed by one task. A tile
stores its candidates in dimension-major order. Scores are accumulated one chunk of dimensions at a time. After each
chunk, candidates are pruned if the remaining dimensions cannot bring them into the query's top k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from landfall.llm.batches import expand_counts
from landfall.llm.blocks import group_by_address, get_shuffle_partitions

_DIMS_PER_CHUNK = 16
_INT64_INFO = np.iinfo(np.int64)
_HIT_COLUMNS = ("query_id", "query_hash", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_block: int = 8192,
    candidate_block: int = 32768,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Candidates with the query's own id are excluded; if fewer than
    ``k`` remain, all are returned. Ties are broken by ascending id. Scores are exact and saturate at the int64 limits.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate queries are removed,
    but duplicate candidates are not; different queries sharing an id are ranked separately. Other columns are ignored.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = max(1, math.ceil(queries.count() / query_block))
    n_candidate_blocks = math.ceil(
        max(
            candidates.count() / candidate_block,
            get_shuffle_partitions(queries.sparkSession) / n_query_blocks,
        )
    )

    def replicate_to_tiles(
        vectors: DataFrame, n_blocks: int, stride: int, n_copies: int, copy_stride: int
    ) -> DataFrame:
        first_tile = (pmod("hash", n_blocks) * stride).cast("int")
        tiles = sequence(
            first_tile, first_tile + (n_copies - 1) * copy_stride, lit(copy_stride)
        )
        return vectors.withColumn("address", explode(tiles))

    hits = (
        group_by_address(
            replicate_to_tiles(
                queries, n_query_blocks, n_candidate_blocks, n_candidate_blocks, 1
            )
        )
        .cogroup(
            group_by_address(
                replicate_to_tiles(
                    candidates,
                    n_candidate_blocks,
                    1,
                    n_query_blocks,
                    n_candidate_blocks,
                )
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            " long, ".join(_HIT_COLUMNS) + " long",
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.withColumn("hash", xxhash64("vec_id", "vector"))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    max_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, candidates)
    )
    query_chunks, candidate_chunks = (
        _to_vertical_layout(table["vector"], math.ceil(max_dims / _DIMS_PER_CHUNK))
        for table in (queries, candidates)
    )
    query_norms = _remaining_norms(query_chunks)
    candidate_norms = _remaining_norms(candidate_chunks)
    # Doubles represent integers exactly up to 2**53, and the product of the norms bounds every partial sum.
    exact_dtype = (
        np.float64
        if query_norms.max(initial=0) * candidate_norms.max(initial=0) < 2**52
        else object
    )
    query_chunks = query_chunks.astype(exact_dtype)
    candidate_chunks = candidate_chunks.astype(exact_dtype)

    candidate_ids = candidates["vec_id"].to_numpy()
    hits = []
    for i, query_key in enumerate(
        zip(queries["vec_id"].to_pylist(), queries["hash"].to_pylist())
    ):
        eligible_idx = np.flatnonzero(candidate_ids != query_key[0])
        active_idx, scores = branch_and_bound(
            query_chunks[..., i],
            query_norms[:, i],
            candidate_chunks,
            candidate_norms,
            eligible_idx,
            k,
        )
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_idx = np.lexsort([candidate_ids[active_idx], ~scores])[:k]
        hits += [
            (*query_key, vec_id, score)
            for vec_id, score in zip(
                candidate_ids[active_idx[top_idx]], scores[top_idx]
            )
        ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, len(_HIT_COLUMNS)).T), _HIT_COLUMNS
    )


def _to_vertical_layout(vectors: pa.ChunkedArray, n_chunks: int) -> np.ndarray:
    """Return the zero-padded components indexed by chunk, dimension within the chunk, and vector."""
    vector_idx, dim_idx = expand_counts(pc.list_value_length(vectors).to_numpy())
    components = np.zeros((n_chunks * _DIMS_PER_CHUNK, len(vectors)), np.int64)
    components[dim_idx, vector_idx] = pc.list_flatten(vectors).to_numpy()
    return components.reshape(n_chunks, _DIMS_PER_CHUNK, len(vectors))


def _remaining_norms(chunks: np.ndarray) -> np.ndarray:
    """Return each vector's norm from each chunk onward, inflated to cover rounding error, plus a final row of zeros."""
    squared_norms = np.square(chunks, dtype=np.float64).sum(axis=1)
    suffix_sums = np.cumsum(squared_norms[::-1], axis=0)[::-1]
    return np.sqrt(np.vstack([suffix_sums, np.zeros(chunks.shape[2])])) * (1 + 1e-9)


def branch_and_bound(
    query: np.ndarray,
    query_norms: np.ndarray,
    candidate_chunks: np.ndarray,
    candidate_norms: np.ndarray,
    active_idx: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune the candidates in ``active_idx`` to the top ``k``, including ties, and return their indices and scores.

    The pruning threshold is the lowest full score among the current top ``k``. By the Cauchy-Schwarz inequality, a
    partial score can increase by at most the product of the remaining norms (``query_norms`` and ``candidate_norms``).
    """
    scores = np.zeros(len(active_idx), candidate_chunks.dtype)
    threshold = -math.inf
    for chunk_idx in range(len(candidate_chunks)):
        scores += query[chunk_idx] @ candidate_chunks[chunk_idx].take(
            active_idx, axis=1
        )
        if len(active_idx) > k:
            top_idx = active_idx[np.argpartition(scores, -k)[-k:]]
            threshold = max(
                threshold,
                (query.ravel() @ candidate_chunks[..., top_idx].reshape(-1, k)).min(),
            )
            can_reach_threshold = (
                threshold - scores
                <= query_norms[chunk_idx + 1]
                * candidate_norms[chunk_idx + 1, active_idx]
            )
            active_idx = active_idx[can_reach_threshold]
            scores = scores[can_reach_threshold]
    return active_idx, scores
