"""Vectorized suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from landfall.llm.batches import sliding_uint64


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each suffix of the byte array ``data``, in lexicographic order."""
    return _sort_suffixes(data.astype(np.int32) + 1, 257)


def _sort_suffixes(symbols: np.ndarray, base: int) -> np.ndarray:
    """Sort suffixes recursively. ``symbols`` must be between 1 and ``base - 1``, as 0 is reserved for end padding."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int32)])

    # The sample's first half must end in a padded triple so that comparisons never cross into the second half.
    padding = int(n % 3 == 1)
    mod1_starts = np.arange(1, n + padding, 3)
    mod2_starts = np.arange(2, n, 3)
    sample = np.concatenate([mod1_starts, mod2_starts])
    order, ranks = _dense_rank(
        _encode_triples(text[sample], text[sample + 1], base, text[sample + 2], base)
    )
    n_distinct = int(ranks[order[-1]])
    if n_distinct < len(sample):
        order = _sort_suffixes(ranks, n_distinct + 1)
    order = order[padding:]
    return _merge_suffixes(text, base, sample[order], order < len(mod1_starts))


def _merge_suffixes(
    text: np.ndarray, base: int, sample: np.ndarray, is_mod1: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted ``sample``.

    Any such suffix and any sampled suffix both reach sampled positions after one or two symbols, so comparing them
    takes only those symbols and one rank.
    """
    n, n_ranks = len(text) - 3, len(sample) + 1
    rank = np.zeros(n + 3, np.int32)
    rank[sample] = np.arange(1, n_ranks, dtype=np.int32)

    def encode_symbol_and_rank(starts: np.ndarray) -> np.ndarray:
        return text[starts].astype(np.int64) * n_ranks + rank[starts + 1]

    order, keys = _sort_with_indices(encode_symbol_and_rank(np.arange(0, n, 3)))
    mod0_starts = 3 * order
    positions = np.arange(len(mod0_starts)) + np.searchsorted(
        encode_symbol_and_rank(sample[is_mod1]), keys
    )

    starts = np.concatenate([mod0_starts, sample[~is_mod1]])
    keys = _encode_triples(
        text[starts], text[starts + 1], base, rank[starts + 2], n_ranks
    )
    positions += np.searchsorted(keys[len(mod0_starts) :], keys[: len(mod0_starts)])

    merged = np.empty(n, np.int64)
    is_sampled = np.ones(n, bool)
    merged[positions], is_sampled[positions] = mod0_starts, False
    merged[is_sampled] = sample
    return merged


def _encode_triples(
    first: np.ndarray, second: np.ndarray, base: int, third: np.ndarray, third_base: int
) -> np.ndarray:
    """Encode each triple as a single order-preserving integer."""
    pairs = first.astype(np.int64) * base + second
    if base * base * third_base >= 2**63:
        pairs = _dense_rank(pairs)[1].astype(np.int64)
    return pairs * third_base + third


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. If key and index fit in one int64, a packed sort is faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices of ``keys`` and each key's 1-based dense rank."""
    order, sorted_keys = _sort_with_indices(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]), dtype=np.int32
    )
    return order, ranks


def shares_prefix(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Flag suffixes whose first ``length`` bytes match the previous suffix. All must be at least ``length`` bytes long."""
    words = sliding_uint64(data)
    matching_idx = np.arange(1, len(suffixes))
    for offset in range(0, length, 8):
        difference = (
            words[suffixes[matching_idx] + offset]
            ^ words[suffixes[matching_idx - 1] + offset]
        )
        matching_idx = matching_idx[
            difference << np.uint64(8 * max(0, offset + 8 - length)) == 0
        ]
    matches_previous = np.zeros(len(suffixes), bool)
    matches_previous[matching_idx] = True
    return matches_previous
