from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from landfall.llm import queries
from landfall.llm.components import connected_components
from landfall.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from landfall.session import create_config_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        "Two Words",
        "a b c d",
        "a b a b a b c",
        generate_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(2, 128), (2, 6), (3, 60), (0, 128)]
)
def test_near_duplicate_pairs_match_brute_force_regardless_of_bucket_size(
    spark, max_distance, max_bucket
):
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(2)]
    noise_bits = [0, 63, *rng.sample(range(64), 14)]
    noisy_hashes = [
        rng.choice(centers) ^ sum({1 << bit for bit in rng.choices(noise_bits, k=3)})
        for _ in range(300)
    ]
    fingerprints = [value - 2**63 for value in noisy_hashes]
    fingerprints_df = create_config_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = {
        (b, a)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(a, b) <= max_distance
    }
    assert (
        set(
            map(
                tuple,
                find_near_duplicate_pairs(
                    fingerprints_df, max_distance, max_bucket
                ).collect(),
            )
        )
        == expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 480)),
        (900, 901),
        (901, 902),
        (902, 900),
    ]
    edges_df = create_config_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high long, low long"
    )
    roots = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(connected_components(edges_df).collect()) == expected


@pytest.fixture
def odd_rows() -> list[tuple]:
    long_text = generate_text(1, 20_000)
    duplicate_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (12, long_text),
        (11, long_text.upper().replace("Ä", "ä").replace("Ö", "ö") + " end"),
        (None, long_text),
        (20, duplicate_text),
        (20, duplicate_text),
        (20, generate_text(4, 50)),
        (None, unique_text),
    ]


def test_near_duplicate_groups_handles_edge_cases(spark, odd_rows):
    docs_df = with_conflicting_columns(
        documents(spark, odd_rows), ["fingerprint", "document", "root"]
    )
    actual = Counter(
        (row["doc_id"], row["component_id"])
        for row in collect_dicts(near_duplicate_groups(docs_df))
    )
    self_assignments = [
        (3, 3),
        (4, 4),
        (5, 5),
        (20, 20),
        (20, 20),
        (20, 20),
        (None, None),
    ]
    assert actual == Counter(
        [(0, 0), (1, 0), (2, 0), (12, 11), (11, 11), (None, 11), *self_assignments]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, odd_rows):
    docs_df = with_conflicting_columns(
        documents(spark, odd_rows), ["document", "row", "count", "leads"]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [odd_rows[index] for index in (0, 3, 4, 5, 7, 9, 11, 12)]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_dicts(deduplicated_df)
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        near_duplicate_groups(empty_df).isEmpty()
        and drop_near_duplicates(empty_df).isEmpty()
    )


def test_simhash_groups_query_matches_brute_force(spark, sample_folder):
    texts = dict(
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in texts
    )
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_folder).collect()))
        == expected
    )
