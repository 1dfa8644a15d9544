"""Test SimHash, pivot search and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from offblock.llm.dedup.components import connected_components
from offblock.llm.dedup.pivots import (
    find_near_duplicate_edges,
    covering_masks,
    compute_pivot_distances,
)
from offblock.llm.dedup.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    count_by_columns,
    documents,
    null_last,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, f"{generate_text(1, 900)} {generate_text(n, n % 7)}")
        for n in range(40)
    ),
    *((200 + n, generate_text(n, 60)) for n in range(40)),
    *((300 + n, generate_text(2, 80).upper()) for n in range(60)),
]


def reference_simhash(text):
    words = split_ascii_words(text)
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_components(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return reference_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def expected():
    """Return each row's ID and fingerprint with its group's min ID, size and min fingerprint."""
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    components = find_near_duplicate_components(fingerprints, 4)
    assert max(map(len, components.values())) > 5
    rows = []
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        group = [
            row[0]
            for row, other in zip(ROWS, fingerprints)
            if other in components[fingerprint]
        ]
        rows.append(
            (
                doc_id,
                fingerprint,
                min(group, key=null_last),
                len(group),
                min(components[fingerprint]),
            )
        )
    return rows


def test_near_duplicate_groups_match_reference_components(spark, expected):
    rows = near_duplicate_groups(documents(spark, ROWS)).collect()
    actual = Counter(
        (doc_id, signed_fingerprint % 2**64, *rest)
        for doc_id, signed_fingerprint, *rest in rows
    )
    assert actual == Counter(row[:4] for row in expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, expected):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(input_df)
    min_id_by_group = {group: min_id for _, _, min_id, _, group in expected}
    assert deduplicated_df.dtypes == input_df.dtypes
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(
        (min_id,) for min_id in min_id_by_group.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "cell_limit"), [(0, 2048), (4, 2048), (7, 2048), (3, 40)]
)
def test_pivot_search_preserves_connectivity_with_skewed_cells(
    spark, distance, cell_limit
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {centres[0] ^ rng.getrandbits(24) << 40 for _ in range(500)}
    for centre in centres * 4:
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"value": signed})), distance, cell_limit
    )
    actual = reference_connected_components(signed.tolist(), edges_df.collect())
    assert actual == find_near_duplicate_components(signed.tolist(), distance)


@pytest.mark.parametrize("population", [0, 10**6, 10**9, 10**11])
def test_any_four_flipped_bits_are_excluded_by_at_least_one_mask(population):
    masks = covering_masks(4, population)
    rng = random.Random(0)
    assert population / 2 ** min(mask.bit_count() for mask in masks) <= 256
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_pivots_bound_hamming_distance_and_prune_most_random_pairs():
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, 10_000), dtype=np.uint64
    )
    lower_bound = np.abs(
        compute_pivot_distances(left) - compute_pivot_distances(right)
    ).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all()
    assert (lower_bound > 4).mean() > 0.999


def test_connected_components_resolves_chain_and_star_across_partitions(spark):
    chain = random.Random(0).sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((1000, 1001 + n) for n in range(2000))]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = pa.table({"node": list(map(max, edges)), "parent": list(map(min, edges))})
    roots = dict(connected_components(session.createDataFrame(table)).collect())
    assert roots == dict.fromkeys(range(-299, 300), -300) | dict.fromkeys(
        range(1001, 3001), 1000
    )
