"""Tests for SimHash fingerprints and multi-index hashing against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from linkloom.llm.rows import WORD
from linkloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose


def signed(value):
    return value - 2**64 * (value >> 63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_duplicate_groups(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


@pytest.mark.parametrize(
    "limit, segments, block_size",
    [(4, None, 512), (4, 2, 3), (4, 5, 2), (0, None, 4), (7, 3, 4)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, limit, segments, block_size
):
    rng = random.Random(limit)
    fingerprints = [0, 2**63, 2**63 - 1, 2**64 - 1]
    for _ in range(900):
        base_fingerprint = (
            rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        )
        flipped_bits = rng.sample(range(64), rng.choice([1, limit, limit, limit + 1]))
        fingerprints.append(base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = list(map(signed, fingerprints))
    edges = find_hamming_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)),
        limit,
        segments,
        block_size,
    ).collect()
    assert reference_components(fingerprints, edges) == reference_duplicate_groups(
        fingerprints, limit
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = [
        1 << low_bit | 1 << high_bit for low_bit, high_bit in combinations(range(63), 2)
    ]
    edges = find_hamming_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), 4
    ).collect()
    assert len(reference_components(fingerprints, edges)[3]) == len(fingerprints)
    assert len(edges) < len(fingerprints) ** 2 / 50


def test_duplicate_groups_and_deduplicated_rows_match_brute_force(spark):
    rows = [
        (100 - n, f"{make_prose(n % 6, 500)} {make_prose(n, n // 6)}", "web")
        for n in range(60)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1, make_prose(0, 500).replace("b", "B").replace(" ", "\n"), "web"),
        (2, make_prose(9, 70_000), "web"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text, _ in rows]
    group_by_fingerprint = reference_duplicate_groups(fingerprints, 4)
    min_id_by_group = {
        group: min(
            (
                row[0]
                for row, value in zip(rows, fingerprints)
                if value in group and row[0] is not None
            ),
            default=None,
        )
        for group in group_by_fingerprint.values()
    }
    assert any(len(group) > 1 for group in min_id_by_group)
    expected = [
        (row[0], value, min_id_by_group[group_by_fingerprint[value]])
        for row, value in zip(rows, fingerprints)
    ]
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(expected)
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(row[:1] for row in deduplicated_rows) == to_multiset(
        zip(min_id_by_group.values())
    ) and set(map(tuple, deduplicated_rows)) <= set(rows)
