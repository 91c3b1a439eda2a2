"""Tests that compare graph operators with brute-force results on graphs with hubs, long chains and cycles."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from linkloom.operators.components import connected_components
from linkloom.operators.cooccurrence import find_cooccurring_pairs
from linkloom.operators.pagerank import pagerank
from linkloom.operators.redirects import resolve_redirect_chains
from tests.helpers import to_multiset, make_df

EDGE_SCHEMA = "source string, target string"


@pytest.fixture
def links():
    """Return random links with duplicates, self-loops, dangling nodes, three hub pages and one hot target."""
    rng = random.Random(3)
    pairs = [(rng.randrange(40), rng.randrange(60)) for _ in range(150)]
    pairs += [(hub, target) for hub in range(3) for target in rng.sample(range(60), 35)]
    pairs += [(source, 7) for source in range(40)] * 2
    return [(f"n{source}", f"n{target}") for source, target in pairs]


def test_pagerank_matches_reference_implementation(spark, links):
    edges = {(source, target) for source, target in links if source != target}
    out_degrees = Counter(source for source, _ in edges)
    scores = {node: 1.0 for edge in edges for node in edge}
    for _ in range(6):
        contributions = dict.fromkeys(
            scores,
            sum(scores[node] for node in scores if node not in out_degrees)
            / len(scores),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    assert dict(
        pagerank(
            make_df(spark, EDGE_SCHEMA, links), iterations=6, chunk_size=4
        ).collect()
    ) == pytest.approx(scores)


def test_cooccurrence_matches_brute_force(spark, links):
    pages_by_target = defaultdict(set)
    for source, target in links:
        pages_by_target[target].add(source)
    pair_counts = (
        (a, b, len(pages_by_target[a] & pages_by_target[b]))
        for a, b in combinations(sorted(pages_by_target), 2)
    )
    expected = [
        (a, b, count, count / len(pages_by_target[a] | pages_by_target[b]))
        for a, b, count in pair_counts
        if count > 1
    ]
    assert to_multiset(
        find_cooccurring_pairs(make_df(spark, EDGE_SCHEMA, links), block_size=4)
    ) == to_multiset(expected)


def test_cooccurrence_avoids_pair_explosion_on_hub_page(spark):
    """Enumerating every pair of the hub's targets would produce five billion rows."""
    entities_df = spark.range(100_000)
    links_df = entities_df.selectExpr("'hub' AS source", "string(id) AS target").union(
        entities_df.selectExpr("string(id DIV 2)", "string(id)")
    )
    assert to_multiset(
        find_cooccurring_pairs(links_df).groupBy("n_pages", "overlap").count()
    ) == to_multiset([(2, 1.0, 50_000)])


def test_connected_components(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(60)]
    star = [(f"s{i}", "s") for i in range(40)]
    edges_df = make_df(
        spark, EDGE_SCHEMA, [*chain, *star, ("a", "b"), ("b", "a"), ("alone", "alone")]
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        nodes_by_component[component].append(node)
    expected = [
        ["a", "b"],
        *(
            sorted({node for edge in subgraph for node in edge})
            for subgraph in (chain, star)
        ),
    ]
    assert sorted(nodes_by_component.values()) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_resolves_long_redirect_chains_and_returns_null_for_cycles(spark):
    chain = [(str(i), str(i + 1)) for i in range(300)]
    cycles = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("into", "a")]
    expected = [(source, "300", 300 - int(source)) for source, _ in chain]
    expected += [(source, None, None) for source, _ in cycles]
    assert to_multiset(
        resolve_redirect_chains(make_df(spark, EDGE_SCHEMA, chain + cycles))
    ) == to_multiset(expected)
