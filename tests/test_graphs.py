"""Test graph operators against pure-Python graph traversals."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.graph.communities import communities
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.graph.forests import find_forest_roots
from tallyhouse.operators.graph.reachability import reachable
from tallyhouse.operators.graph.strong_components import strong_components
from tallyhouse.operators.graph.temporal import find_earliest_arrivals
from tallyhouse.plans.network.transfers import transfer_communities
from tallyhouse.workspace import ScratchSpace
from tests.support import assert_same_rows, fetch_sql_rows, collect_tuples

EDGE_SCHEMA = "src long, dst long"


def search(edges, start):
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(successors[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def both_ways(edges):
    return [*edges, *((dst, src) for src, dst in edges)]


def random_edges(seed, node_id_limit, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(-3, node_id_limit), rng.randrange(-3, node_id_limit))
        for _ in range(num_edges)
    ]


@pytest.fixture
def passes(monkeypatch):
    """Spy on ScratchSpace.store, returning a list with one entry per materialized table."""
    calls, original_store = [], ScratchSpace.store
    monkeypatch.setattr(
        ScratchSpace,
        "store",
        lambda self, df: calls.append(1) or original_store(self, df),
    )
    return calls


def test_connected_components_on_chain_star_and_random_edges(spark, passes):
    chain = [(node, node + 1) for node in range(1000, 3000)]
    star = [(5000, leaf) for leaf in range(4000, 4300)]
    sparse_edges = random_edges(1, 200, 150)
    connected_nodes = {
        node for edge in sparse_edges if edge[0] != edge[1] for node in edge
    }
    expected = [
        *(
            (node, min(search(both_ways(sparse_edges), node)))
            for node in connected_nodes
        ),
        *((node, 1000) for node in range(1000, 3001)),
        *((node, 4000) for node in [*range(4000, 4300), 5000]),
    ]
    edges_df = spark.createDataFrame(
        [*chain, *star, *sparse_edges, (None, 1), (9000, 9000)], EDGE_SCHEMA
    )
    assert_same_rows(connected_components(edges_df), expected)
    assert len(passes) < 20


@pytest.mark.parametrize(
    "max_bypass", [0, 2, 64], ids=["core only", "mixed", "reduction only"]
)
def test_strong_components_match_reference_for_each_strategy(spark, max_bypass):
    cliques = [range(start, start + 4) for start in (100, 120, 110)]
    edges = random_edges(2, 25, 40) + [(101, 121), (122, 111), (0, 100)]
    edges += [pair for clique in cliques for pair in itertools.permutations(clique, 2)]
    reachable_from = {node: search(edges, node) for edge in edges for node in edge}
    scc_by_node = {
        node: [other for other in reachable_from[node] if node in reachable_from[other]]
        for node in reachable_from
    }
    expected = [
        (node, min(scc), len(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    ]
    assert_same_rows(
        strong_components(spark.createDataFrame(edges, EDGE_SCHEMA), max_bypass),
        expected,
    )


def test_strong_components_converge_quickly_on_long_cycle(spark, passes):
    cycle = [(node, (node + 1) % 300) for node in range(300)]
    tail = [(node, node + 1) for node in range(299, 600)]
    result_df = strong_components(spark.createDataFrame(cycle + tail, EDGE_SCHEMA))
    assert_same_rows(result_df, [(node, 0, 300) for node in range(300)])
    assert len(passes) < 60


def test_strong_components_converge_quickly_on_chain_of_dense_components(spark, passes):
    # Each node has edges to the next 9 in its 19-node component, so none can be bypassed and no
    # edge is reciprocal.
    component_starts, size = range(0, 12_800, 100), 19
    edges = [(start + 5, start + 107) for start in component_starts[:-1]]
    for start, offset, step in itertools.product(
        component_starts, range(size), range(1, 10)
    ):
        edges.append((start + offset, start + (offset + step) % size))
    result_df = strong_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert_same_rows(
        result_df,
        [(start + n, start, size) for start in component_starts for n in range(size)],
    )
    assert len(passes) < 45


@pytest.mark.parametrize("max_bypass", [0, 64], ids=["core only", "reduction only"])
def test_reachable_nodes_match_reference_for_each_strategy(spark, max_bypass):
    edges = [*random_edges(3, 40, 65), (-9, 0), (-9, 1)]
    result_df = reachable(
        spark.createDataFrame(edges, EDGE_SCHEMA), F.lit(-9).cast("long"), max_bypass
    )
    assert_same_rows(result_df, [(node,) for node in search(edges, -9) - {-9}])


def test_earliest_arrivals_converge_quickly_on_long_same_day_chain(spark, passes):
    rng = random.Random(5)
    days = [date(2023, 1, 1) + timedelta(days=n) for n in range(8)]
    edges = [(*edge, rng.choice(days)) for edge in random_edges(5, 40, 110)]
    edges += [(node, node + 1, days[3]) for node in range(100, 300)] + [
        (300, 301, days[2])
    ]
    sources = {0: days[2], 1: days[6], 100: days[3], 299: days[7], 999: days[0]}
    expected = dict(sources)
    for src, dst, day in edges * 40:
        if expected.get(src, date.max) <= day < expected.get(dst, date.max):
            expected[dst] = day

    result_df = find_earliest_arrivals(
        spark.createDataFrame(edges, f"{EDGE_SCHEMA}, day date"),
        spark.createDataFrame(list(sources.items()), "node long, day date"),
        direct_hops=1,
    )
    assert_same_rows(result_df, expected.items())
    assert len(passes) < 50


def test_find_forest_roots_handles_deep_trees(spark):
    parents = [(node, node + 1) for node in range(200)] + [
        (200, 199),
        (301, 300),
        (300, 301),
    ]
    with ScratchSpace(spark, "forest") as scratch:
        roots_df = find_forest_roots(
            spark.createDataFrame(parents, "node long, parent long"), scratch
        )
        assert_same_rows(
            roots_df, [(node, 199 if node < 300 else 300) for node, _ in parents]
        )


def test_communities_recover_loosely_linked_cliques_in_any_row_order(spark):
    cliques = [range(start, start + 6) for start in range(0, 50, 10)]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [(start + 1, start + 12) for start in range(0, 40, 10)]
    expected = [(node, clique[0]) for clique in cliques for node in clique]
    for rows in (edges, [(7, 7), *both_ways(edges)[::-1]]):
        assert_same_rows(
            communities(spark.createDataFrame(rows, EDGE_SCHEMA)), expected
        )


@pytest.mark.parametrize(
    ("book", "least_modularity"), [("sample_book", 0.35), ("messy_book", 0)]
)
def test_transfer_communities_are_connected_and_meet_min_modularity(
    spark, request, book, least_modularity
):
    book = request.getfixturevalue(book)
    edges = fetch_sql_rows(
        book,
        "SELECT DISTINCT least(payer, payee), greatest(payer, payee) FROM transfers",
    )
    actual = collect_tuples(transfer_communities(spark, book))
    community_by_account = {account: community for account, community, _ in actual}
    assert sorted(account for account, *_ in actual) == sorted(
        {node for edge in edges for node in edge}
    )

    internal_edges = both_ways(
        [(a, b) for a, b in edges if community_by_account[a] == community_by_account[b]]
    )
    members = {
        community: search(internal_edges, community)
        for community in set(community_by_account.values())
    }
    for account, community, size in actual:
        assert account in members[community]
        assert (community, size) == (min(members[community]), len(members[community]))

    degree_sums = Counter(community_by_account[node] for edge in edges for node in edge)
    expected_fraction = sum(
        (degree / degree_sums.total()) ** 2 for degree in degree_sums.values()
    )
    assert (
        len(internal_edges) / degree_sums.total() - expected_fraction
        >= least_modularity
    )
