"""Test graph operators against a breadth-first search reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from lotmend.operators import graph
from lotmend.plans import rules
from tests.support import collect_multiset, table


def chain(nodes):
    return list(zip(nodes, nodes[1:]))


def scattered(count, seed):
    rng = random.Random(seed)
    return [(rng.randrange(count), rng.randrange(count)) for _ in range(count)]


GRAPHS = {
    "self link": [(1, 1)],
    "tail into cycle": chain([1, 2, 3, 4, 2]),
    "long chain": chain(random.Random(0).sample(range(300), 300)),
    "chain of a power of two": chain(list(range(17))) + chain([20, 21, 22, 20]),
    "ladder beside a cycle": [(i, i + step) for i in range(9) for step in (1, 2)]
    + chain([50, 51, 52, 50, 53]),
    "hub": [(i, 0) for i in range(1, 40)] + [(0, i) for i in range(40, 80)] + [(0, 40)],
    "twins on a cycle": [
        (0, 1),
        (0, 2),
        (1, 3),
        (2, 3),
        (3, 0),
        (2, 2),
        (4, 4),
        (5, 5),
    ],
    "wide layers": [
        (i, j) for i in range(36) for j in range(48) if j // 12 == i // 12 + 1
    ],
    "scattered": scattered(150, 1),
    "bushy": [(i, (i * 5 + j) % 200) for i in range(200) for j in range(5)],
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source long, target long")


def shortest_path_lengths(edges):
    """Return the minimum hop count from each node to every node reachable from it.

    A node is reachable from itself only if it lies on a cycle.
    """
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    path_lengths = {}
    for start in {node for edge in edges for node in edge}:
        visited, frontier, hops = {}, successors[start], 1
        while frontier:
            visited |= dict.fromkeys(frontier, hops)
            frontier = {
                successor for node in frontier for successor in successors[node]
            } - set(visited)
            hops += 1
        path_lengths[start] = visited
    return path_lengths


def test_resolve_chains(spark, edges):
    links = dict(edges)
    expected = Counter()
    for node, distances in shortest_path_lengths(links.items()).items():
        last_node = max(distances, key=distances.get, default=node)
        resolution = (
            (True, None, None)
            if last_node in links
            else (False, last_node, len(distances))
        )
        expected[(node, links.get(node), *resolution)] = 1
    df = spark.createDataFrame(links.items(), "node long, next_node long")
    assert collect_multiset(graph.resolve_chains(df)) == expected


def test_compute_dependency_impact(spark, edges):
    expected = Counter()
    for node, distances in shortest_path_lengths(edges).items():
        hop_counts = [hops for target, hops in distances.items() if target != node]
        if distances:
            max_hops = max(hop_counts, default=0)
            expected[
                node, hop_counts.count(1), len(hop_counts), max_hops, node in distances
            ] = 1
    rule_rows = (
        {"source_feature_id": a + 1, "target_feature_id": b + 1} for a, b in edges
    )
    actual = rules.compute_dependency_impact(
        table(spark, "feature_rules", *rule_rows)
    ).collect()
    assert Counter((row[0] - 1, *row[1:]) for row in actual) == expected


def test_longest_path_depths(spark, edges):
    reachable = shortest_path_lengths(edges)
    reachable_from_cycle = {
        target
        for node, distances in reachable.items()
        if node in distances
        for target in distances
    }

    @cache
    def depth(node):
        return max(
            [depth(source) + 1 for source, target in edges if target == node], default=0
        )

    expected = Counter(
        (node, None if node in reachable_from_cycle else depth(node))
        for node in reachable
    )
    assert (
        collect_multiset(graph.longest_path_depths(make_edges_df(spark, edges)))
        == expected
    )


def test_connected_components(spark, edges):
    reachable = shortest_path_lengths(
        edges + [(target, source) for source, target in edges]
    )
    expected = Counter(
        (node, min(reachable[node]))
        for node in reachable
        if min(reachable[node]) < node
    )
    assert (
        collect_multiset(graph.connected_components(make_edges_df(spark, edges)))
        == expected
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture the work tables that the graph operators materialize."""
    tables, original_work_table = [], graph.work_table

    def work_table_spy(df, name):
        tables.append(original_work_table(df, name))
        return tables[-1]

    monkeypatch.setattr(graph, "work_table", work_table_spy)
    return tables


def test_hub_graph_storage_is_linear_in_edge_count(spark, stored):
    hub_edges = [(i, 0) for i in range(1, 1001)] + [(0, -i) for i in range(1, 1001)]
    actual_df = graph.summarize_reachability(make_edges_df(spark, hub_edges))
    assert collect_multiset(actual_df.drop("node")) == {
        (1, 1001, 2, False): 1000,
        (1000, 1000, 1, False): 1,
    }
    assert sum(df.count() for df in stored) < 4 * len(hub_edges)


def test_ladder_graph_converges_quickly_and_materializes_resolved_nodes_once(
    spark, stored
):
    ladder_edges = [(i, i + step) for i in range(40) for step in (1, 2)]
    depths_df = graph.longest_path_depths(make_edges_df(spark, ladder_edges))
    assert collect_multiset(depths_df) == Counter((i, min(i, 40)) for i in range(42))
    assert len(stored) <= 10
    assert sum(df.filter("parents = 0").count() for df in stored) == 42
