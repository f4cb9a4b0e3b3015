"""Graph jobs against brute force on small built graphs."""

import numpy as np
from pyspark.sql import functions as F

from gatherscope.operators import graph

EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("x", "y"), ("a", "d"), ("b", "d")]
NODES = ["a", "b", "c", "d", "e", "x", "y", "z"]


def _frames(spark, weighted=False):
    nodes = spark.createDataFrame([(n,) for n in NODES], "id string")
    edges = spark.createDataFrame([(s, d, float(i + 1)) for i, (s, d) in enumerate(EDGES)], "src string, dst string, weight double")
    return nodes, edges if weighted else edges.select("src", "dst")


def _adjacency():
    adj = {n: set() for n in NODES}
    for s, d in EDGES:
        adj[s].add(d)
        adj[d].add(s)
    return adj


def test_components(spark):
    nodes, edges = _frames(spark)
    got = {r.id: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_core_numbers_match_peeling(spark):
    nodes, edges = _frames(spark)
    got = {r.id: (r.degree, r.core_number) for r in graph.core_numbers(nodes, edges).collect()}
    adj = _adjacency()
    left = {n: len(v) for n, v in adj.items()}
    alive, core, k = set(NODES), {}, 0
    while alive:
        v = min(alive, key=lambda x: (left[x], x))
        k = max(k, left[v])
        core[v] = k
        alive.remove(v)
        for u in adj[v]:
            if u in alive:
                left[u] -= 1
    assert got == {n: (len(adj[n]), core[n]) for n in NODES}


def test_two_hop(spark):
    nodes, edges = _frames(spark)
    got = {r.id: (r.one_hop, r.two_hop) for r in graph.two_hop_counts(nodes, edges).collect()}
    adj = _adjacency()
    want = {}
    for n in NODES:
        reach = set(adj[n])
        for u in adj[n]:
            reach |= adj[u]
        reach.discard(n)
        want[n] = (len(adj[n]), len(reach))
    assert got == want


def test_two_hop_with_and_without_a_common_hub(spark, monkeypatch):
    """Two parts, each with hubs that many but not all nodes are next to, and chains that lead away from them."""
    monkeypatch.setattr(graph, "HUBS", 2)
    links = [(0, i) for i in range(1, 12)] + [(1, i) for i in range(8, 18)] + [(i, i + 1) for i in range(17, 24)] + [(3, 20), (20, 3)]
    links += [(a + 100, b + 100) for a, b in links]
    adj = {n: set() for n in [*range(25), *range(100, 125), 200]}
    for a, b in links:
        adj[a].add(b)
        adj[b].add(a)
    nodes, edges = spark.createDataFrame([(n,) for n in adj], "id int"), spark.createDataFrame(links, "src int, dst int")
    got = {r.id: (r.one_hop, r.two_hop) for r in graph.two_hop_counts(nodes, edges).collect()}
    assert got == {n: (len(near), len(near.union(*(adj[m] for m in near)) - {n})) for n, near in adj.items()}


def test_two_hop_looks_only_for_pairs_without_a_common_hub(spark):
    """A hub of 300 nodes has 45,000 pairs around it, none of which has to be made."""
    both = graph.symmetric(spark.range(1, 301).selectExpr("0L as src", "id as dst"))
    sets = graph._hub_sets(both, spark.range(301).selectExpr("id", "0L as component"))
    assert graph._reached_without_hubs(both, sets).isEmpty()


def test_pagerank_matches_power_iteration(spark):
    nodes, edges = _frames(spark, weighted=True)
    directed = edges.unionByName(edges.selectExpr("dst as src", "src as dst", "weight"))
    got = {r.id: r.score for r in graph.pagerank(nodes, directed).collect()}
    idx = {n: i for i, n in enumerate(NODES)}
    w = np.zeros((len(NODES), len(NODES)))
    for i, (s, d) in enumerate(EDGES):
        w[idx[s], idx[d]] = w[idx[d], idx[s]] = i + 1
    out = w.sum(1)
    x = np.full(len(NODES), 1 / len(NODES))
    for _ in range(3000):
        flow = (x[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        x = 0.15 / len(NODES) + 0.85 * (flow + x[out == 0].sum() / len(NODES))
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[n] - x[idx[n]]) for n in NODES) < 1e-8


def test_label_propagation_keeps_separate_parts_apart(spark):
    edges = spark.createDataFrame(
        [("u1", "g1"), ("u2", "g1"), ("u3", "g1"), ("u1", "g2"), ("u4", "g3"), ("u5", "g3")], "left string, right string"
    )
    got = {(r.side, r.id): r.label for r in graph.bipartite_label_propagation(edges).collect()}
    assert got[("left", "u4")] == got[("left", "u5")] == got[("right", "g3")]
    assert got[("left", "u1")] == got[("right", "g1")] != got[("right", "g3")]


def test_core_numbers_of_a_long_chain(spark):
    nodes = spark.range(40).toDF("id")
    chain = spark.range(39).selectExpr("id as src", "id + 1 as dst")
    assert {r.core_number for r in graph.core_numbers(nodes, chain).collect()} == {1}


def test_pagerank_by_members_equals_that_over_links(spark):
    groups = {1: "ab", 2: "abc", 3: "bcd", 4: "e", 5: "cd", 6: "fg", 7: "ad"}
    memberships = spark.createDataFrame([(m, g) for m, ids in groups.items() for g in ids], "member long, id string")
    nodes = spark.createDataFrame([(g,) for g in "abcdefgh"], "id string")
    other = memberships.withColumnRenamed("id", "dst")
    links = memberships.withColumnRenamed("id", "src").join(other, "member").where("src != dst").groupBy("src", "dst").agg(F.count("*").alias("weight"))
    got = {r.id: r.score for r in graph.shared_member_pagerank(nodes, memberships).collect()}
    want = {r.id: r.score for r in graph.pagerank(nodes, links).collect()}
    assert got.keys() == want.keys() and max(abs(got[n] - want[n]) for n in want) < 1e-8
