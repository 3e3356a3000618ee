"""Graph algorithms against brute force: union-find components and a dense PageRank."""

from __future__ import annotations

import numpy as np
import pytest

from tourlake.operators import graph as G
from tourlake.plans import graph
from tourlake.sources.tables import read_table


def _union_find(vertices, links):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def sf(request, data_dir):
    return f"{data_dir}/{request.param}"


def _graph_lists(spark, sf):
    nodes = read_table(spark, sf, "graph_nodes")
    edges = G.matched_edges(nodes, read_table(spark, sf, "bought_edges")).collect()
    vertices = [(r.node_label, r.node_id) for r in nodes.collect()]
    links = [(("Tourist", e.src_id), ("Tour", e.dst_id)) for e in edges]
    return vertices, links


def test_components_match_union_find(spark, sf):
    vertices, links = _graph_lists(spark, sf)
    expected = _union_find(vertices, links)
    got = graph.graph_connected_components(spark, sf).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.component_label, r.component_id) == expected[(r.node_label, r.node_id)]


def test_components_of_random_graphs_match_union_find(spark):
    import random

    rng = random.Random(9)
    names = [f"v{i:03d}" for i in range(300)]
    # A long shuffled chain, a few random edges, and untouched vertices.
    chain = names[:120]
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(rng.choice(names[120:200]), rng.choice(names[120:200])) for _ in range(60)]
    expected = _union_find(names, links)
    vertices = spark.createDataFrame([(v,) for v in names], "v string")
    got = dict(
        (r.v, r.component)
        for r in G.undirected_components(vertices, spark.createDataFrame(links, "a string, b string")).collect()
    )
    assert got == expected


def test_components_of_a_chain_and_isolated_vertex(spark):
    vertices = spark.createDataFrame([(v,) for v in "abcdez"], "v string")
    links = spark.createDataFrame([("e", "d"), ("d", "c"), ("c", "b"), ("b", "a")], "a string, b string")
    got = dict((r.v, r.component) for r in G.undirected_components(vertices, links).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "z": "z"}


def test_pagerank_matches_dense_solution(spark, sf):
    vertices, links = _graph_lists(spark, sf)
    index = {v: i for i, v in enumerate(sorted(set(vertices)))}
    n = len(index)
    out = np.zeros(n)
    for a, _ in links:
        out[index[a]] += 1
    m = np.zeros((n, n))
    for a, b in links:
        m[index[b], index[a]] += 1.0 / out[index[a]]
    dangling = out == 0
    # Solve PR = 0.15/N + 0.85 (M PR + sum(PR[dangling]) / N) exactly.
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {(r.node_label, r.node_id): r.rank_value for r in graph.tour_pagerank(spark, sf).collect()}
    assert len(got) == n
    for v, i in index.items():
        assert abs(got[v] - exact[i]) <= 1e-4 * exact[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_merge_nodes_twice_changes_nothing(spark):
    old = spark.createDataFrame([("1", "a", 1.0), ("2", "b", None)], "node_id string, name string, rating double")
    new = spark.createDataFrame([("1", None), ("3", "c")], "node_id string, name string")
    once = G.merge_nodes(old, new, "node_id", ["name"])
    twice = G.merge_nodes(once, new, "node_id", ["name"])
    expected = {("1", None, 1.0), ("2", "b", None), ("3", "c", None)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


@pytest.mark.parametrize("max_partners", [1000, 3, 1])
def test_co_purchase_top_matches_brute_force(spark, max_partners):
    import random
    from collections import defaultdict

    rng = random.Random(3)
    rows = []
    for t in range(40):
        n = 30 if t == 0 else (10 if t < 3 else rng.randint(1, 4))
        rows += [(f"t{t}", f"r{rng.randint(0, 30):02d}") for _ in range(n)]
    sets = defaultdict(set)
    for t, r in rows:
        sets[t].add(r)
    counts = defaultdict(int)
    for tours in sets.values():
        for a in tours:
            for b in tours - {a}:
                counts[(a, b)] += 1
    per_tour = defaultdict(list)
    for (a, b), c in counts.items():
        per_tour[a].append((-c, b))
    expected = {(a, b, -c, i + 1) for a, cands in per_tour.items() for i, (c, b) in enumerate(sorted(cands)[:5])}
    df = spark.createDataFrame(rows, "tourist string, tour string")
    assert {tuple(r) for r in G.co_purchase_top(df, 5, max_partners).collect()} == expected
