"""Paths, communities, sequences and misspelt terms against brute force on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.fixture_tables import SCHEMAS
from tourlake.operators import communities
from tourlake.operators.communities import find_communities
from tourlake.operators.sequences import typical_sequences
from tourlake.operators.spelling import similar_terms
from tourlake.plans import connections


def made_up_graph(spark, folder: str, edges: list[tuple]) -> str:
    """Tables of a graph in which tourists and tours share ids."""
    nodes = {("Tourist", s) for s, *_ in edges} | {("Tour", d) for _, d, *_ in edges} | {("Tourist", "alone")}
    rows = {"graph_nodes": [(*n, f"{n[0]} {n[1]}", f"land {int(n[1]) % 3}" if n[0] == "Tour" and n[1] != "0" else None, None, None) for n in sorted(nodes)], "bought_edges": edges}
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def shortest(edges: list[tuple], start: str, end: str) -> list[str]:
    """The first of the shortest paths, by widening all paths at once."""
    near = defaultdict(set)
    for s, d, *_ in edges:
        near["Tourist", s].add(("Tour", d))
        near["Tour", d].add(("Tourist", s))
    paths, seen = [[("Tourist", start)]], {("Tourist", start)}
    while paths:
        done = [p for p in paths if p[-1] == ("Tourist", end)]
        if done:
            return min([v for _, v in p] for p in done)
        paths = [[*p, n] for p in paths for n in near[p[-1]] if n not in seen]
        seen |= {p[-1] for p in paths}
    return []


def test_connections_are_the_first_shortest_paths(spark, tmp_path):
    pick = random.Random(5)
    edges = sorted({(str(a), str(max(0, a - pick.randrange(4))), "2021-01-01") for a in range(24) for _ in range(2)} | {("90", "91", "2021-01-01")})
    folder = made_up_graph(spark, str(tmp_path), edges)
    path = lambda *ends: [r.node_id for r in connections.tourist_connection(spark, folder, *ends).orderBy("step").collect()]
    buyers = sorted({s for s, *_ in edges})
    pairs = [(buyers[0], buyers[-1]), ("90", buyers[0]), *(tuple(pick.sample(buyers, 2)) for _ in range(6))]
    assert {a: path(*a) for a in pairs} == {a: shortest(edges, *a) for a in pairs}
    assert len({len(shortest(edges, *a)) for a in pairs}) > 2
    assert path() == shortest(edges, buyers[0], buyers[-1])
    assert (path("alone", "alone"), path("alone", buyers[0]), path("unknown", "unknown")) == (["alone"], [], [])


def test_planted_communities_are_found(spark):
    pick = random.Random(9)
    # Four groups of tours with a public of their own, and a few buyers who stray.
    bought = Counter((f"u{i}", f"t{(i % 4) * 10 + pick.randrange(10) if pick.random() < 0.93 else pick.randrange(40)}") for i in range(160) for _ in range(5))
    bought["apart", "elsewhere"] = 1
    found, modularity = find_communities(spark.createDataFrame([(*k, n) for k, n in bought.items()], "a string, b string, w long"))
    group = dict(map(tuple, found.collect()))
    assert set(group) == {v for pair in bought for v in pair}
    assert group["apart"] == group["elsewhere"] and Counter(group.values())[group["apart"]] == 2
    m = sum(bought.values())

    def measure(names: dict) -> float:
        degree = Counter()
        for (a, b), n in bought.items():
            degree[names[a]] += n
            degree[names[b]] += n
        return sum(n for (a, b), n in bought.items() if names[a] == names[b]) / m - sum((d / (2 * m)) ** 2 for d in degree.values())

    assert modularity == pytest.approx(measure(group))
    planted = {v: "apart" if v in ("apart", "elsewhere") else int(v[1:]) % 4 if v[0] == "u" else int(v[1:]) // 10 for v in group}
    # A tour may stay with its own buyers in a neighbouring group, which costs little.
    assert modularity > 0.97 * measure(planted)
    main = [Counter(group[f"t{own * 10 + i}"] for i in range(10)).most_common(1)[0] for own in range(4)]
    assert len({name for name, _ in main}) == 4 and all(n >= 9 for _, n in main)


def test_communities_pass_no_table_through_the_driver(spark, monkeypatch):
    plans = []
    store = communities.stored
    monkeypatch.setattr(communities, "stored", lambda df, purpose: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df, purpose))
    links = spark.createDataFrame([(f"p{i}", f"t{i % 3}", 1) for i in range(12)], "a string, b string, w int")
    find_communities(links)
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_typical_sequences(spark):
    pick = random.Random(2)
    events = [(who, pick.randrange(6), pick.choice("ABC")) for who in range(40) for _ in range(pick.randint(1, 7))]
    got = {tuple(r.sequence): r.followers for r in typical_sequences(spark.createDataFrame(events, "who int, at int, what string"), "who", "at", "what", 0.1).collect()}

    def follows(own: list[tuple], wanted: tuple) -> bool:
        last = -1
        for value in wanted:
            last = min((t for _, t, v in own if v == value and t > last), default=None)
            if last is None:
                return False
        return True

    people = [[e for e in events if e[0] == who] for who in range(40)]
    counts = {s: sum(follows(own, s) for own in people) for n in range(2, 7) for s in product("ABC", repeat=n)}
    assert got == {s: n for s, n in counts.items() if n >= 4} and len(got) > 12
    assert typical_sequences(spark.createDataFrame([], "who int, at int, what string"), "who", "at", "what", 0.1).collect() == []


def test_similar_terms_are_all_within_one_edit(spark):
    letters = "абв🙂"
    terms = ["".join(p) for n in range(5) for p in product(letters, repeat=n)]
    wanted = ["аб", "абв", "ббва", "а🙂ба", "нет"]

    def near(a: str, b: str) -> bool:
        edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
        edits |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
        return a == b or (len(a) > 2 and b in edits)

    got = similar_terms(spark.createDataFrame([(t,) for t in terms], "term string"), spark.createDataFrame([(w,) for w in wanted], "wanted string"))
    assert {tuple(r) for r in got.collect()} == {(t, w) for t in terms for w in wanted if near(w, t)}
    assert got.groupBy("term", "wanted").count().where(F.col("count") > 1).isEmpty()
