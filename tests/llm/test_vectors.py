"""Clustering and hard-negative mining against plain NumPy on small made-up vectors, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tourlake.llm import hard_negatives
from tourlake.llm.clustering import cluster_vectors
from tourlake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, x string, summary string, at string"


def made_up_vectors(seed: int, n: int, length: int) -> list[tuple]:
    """Invented vectors around a few centres, a third of them equal, with rows that can't take part."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(5, length))
    rows = [(i, [float(v) for v in np.float32(centres[i % 5] + 0.4 * pick.normal(size=length) * (i % 3 > 0))], int(i % 4)) for i in range(n)]
    nan, inf = float("nan"), float("inf")
    odd = [(n, None, 1), (n + 1, [], 1), (n + 2, [None] * length, 1), (n + 3, [nan] * length, 2), (n + 4, [1.0] * (length - 1) + [inf], 2)]
    return rows + odd + rows[:3]


def table(spark, rows: list[tuple]):
    """The rows with further columns, whose names clash with those that the operations use."""
    return spark.createDataFrame([(*r, "own", "own", "own", "own") for r in rows], SCHEMA).repartition(3)


def usable(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] and all(v is not None and np.isfinite(v) for v in r[1])]


@pytest.mark.parametrize(("k", "rounds"), [(6, 10), (6, 2), (1, 3), (40, 4)])
def test_clusters_equal_plain_rounds(spark, k, rounds):
    length = 8
    rows = made_up_vectors(k, 150, length) + [(None, [0.5] * length, 1)]
    taken = sorted(usable(rows), key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    x = np.floor(1024 * np.array([r[1] for r in taken], np.float64)).astype(np.int64)
    # Start with the smallest ids; a null comes last.
    order = [i for i, r in enumerate(taken) if r[0] is not None] + [i for i, r in enumerate(taken) if r[0] is None]
    centroids = x[order[:k]]
    distances = lambda: ((x[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        own = distances().argmin(1)
        centroids = np.array([x[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(k)])
    expected = sorted((-1 if r[0] is None else r[0], int(d.argmin()), int(d.min()), centroids[d.argmin()].tolist()) for r, d in zip(taken, distances()))
    got = cluster_vectors(table(spark, rows), F.col("vec_id"), k, length, rounds=rounds).collect()
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == expected


def plain_hard_negatives(rows: list[tuple], anchors: set) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    out = []
    for a in np.flatnonzero(np.isin(ids, [*anchors])):
        score = x @ x[a]
        best = np.lexsort((ids, -score))
        for p in [i for i in best if labels[i] == labels[a] and ids[i] != ids[a]][:5]:
            near = [i for i in best if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(int(ids[a]), int(ids[p]), rank, int(ids[i]), int(score[p]), int(score[i])) for rank, i in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize(("length", "block"), [(20, 20_000), (32, 4)])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, length, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_up_vectors(length, 300, length)
    dropped = [(500, [0.1] * length, None), (None, [0.1] * length, 1)]
    got = mine_hard_negatives(table(spark, rows + dropped), F.col("vec_id") % 25 == 0).collect()
    expected = plain_hard_negatives(usable(rows), {*range(0, 300, 25)})
    assert sorted(map(tuple, got)) == expected and len(expected) > 100


def test_no_vectors(spark):
    unusable = table(spark, [(1, None, 1), (2, [None], 1)])
    for rows in (unusable, unusable.limit(0)):
        assert cluster_vectors(rows, F.col("vec_id")).collect() == []
        assert mine_hard_negatives(rows, F.lit(True)).collect() == []
