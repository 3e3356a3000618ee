"""The stored vector index: recall against all distances, rebuilds, and probes without a vector."""

from __future__ import annotations

import numpy as np
import pytest

from tourlake.operators.vector_index import build_index, sampled_vectors, search_index


def made_up_vectors(seed: int, n: int) -> np.ndarray:
    """Invented vectors around 40 centres, a tenth of them equal."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(40, 24))
    x = centres[pick.integers(0, 40, n)] + 0.3 * pick.normal(size=(n, 24))
    x[: n // 10] = x[0]
    return x.astype(np.float32)


def table(spark, x: np.ndarray):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, embedding array<float>")


def test_searches_find_most_of_the_nearest_vectors_and_read_few(spark, tmp_path):
    path = str(tmp_path / "index")
    x = made_up_vectors(1, 3000)
    build_index(table(spark, x), "id", path)
    assert spark.read.parquet(f"{path}/vectors").count() == spark.read.parquet(f"{path}/codes").count() == 3000
    for probe in (0, 500, 1717, 2999):
        found, share = search_index(spark, path, "id", probe, 10)
        rows = found.orderBy("rank").collect()
        distance = np.sqrt(((x.astype(np.float64) - x[probe]) ** 2).sum(1))
        assert [r.rank for r in rows] == [*range(1, 11)] and rows == sorted(rows, key=lambda r: (r.distance, r.id))
        assert [r.distance for r in rows] == pytest.approx(distance[[r.id for r in rows]])
        assert np.mean([r.distance <= np.sort(distance)[9] + 1e-9 for r in rows]) >= 0.9
        assert share < 0.35
    nearest, _ = search_index(spark, path, "id", -5, 3)
    assert sorted(map(tuple, nearest.collect())) == [(1, 0, None), (2, 1, None), (3, 2, None)]
    # Building again replaces the index.
    build_index(table(spark, x[:7]), "id", path)
    assert search_index(spark, path, "id", 3, 10)[0].count() == 7


def test_no_vectors(spark, tmp_path):
    with pytest.raises(ValueError, match="no vectors"):
        build_index(table(spark, made_up_vectors(1, 10)).limit(0), "id", str(tmp_path / "index"))


def test_vectors_to_fit_are_chosen_by_key_alone(spark):
    vectors = table(spark, made_up_vectors(2, 50))
    found = sampled_vectors(vectors.union(vectors), "id", 20)
    merged = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "TakeOrderedAndProject" in line]
    assert merged and not any("embedding" in line for line in merged)
    first = [r.id for r in vectors.selectExpr("id", "xxhash64(id) AS h").orderBy("h").limit(20).collect()]
    assert [r.id for r in found.orderBy("place").collect()] == first
