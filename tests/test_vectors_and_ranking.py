"""Vectors against NumPy, load checks, the global rank against a sort, and the sketches' bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tourlake.functions.vectors import l2_distance
from tourlake.operators import vectors as V
from tourlake.operators.ranking import global_row_number
from tourlake.plans import documents, monitoring, vectors
from tourlake.sources.tables import read_table


def test_distances_match_numpy(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    rows = read_table(spark, sf, "tourist_vectors").collect()
    probe = np.array([r.embedding for r in rows if r.tourist_id == 1][0], dtype=np.float64)
    expected = {r.tourist_id: float(np.linalg.norm(np.array(r.embedding, dtype=np.float64) - probe)) for r in rows}
    got = {r.tourist_id: r.distance for r in vectors.distance_to_probe(spark, sf).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    nearest = vectors.similar_tourists(spark, sf).collect()
    order = sorted(expected, key=lambda k: (expected[k], k))[:4]
    assert [r.tourist_id for r in sorted(nearest, key=lambda r: r.rank)] == order


def test_unequal_lengths_raise(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<float>, b array<float>")
    with pytest.raises(Exception):
        df.select(l2_distance(F.col("a"), F.col("b"))).collect()


@pytest.mark.parametrize(
    "rows",
    [
        [(1, [1.0, 2.0]), (2, [1.0])],
        [(1, [1.0, 2.0]), (1, [3.0, 4.0])],
        [(1, [1.0, 2.0]), (2, None)],
    ],
)
def test_vector_checks_refuse_bad_tables(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "tourist_id bigint, embedding array<float>")
    with pytest.raises(ValueError):
        vectors.store_vectors(df, str(tmp_path / "v"))
    assert not (tmp_path / "v").exists()


def test_hashed_ngrams_do_not_depend_on_the_batch():
    texts = ["Анна Петрова", "анна петрова", None, "", "Иван", "Семён", "семен", "x" * 500]
    whole = V.HashedNgramEncoder(64)(pd.Series(texts, dtype=object))
    sliced = V.HashedNgramEncoder(64, slice_chars=20)(pd.Series(texts, dtype=object))
    alone = np.concatenate([V.HashedNgramEncoder(64)(pd.Series([t], dtype=object)) for t in texts])
    np.testing.assert_array_equal(whole, sliced)
    np.testing.assert_array_equal(whole, alone)
    np.testing.assert_array_equal(whole[[0, 5]], whole[[1, 6]])
    np.testing.assert_allclose(np.linalg.norm(whole, axis=1), [1, 1, 0, 1, 1, 1, 1, 1], atol=1e-6)


def test_each_distinct_text_of_a_batch_is_encoded_once(spark):
    def count_texts():
        return lambda texts: np.full((len(texts), 1), len(texts))

    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], "name string").coalesce(1)
    assert [r.e for r in V.embed(df, "name", "e", count_texts, 1).collect()] == [[3.0]] * 5


def test_embedding_is_deterministic_and_unit_length(spark):
    df = spark.createDataFrame([(1, "Орлова Вера"), (2, "Орлова Вера"), (3, None)], "id long, name string")
    got = {r.id: np.array(r.e) for r in V.embed(df, "name", "e", lambda: V.HashedNgramEncoder(16), 16).collect()}
    assert np.allclose(got[1], got[2]) and abs(np.linalg.norm(got[1]) - 1) < 1e-5
    assert not got[3].any()


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_matches_a_sort(spark, partitions):
    data = [(i % 7, f"n{(i * 37) % 101:03d}") for i in range(300)] + [(3, None)]
    df = spark.createDataFrame(data, "c long, name string").groupBy("name").agg(F.sum("c").alias("s")).repartition(partitions)
    ranked = global_row_number(df, [F.desc("s"), F.asc_nulls_last("name")]).collect()
    expected = sorted(((r.s, r.name) for r in df.collect()), key=lambda t: (-t[0], t[1] is None, t[1] or ""))
    assert [(r.s, r.name) for r in sorted(ranked, key=lambda r: r.rank)] == expected
    assert sorted(r.rank for r in ranked) == list(range(1, len(expected) + 1))


def test_approx_distinct_within_bound(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    exact = dict(
        read_table(spark, sf, "tourist_docs").where("country IS NOT NULL").groupBy("country")
        .agg(F.count_distinct("tourist_id")).collect()
    )
    got = dict(monitoring.approx_distinct_tourists_per_country(spark, sf).collect())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] and got[k] > 0 for k in exact)


def test_price_quantiles_within_rank_bound(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    prices = {}
    for r in documents.ingest_tours(spark, sf).where("price IS NOT NULL").collect():
        prices.setdefault(r.country, []).append(r.price)
    for r in documents.approx_price_quantiles(spark, sf).collect():
        values = sorted(prices[r.country])
        n = len(values)
        assert r.priced == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1


def _exact_neighbour_distances(rows, k=4):
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    return {i: np.sort(d[n])[:k] for n, i in enumerate(ids)}, x, ids


def _recall(got, exact):
    found = {}
    for r in got:
        found.setdefault(r.tourist_id, []).append(r.distance)
    matched = total = 0
    for i, distances in exact.items():
        pool = sorted(found.get(i, []))
        for e in distances:
            total += 1
            hit = next((j for j, v in enumerate(pool) if abs(v - e) < 1e-9), None)
            if hit is not None:
                matched += 1
                pool.pop(hit)
    return matched / total


def test_approx_neighbours_recall_and_exact_distances(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    rows = [(r.tourist_id, r.embedding) for r in read_table(spark, sf, "tourist_vectors").collect()]
    exact, x, ids = _exact_neighbour_distances(rows)
    got = vectors.approx_nearest_tourists(spark, sf).collect()
    assert _recall(got, exact) >= 0.9
    index = {i: n for n, i in enumerate(ids)}
    assert all(r.neighbor_id != r.tourist_id for r in got)
    assert all(abs(r.distance - np.linalg.norm(x[index[r.tourist_id]] - x[index[r.neighbor_id]])) < 1e-9 for r in got)
    counts = {}
    for r in got:
        counts[r.tourist_id] = counts.get(r.tourist_id, 0) + 1
    assert set(counts.values()) == {4} and len(counts) == len(ids)


def test_approx_neighbours_with_a_hot_duplicate_vector(spark):
    # A third of the rows share one vector; they must find each other at distance 0.
    rng = np.random.default_rng(5)
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(20)] + [(100 + i, [float(v) for v in rng.normal(size=3)]) for i in range(40)]
    df = spark.createDataFrame(rows, "tourist_id bigint, embedding array<float>")
    from tourlake.session import work_dir

    work_dir(spark)
    got = V.approx_neighbours(df, "tourist_id", 4).collect()
    hot = [r for r in got if r.tourist_id < 20]
    assert len(hot) == 80 and all(r.distance == 0.0 and r.neighbor_id < 20 for r in hot)
    exact, _, _ = _exact_neighbour_distances(rows)
    assert _recall(got, exact) >= 0.9


def test_global_rank_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "name string, s long")
    assert global_row_number(empty, [F.desc("s"), F.asc_nulls_last("name")]).count() == 0


def test_terms_with_fewer_keys_than_size(spark):
    from tourlake.operators.facets import multi_value_terms, terms

    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "k string")
    assert sorted(tuple(r) for r in terms(df, "k", size=20).collect()) == [(1, "a", 2, 0), (2, "b", 1, 0)]
    lists = spark.createDataFrame([(["x", "x", None],), ([],), (None,), (["y"],)], "v array<string>")
    assert sorted(tuple(r) for r in multi_value_terms(lists, "v", size=1).collect()) == [(1, "x", 1, 1)]


def test_month_histogram_with_a_month_of_null_keys(spark):
    import datetime as dt

    from tourlake.operators.facets import date_histogram_terms

    df = spark.createDataFrame(
        [(dt.date(2021, 1, 5), "a"), (dt.date(2021, 2, 5), None), (dt.date(2021, 4, 1), "b"), (None, "c")],
        "d date, k string",
    )
    got = sorted((tuple(r) for r in date_histogram_terms(df, "d", "k", "month", 3).collect()), key=repr)
    assert got == sorted(
        [
            (dt.date(2021, 1, 1), 1, "a", 1, 1, 0),
            (dt.date(2021, 2, 1), 1, None, 0, None, 0),
            (dt.date(2021, 3, 1), 0, None, 0, None, 0),
            (dt.date(2021, 4, 1), 1, "b", 1, 1, 0),
        ],
        key=repr,
    )


def test_approx_neighbours_keep_their_recall_on_many_distinct_vectors(spark):
    # Made-up name vectors of unit length: a surname part, a given-name part and some noise.
    draw = np.random.default_rng(3)
    surnames, given = draw.standard_normal((1500, 312)), draw.standard_normal((200, 312))
    x = surnames[draw.integers(0, 1500, 10_000)] + 0.7 * given[draw.integers(0, 200, 10_000)] + 0.15 * draw.standard_normal((10_000, 312))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = {}
    for r in V.approx_neighbours(spark.createDataFrame(rows, "tourist_id bigint, embedding array<float>"), "tourist_id", 4).collect():
        found.setdefault(r.tourist_id, set()).add(r.neighbor_id)
    hits, square = 0, (x**2).sum(1)
    for i in range(0, 10_000, 20):
        distance = square - 2 * x @ x[i]
        distance[i] = np.inf
        hits += len(found[i] & set(np.argsort(distance)[:4].tolist()))
    assert hits / (500 * 4) >= 0.9


def test_batches_measure_like_the_expression(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(20).astype(np.float32).tolist()) for i in range(50)]
    # The last has the probe's own vector.
    df = spark.createDataFrame([*rows, (50, rows[1][1])], "tourist_id bigint, embedding array<float>")
    for probe in (1, 99):
        got, expected = V.nearest_in_batches(df, "tourist_id", probe, 9).collect(), V.nearest_to_probe(df, "tourist_id", probe, 9).collect()
        assert [(r.rank, r.tourist_id) for r in got] == [(r.rank, r.tourist_id) for r in expected]
        assert [r.distance for r in got] == pytest.approx([r.distance for r in expected], abs=1e-12) if probe == 1 else all(r.distance is None for r in got)


def test_new_vector_tables_are_written_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "scratch_path", lambda *_: str(tmp_path / "staged"))
    df = spark.createDataFrame([(1, [1.0, 2.0])], "tourist_id bigint, embedding array<float>")
    assert vectors.store_vectors(df, str(tmp_path / "new" / "v")).count() == 1
    assert not (tmp_path / "staged").exists()
    # An old table is replaced.
    assert [r.tourist_id for r in vectors.store_vectors(df.withColumn("tourist_id", F.lit(5)), str(tmp_path / "new" / "v")).collect()] == [5]
