"""Vector tables: validated loads, probe lookups, exact neighbours, batch embedding, clustering.

Neighbour search by probe is a scan: the probe's vector is attached to every
row as a scalar subquery, distances are a JVM-side expression, and the k
nearest are taken with a per-task top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions.vectors import l2_distance
from tourlake.operators.ranking import top_k


def probe_vector(vectors: DataFrame, key: str, probe_id, vector_col: str = "embedding"):
    """The vector of row ``probe_id`` as a scalar subquery column (null if absent)."""
    return vectors.where(F.col(key) == F.lit(probe_id)).select(vector_col).scalar()


def distances_to_probe(vectors: DataFrame, key: str, probe_id, vector_col: str = "embedding") -> DataFrame:
    """``key, distance``: Euclidean distance of every row to the probe row's vector."""
    probe = probe_vector(vectors, key, probe_id, vector_col)
    # The subquery gets a column of its own: it cannot sit inside a lambda.
    with_probe = vectors.select(key, vector_col, probe.alias("_probe"))
    return with_probe.select(key, l2_distance(F.col(vector_col), F.col("_probe")).alias("distance"))


def nearest_to_probe(vectors: DataFrame, key: str, probe_id, k: int = 4, vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest the probe (the probe included), ranked; ties by key, nulls last."""
    distances = distances_to_probe(vectors, key, probe_id, vector_col)
    return top_k(distances, [F.asc_nulls_last("distance"), F.asc(key)], k)


def nearest_in_batches(vectors: DataFrame, key: str, probe_id, k: int = 4, vector_col: str = "embedding") -> DataFrame:
    """``nearest_to_probe`` for large tables whose vectors have passed ``check_vectors``.

    NumPy measures a batch of vectors at once, several times faster than an expression for each element.
    """
    probe = vectors.where(F.col(key) == F.lit(probe_id)).select(vector_col).first()
    if probe is None:
        return nearest_to_probe(vectors, key, probe_id, k, vector_col)
    goal = np.array(probe[0], np.float64)

    @F.arrow_udf("double")
    def distance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            total = np.zeros(len(batch))
            # Summed in the order of the elements, as the expression does.
            for own, wanted in zip(batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(goal)).T.astype(np.float64, order="C"), goal):
                total += (own - wanted) ** 2
            yield pa.array(np.sqrt(total))

    return top_k(vectors.select(key, distance(F.col(vector_col)).alias("distance")), [F.asc_nulls_last("distance"), F.asc(key)], k)


def check_vectors(vectors: DataFrame, key: str, vector_col: str = "embedding") -> int:
    """Validate a vector table before it is stored; returns the common length.

    Raises when a vector is null, lengths differ, or a key repeats.
    """
    stats = vectors.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(vector_col).alias("present"),
        F.min(F.size(vector_col)).alias("shortest"),
        F.max(F.size(vector_col)).alias("longest"),
    ).first()
    if stats["rows"] != stats["present"]:
        raise ValueError("a vector is null")
    if stats["rows"] and stats["shortest"] != stats["longest"]:
        raise ValueError(f"vector lengths differ: {stats['shortest']} to {stats['longest']}")
    repeated = vectors.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"a {key} occurs twice")
    return int(stats["shortest"] or 0)


#: Neighbours that each vector keeps while its list is refined, and ids whose lists are worked on together.
LIST_LENGTH, HOSTS = 32, 256


class HashedNgramEncoder:
    """A deterministic text encoder: hashed character n-grams, L2-normalized.

    It needs no model files, so it serves wherever a pretrained sentence
    encoder is unavailable; texts sharing words share n-grams and lie closer.
    All n-grams of about ``slice_chars`` characters of text are hashed at once.
    A null text gets zeros.
    """

    def __init__(self, dim: int = 312, n: int = 3, seed: int = 17, slice_chars: int = 1 << 20):
        self.dim, self.n, self.seed, self.slice_chars = dim, n, seed, slice_chars

    def __call__(self, texts: pd.Series) -> np.ndarray:
        padded = ["" if pd.isna(t) else f" {t.lower().replace('ё', 'е')} ".ljust(self.n) for t in texts]
        ends = np.cumsum([len(t) for t in padded])
        out, first = np.zeros((len(padded), self.dim), np.float32), 0
        while first < len(padded):
            begin = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begin + self.slice_chars, "right")))
            out[first:last] = self._encode(padded[first:last])
            first = last
        return out

    def _encode(self, texts: list[str]) -> np.ndarray:
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        grams = max(0, len(letters) - self.n + 1)
        hashes = np.full(grams, self.seed, np.uint64)
        for k in range(self.n):
            hashes = (hashes ^ letters[k : k + grams]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        inside = rows[:grams] == rows[self.n - 1 :]
        hashes, rows = hashes[inside], rows[:grams][inside]
        signs = 1.0 - 2.0 * (hashes >> np.uint64(63))
        cells = rows * self.dim + (hashes % np.uint64(self.dim)).astype(np.int64)
        out = np.bincount(cells, signs, len(texts) * self.dim).astype(float).reshape(-1, self.dim)
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


def embed(df: DataFrame, text_col: str, out_col: str, encoder_factory: Callable[[], Callable], dim: int) -> DataFrame:
    """Add ``out_col``: a fixed-length embedding of ``text_col`` computed by batch inference.

    ``encoder_factory`` is called once per Python worker task (a model is loaded
    once, not per row); the encoder maps a pandas Series of texts to an
    ``(n, dim)`` float array.  Batches travel through Arrow, and the encoder sees
    each distinct text of a batch once.
    """

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_factory()
        for texts in batches:
            row, distinct = pd.factorize(texts.to_pandas(), use_na_sentinel=False)
            vectors = np.asarray(encoder(pd.Series(distinct, dtype=object)), dtype=np.float32)
            if vectors.shape != (len(distinct), dim):
                raise ValueError(f"encoder returned shape {vectors.shape}, expected {(len(distinct), dim)}")
            # One flat array, not an object for each vector.
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * dim), pa.array(vectors[row].ravel()))

    return df.withColumn(out_col, encode(F.col(text_col)))


def kmeans_clusters(vectors: DataFrame, key: str, k: int, vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """``key, cluster``: k-means cells of the vectors (Spark ML, distributed Lloyd iterations)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    features = vectors.select(key, array_to_vector(F.col(vector_col)).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select(key, F.col("cluster").cast("int"))


def approx_neighbours(
    vectors: DataFrame,
    key: str,
    k: int = 4,
    repetitions: int = 12,
    bits: int = 6,
    width: int = 8,
    chunk_rows: int = 4096,
    seed: int = 11,
    vector_col: str = "embedding",
) -> DataFrame:
    """Approximate ``k`` nearest other rows of every row, with exact distances of the pairs returned.

    Identical vectors are handled exactly: rows are grouped by vector value
    (pre-aggregated, so a value held by a third of all rows is no hot spot),
    and each group offers its ``k + 1`` smallest keys at distance 0.  The
    search itself runs over distinct vectors only (``hashed_order_neighbours``,
    then ``refine_neighbours``) and finds ``k`` neighbouring groups for each; every row then ranks at most
    ``(k + 1) ** 2`` candidates.  Returns ``key, rank, neighbor_id, distance``.
    """
    groups = vectors.groupBy(vector_col).agg(F.min(key).alias("gid"))
    members = vectors.select(key, vector_col).join(groups, vector_col).select(key, "gid")
    smallest = (
        members.withColumn("_n", F.row_number().over(Window.partitionBy("gid").orderBy(key)))
        .where(F.col("_n") <= k + 1)
        .select("gid", F.col(key).alias("other"))
    )
    distinct = groups.select(F.col("gid").alias(key), vector_col).checkpoint()
    first = hashed_order_neighbours(distinct, key, max(k, LIST_LENGTH), repetitions, bits, width, chunk_rows, seed, vector_col)
    near = refine_neighbours(distinct, first, key, k, vector_col).select(F.col(key).alias("gid"), F.col("neighbor_id").alias("near_gid"), "distance")
    same = smallest.select("gid", "other", F.lit(0.0).alias("distance"))
    nearby = near.join(smallest.withColumnRenamed("gid", "near_gid"), "near_gid").select("gid", "other", "distance")
    offered = same.unionByName(nearby)
    candidates = members.join(offered, "gid").where(F.col("other") != F.col(key)).select(key, "other", "distance")
    best = Window.partitionBy(key).orderBy(F.asc("distance"), F.asc("other"))
    ranked = candidates.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select(key, "rank", F.col("other").alias("neighbor_id"), "distance")


def refine_neighbours(vectors: DataFrame, near: DataFrame, key: str, k: int, vector_col: str = "embedding", max_rounds: int = 12) -> DataFrame:
    """Improve neighbour lists by comparing each vector's neighbours with one another.

    In every round a vector introduces the ``LIST_LENGTH`` nearest vectors that it
    lists or that list it, so work grows linearly with the rows.  Rounds stop when the
    ``k`` nearest come less than a thousandth closer in total.  Takes and returns
    ``key, rank, neighbor_id, distance``.
    """
    best = Window.partitionBy(key).orderBy("distance", "neighbor_id")

    def nearest(links: DataFrame, n: int) -> DataFrame:
        return links.dropDuplicates([key, "neighbor_id"]).withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= n).select(key, "rank", "neighbor_id", "distance")

    def introduce(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_host")
        x, ids = np.stack(pdf[vector_col].to_numpy()).astype(np.float64), pdf[key].to_numpy()
        edges = np.flatnonzero(np.diff(pdf["_host"].to_numpy(), prepend=pdf["_host"].iloc[0] - 1, append=pdf["_host"].iloc[-1] + 1))
        out = []
        for low, high in zip(edges[:-1], edges[1:]):
            own = x[low:high]
            square = (own**2).sum(1)
            distance = square[:, None] + square - 2 * own @ own.T
            np.fill_diagonal(distance, np.inf)
            closest = np.argsort(distance, axis=1)[:, : min(LIST_LENGTH, high - low - 1)]
            a = np.repeat(np.arange(high - low), closest.shape[1])
            b = closest.ravel()
            out.append((ids[low:high][a], ids[low:high][b], np.sqrt(((own[a] - own[b]) ** 2).sum(1))))
        a, b, distance = (np.concatenate(c) for c in zip(*out))
        return pd.DataFrame({key: a, "neighbor_id": b, "distance": distance}).drop_duplicates([key, "neighbor_id"])

    links, total = near.drop("rank").checkpoint(), None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("neighbor_id").alias(key), F.col(key).alias("neighbor_id"), "distance"))
        hosts = nearest(both, LIST_LENGTH).select(F.col(key).alias("_host"), F.col("neighbor_id").alias(key))
        guests = hosts.unionByName(vectors.select(F.col(key).alias("_host"), key)).join(vectors, key)
        # Hosts are taken some hundred at a time, which bounds a group's memory.
        met = guests.groupBy(F.floor(F.col("_host") / HOSTS).alias("_chunk")).applyInPandas(introduce, f"{key} bigint, neighbor_id bigint, distance double")
        links = nearest(both.unionByName(met), LIST_LENGTH).checkpoint()
        now = links.where(F.col("rank") <= k).agg(F.sum("distance")).first()[0]
        links = links.drop("rank")
        if now is None or (total is not None and now > 0.999 * total):
            break
        total = now
    return nearest(links, k)


def hashed_order_neighbours(
    vectors: DataFrame,
    key: str,
    k: int = 4,
    repetitions: int = 24,
    bits: int = 6,
    width: int = 8,
    chunk_rows: int = 4096,
    seed: int = 11,
    vector_col: str = "embedding",
) -> DataFrame:
    """Approximate ``k`` nearest other rows by comparing rows that sort close together.

    For each of ``repetitions`` random hash families, every vector gets a
    ``bits``-bit sign-of-projection code and a position in the order
    (code, projection, key); vectors on the same side of the random hyperplanes
    share a code and sit together.  Each vector is compared exactly with the
    ``width`` vectors that follow it in each order (and so, symmetrically,
    those before it).  The order is numbered globally and cut into chunks of
    ``chunk_rows`` positions plus a halo of ``width`` rows from the next chunk,
    so every window partition has the same bounded size.  Work and output grow
    linearly with the rows.  Returns ``key, rank, neighbor_id, distance``.
    """
    from tourlake.operators.ranking import global_row_number

    first = vectors.select(F.size(vector_col).alias("n")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], f"{key} bigint, rank int, neighbor_id bigint, distance double")
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((repetitions, bits, first["n"]))
    directions = rng.standard_normal((repetitions, first["n"]))
    weights = (1 << np.arange(bits)).astype(np.int64)

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[vector_col].to_numpy()).astype(np.float64)
            for r in range(repetitions):
                code = ((x @ planes[r].T) > 0).astype(np.int64) @ weights
                yield pd.DataFrame({key: pdf[key].to_numpy(), "rep": r, "code": code, "proj": x @ directions[r]})

    hashed = vectors.select(key, vector_col).mapInPandas(codes, f"{key} bigint, rep int, code bigint, proj double")
    ordered = global_row_number(hashed, [F.asc("rep"), F.asc("code"), F.asc("proj"), F.asc(key)], "pos")
    chunk = F.floor((F.col("pos") - 1) / F.lit(chunk_rows))
    own = ordered.select(key, "rep", "pos", chunk.alias("chunk"), F.lit(False).alias("halo"))
    halo = ordered.where(((F.col("pos") - 1) % F.lit(chunk_rows)) < F.lit(width)).select(
        key, "rep", "pos", (chunk - 1).alias("chunk"), F.lit(True).alias("halo")
    )
    rows = own.unionByName(halo.where(F.col("chunk") >= 0)).join(vectors.select(key, vector_col), key)

    def band(pdf: pd.DataFrame) -> pd.DataFrame:
        # One chunk: at most chunk_rows + width rows, compared along the order in NumPy.
        pdf = pdf.sort_values("pos")
        x = np.stack(pdf[vector_col].to_numpy()).astype(np.float64)
        ids, reps, halo_rows = pdf[key].to_numpy(), pdf["rep"].to_numpy(), pdf["halo"].to_numpy()
        out = []
        for d in range(1, min(width, len(pdf) - 1) + 1):
            keep = (~halo_rows[:-d]) & (reps[:-d] == reps[d:]) & (ids[:-d] != ids[d:])
            dist = np.sqrt(((x[:-d] - x[d:]) ** 2).sum(axis=1))
            out.append(pd.DataFrame({key: ids[:-d][keep], "other": ids[d:][keep], "distance": dist[keep]}))
        if not out:
            return pd.DataFrame({key: pd.Series(dtype="int64"), "other": pd.Series(dtype="int64"), "distance": pd.Series(dtype="float64")})
        return pd.concat(out, ignore_index=True)

    forward = rows.groupBy("chunk").applyInPandas(band, f"{key} bigint, other bigint, distance double")
    both = forward.unionByName(forward.select(F.col("other").alias(key), F.col(key).alias("other"), "distance"))
    distinct = both.dropDuplicates([key, "other"])
    best = Window.partitionBy(key).orderBy(F.asc("distance"), F.asc("other"))
    ranked = distinct.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select(key, "rank", F.col("other").alias("neighbor_id"), "distance")
