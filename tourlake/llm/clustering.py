"""Centroid clustering that looks again only at vectors whose centroid may have changed.

When a vector is assigned, the gap between its distances to the second nearest and to
the nearest centroid says how far centroids may move before another can be nearer.
Each cluster adds up how far its own and the other centroids have moved, and keeps its
vectors in a heap ordered by gap plus that sum at the time of their assignment.  A round
pops only the vectors below the present sum and measures them exactly again.

A heap is kept as tables sorted by cluster and order key, one for each round.  The sums
only grow, so what a round pops is a range of keys: a filter that Parquet files answer
without reading the rest, and nothing is ever updated in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.integer_vectors import is_complete, matrix, products, scaled
from tourlake.llm.words import literal_rows, read_rows
from tourlake.session import scratch_path

#: Taken off every gap, so that rounding never hides a change or a tie.
SLACK = 1e-3


def _squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    square = lambda rows: (rows.astype(np.int64) ** 2).sum(1)
    return square(x)[:, None] + square(centroids) - 2 * products(x, centroids)


def _assign(vectors: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, x, cluster) with their nearest centroids, the former ones, and their order keys."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            squared = _squared_distances(matrix(batch["x"]), centroids)
            cluster = squared.argmin(1)  # the first of equally near ones
            two = np.sqrt(np.partition(squared, 1, axis=1)[:, :2]) if len(centroids) > 1 else np.array([[0.0, np.inf]])
            key = two[:, 1] - two[:, 0] - SLACK + moved[cluster]
            yield pa.record_batch({"vec_id": batch["vec_id"], "x": batch["x"], "was": batch["cluster"], "cluster": pa.array(cluster, pa.int32()), "key": pa.array(key)})

    schema = vectors.select("vec_id", "x").schema.add("was", "integer").add("cluster", "integer").add("key", "double")
    return vectors.select("vec_id", "x", "cluster").mapInArrow(nearest, schema)


def _change_of_sums(assigned: DataFrame, n: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How reassigned vectors change each cluster's componentwise sum and its size."""
    moves = assigned.where("was IS NULL OR was <> cluster").select(
        "x", F.explode(F.array(F.struct("cluster", F.lit(1).alias("sign")), F.struct(F.col("was").alias("cluster"), F.lit(-1).alias("sign")))).alias("m")
    )
    changes = moves.where("m.cluster IS NOT NULL").groupBy("m.cluster").agg(F.sum("m.sign"), *[F.sum(F.col("x")[i].cast("long") * F.col("m.sign")) for i in range(length)])
    sums, sizes = np.zeros((n, length), np.int64), np.zeros(n, np.int64)
    for cluster, size, *total in changes.collect():  # a row for each cluster
        sizes[cluster], sums[cluster] = size, total
    return sums, sizes


def cluster_vectors(vectors: DataFrame, starts: Column, k: int = 8, length: int = 64, scale: int = 1024, rounds: int = 10) -> DataFrame:
    """The centroid nearest to every vector after ``rounds`` rounds of k-means.

    ``vectors`` (vec_id, embedding) are taken with exactly ``length`` components, none
    null or non-finite; the others have no row in the result.  A component x counts as
    ``floor(scale * x)``.  The first centroids are the ``k`` vectors with the smallest
    ``starts``, in that order (all, if there are fewer).  A round assigns every vector to
    the nearest centroid, the first of equally near ones, and then moves each centroid to
    the rounded down mean of its vectors; without vectors it stays.

    Columns: ``vec_id``, ``cluster`` (from 0), ``distance`` (squared), ``centroid``.
    Repeated rows count as often as they occur, and rows without a vec_id like others.
    Other columns are ignored.  The centroids are small enough for the driver; the
    vectors never pass through it.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "clusters")
    usable = vectors.where((F.size("embedding") == length) & is_complete(F.col("embedding")))
    usable.select("vec_id", scaled(F.col("embedding"), scale).alias("x"), starts.alias("start")).write.parquet(f"{path}/vectors")
    table = spark.read.parquet(f"{path}/vectors")
    first = table.orderBy(F.asc_nulls_last("start"), "vec_id", "x").limit(k).collect()
    if not first:
        return table.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("x").alias("centroid"))
    centroids = np.array([row.x for row in first], np.int64)
    n = len(centroids)
    sums, sizes = np.zeros((n, length), np.int64), np.zeros(n, np.int64)
    before, moved = np.full(n, -np.inf), np.zeros(n)
    heaps: list[DataFrame] = []

    def remaining(heap: DataFrame, above: np.ndarray) -> DataFrame:
        return heap.where(reduce(or_, [(F.col("cluster") == c) & (F.col("key") > float(above[c])) for c in range(n)]))

    popped = table.select("vec_id", "x", F.lit(None).cast("int").alias("cluster"))
    for number in range(rounds + 1):
        _assign(popped, centroids, moved).sortWithinPartitions("cluster", "key").write.parquet(f"{path}/round={number}")
        assigned = spark.read.parquet(f"{path}/round={number}")
        heaps.append(assigned)
        if number == rounds:
            break
        change, growth = _change_of_sums(assigned, n, length)
        sums, sizes = sums + change, sizes + growth
        new = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
        step = np.sqrt(((new - centroids).astype(np.float64) ** 2).sum(1))
        if not step.any():
            # Later rounds would change nothing either.
            break
        others = np.array([np.delete(step, c).max(initial=0.0) for c in range(n)])
        centroids, before, moved = new, moved, moved + step + others
        below = reduce(or_, [(F.col("cluster") == c) & (F.col("key") <= float(moved[c])) for c in range(n)])
        # What earlier rounds popped lies at or below the sums of the time; the newest table is still whole.
        popped = reduce(DataFrame.unionByName, [*(remaining(heap, before) for heap in heaps[:-1]), heaps[-1]]).where(below)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = matrix(batch["x"]) - centroids[batch["cluster"].to_numpy()] if len(batch) else np.zeros((0, length), np.int64)
            yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": batch["cluster"], "distance": pa.array((gap**2).sum(1), pa.int64())})

    left = reduce(DataFrame.unionByName, [*(remaining(heap, moved) for heap in heaps[:-1]), heaps[-1]])
    measured = left.select("vec_id", "cluster", "x").mapInArrow(measure, left.select("vec_id", "cluster").schema.add("distance", "long"))
    final = literal_rows(spark, [(c, [int(v) for v in centroids[c]]) for c in range(n)], ["cluster", "centroid"])
    return measured.join(F.broadcast(final), "cluster").select("vec_id", "cluster", "distance", "centroid")


def vector_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The cluster of every complete vector of the table ``embeddings``, with inertia and a digest of its centroid.

    The first centroids are chosen by a digest of vec_id, so that they don't depend on the order of rows.
    """
    starts = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    clustered = cluster_vectors(read_rows(spark, tables_dir, "embeddings"), starts, k)
    clustered.select("vec_id", "cluster", "distance", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")).write.parquet(path := scratch_path(spark, "vector-clusters"))
    rows = spark.read.parquet(path)
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).scalar()
    return rows.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")
