"""A stored index of vectors, so that a search reads few files.

Vectors are filed by cell, the nearest of some centroids, one folder each.  Beside them lie
their codes: a vector is cut into short parts, and each part is replaced by the number of
the nearest of 256 typical parts, a byte instead of up to 16 numbers.  A search reads the codes of
the cells nearest to the probe, estimates all distances there, and then measures only
the most promising vectors.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.functions.vectors import l2_distance
from tourlake.operators.ranking import top_k
from tourlake.sources.files import refuse_overwriting_inputs

log = logging.getLogger(__name__)

#: Vectors that centroids and typical parts are fitted to, at most; every vector is indexed.
SAMPLE = 20_000
#: Typical parts for each place, numbers in a part at most, and cells at most.
CODES, PART, CELLS = 256, 16, 4096
#: A search reads codes of cells until these hold so many times the rows wanted and this share of all rows,
#: and measures so many times the rows wanted, at least so many.
READ, LEAST_SHARE, MEASURED, LEAST_MEASURED = 20, 0.5, 4, 100


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


def _fit(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` typical rows of a sample, by k-means."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.random.default_rng(3).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        own = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        sizes = np.bincount(own, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def sampled_vectors(vectors: DataFrame, key: str, n: int) -> DataFrame:
    """``place, key, embedding`` of up to ``n`` keys, always the same ones.

    They are chosen by their keys alone: every task offers as many as are wanted, and
    whole vectors would pile up where these meet.  A repeated key gives one vector.
    """
    place = F.xxhash64(key)
    chosen = vectors.select(key).distinct().orderBy(place, key).limit(n)
    return vectors.join(F.broadcast(chosen), key, "left_semi").groupBy(place.alias("place"), key).agg(F.min("embedding").alias("embedding"))


def build_index(vectors: DataFrame, key: str, path: str) -> None:
    """Index all ``vectors`` (key, embedding, none null and all of one length) at ``path``, replacing an older index.

    Writes ``vectors`` and ``codes``, filed by cell, and ``centres``: the cells with their
    centroids and sizes, and the typical parts.
    """
    spark = vectors.sparkSession
    refuse_overwriting_inputs(vectors, path)
    sampled = sampled_vectors(vectors, key, SAMPLE).toArrow().sort_by([("place", "ascending"), (key, "ascending")])["embedding"].combine_chunks()
    if not len(sampled):
        raise ValueError("no vectors to index")
    sample = sampled.flatten().to_numpy().reshape(len(sampled), -1).astype(np.float64)
    cells = _fit(sample, int(min(CELLS, max(1, vectors.count() ** 0.5))))
    cuts = np.array_split(np.arange(sample.shape[1]), -(-sample.shape[1] // PART))
    parts = [_fit(sample[:, cut], CODES) for cut in cuts]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1).astype(np.float64)
                codes = np.stack([_nearest(x[:, cut], part) for cut, part in zip(cuts, parts)], 1).astype(np.uint8)
                yield pa.record_batch([*batch.columns, pa.array(_nearest(x, cells), pa.int32()), pa.array([row.tobytes() for row in codes])], [*batch.schema.names, "cell", "code"])

    own = vectors.select(key, "embedding")
    coded = own.mapInArrow(encode, own.select("*").schema.add("cell", "integer").add("code", "binary"))
    # Sorted by key inside a cell; a large cell becomes several files.
    filed = coded.repartitionByRange("cell", key).sortWithinPartitions("cell", key)
    filed.drop("code").write.mode("overwrite").partitionBy("cell").parquet(f"{path}/vectors")
    filed.drop("embedding").write.mode("overwrite").partitionBy("cell").parquet(f"{path}/codes")
    sizes = dict(map(tuple, spark.read.parquet(f"{path}/codes").groupBy("cell").count().collect()))
    centres = [(-1, i, c.tolist(), sizes.get(i, 0)) for i, c in enumerate(cells)] + [(place, i, c.tolist(), 0) for place, part in enumerate(parts) for i, c in enumerate(part)]
    spark.createDataFrame(centres, "part int, number int, centre array<double>, size long").coalesce(1).write.mode("overwrite").parquet(f"{path}/centres")


def search_index(spark: SparkSession, path: str, key: str, probe_id, k: int) -> tuple[DataFrame, float]:
    """The ``k`` vectors nearest to that of ``probe_id``, with true distances, and the share of all vectors that was read.

    Columns: ``rank, key, distance``.  Some near vectors may be missed.  Without a vector for
    the probe, the ``k`` smallest keys come with null distances.
    """
    vectors, codes = spark.read.parquet(f"{path}/vectors"), spark.read.parquet(f"{path}/codes")
    probe = vectors.where(F.col(key) == F.lit(probe_id)).select("embedding").first()
    if probe is None:
        return top_k(codes.select(key, F.lit(None).cast("double").alias("distance")), [F.asc(key)], k).select("rank", key, "distance"), 1.0
    x = np.array(probe.embedding, np.float64)
    centres = spark.read.parquet(f"{path}/centres").orderBy("part", "number").collect()
    cells = sorted((r for r in centres if r.part < 0 and r.size), key=lambda r: ((np.array(r.centre) - x) ** 2).sum())
    before = np.cumsum([0, *(r.size for r in cells)])
    near = [r.number for r, rows in zip(cells, before) if rows < max(READ * k, LEAST_SHARE * before[-1])]
    # The squared distance of the probe's parts to every typical part: an estimate is a sum of these.
    cuts = np.array_split(x, 1 + max(r.part for r in centres))
    tables = F.lit([[float(((np.array(r.centre) - cuts[place]) ** 2).sum()) for r in centres if r.part == place] for place in range(len(cuts))])
    byte = lambda i: F.conv(F.hex(F.substring("code", i + 1, F.lit(1))), 16, 10).cast("int")
    estimate = F.aggregate(F.sequence(F.lit(0), F.lit(len(cuts) - 1)), F.lit(0.0), lambda total, i: total + F.get(F.get(tables, i), byte(i)))
    promising = codes.where(F.col("cell").isin(near)).select(key, "cell", estimate.alias("estimate")).orderBy("estimate", key).limit(max(MEASURED * k, LEAST_MEASURED)).collect()
    touched = {row.cell for row in promising}
    share = float(sum(r.size for r in cells if r.number in touched) / before[-1])
    log.info("read the codes of %d of %d cells, and the vectors of %d (%.1f%% of all)", len(near), len(cells), len(touched), 100 * share)
    own = vectors.where(F.col("cell").isin([*touched]) & F.col(key).isin([row[key] for row in promising]))
    measured = own.select(key, l2_distance(F.col("embedding"), F.lit(x.tolist())).alias("distance"))
    return top_k(measured, [F.asc("distance"), F.asc(key)], k).select("rank", key, "distance"), share
