"""Hard-negative mining: rows that score almost as high for an anchor as its positives do.

Every vector is summarised by the mean and the deviation of its segments.  Within a
segment, the product of two vectors differs from the product of their means by at most
the product of their deviations, so summaries bound a score from both sides.  Pairs that
long segments can't rule out are bounded again by short ones, and only what is left is
multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.llm.integer_vectors import is_complete, matrix, scaled
from tourlake.operators.ranking import global_row_number, top_k_per_group
from tourlake.session import scratch_path

#: Components of a segment, from the first bound to the last.
SEGMENTS = (16, 4)
#: Anchors searched for in one pass over the rows; anchors and rows that meet at a time; pairs multiplied at a time.
BLOCK, TILE, PAIRS = 20_000, 1024, 1 << 16
#: By how much bounds from rounded summaries may be off, as a share of the product of both vectors' norms.
ROUNDING = 1e-5


class Targets(NamedTuple):
    """What is searched for: target t wants the best scores with anchor ``anchor[t]`` (ascending) from ``floor[t]`` to ``cap[t]``."""

    anchor: np.ndarray
    floor: np.ndarray
    cap: np.ndarray


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    summaries: np.ndarray


def summarise(x: np.ndarray) -> np.ndarray:
    """For each length of segments the means of a row's segments and then their deviations, times the root of the length."""
    out = []
    for length in SEGMENTS:
        parts = x.reshape(len(x), x.shape[1] // length, length).astype(np.float64)
        mean = parts.mean(2)
        out += [mean * length**0.5, np.sqrt(np.maximum((parts**2).mean(2) - mean**2, 0)) * length**0.5]
    return np.concatenate(out, 1).astype(np.float32)


def _levels(summaries: np.ndarray, length: int) -> list[np.ndarray]:
    """The summaries of each level, means and deviations side by side."""
    return np.split(summaries, np.cumsum([2 * length // s for s in SEGMENTS])[:-1], axis=1)


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The first ``k`` of (target, score, id) for every target: higher scores first, then smaller ids."""
    target, score, ids = found
    order = np.lexsort((ids, -score, target))
    target, score, ids = target[order], score[order], ids[order]
    first = np.searchsorted(target, target)
    kept = np.arange(len(target)) - first < k
    return [target[kept], score[kept], ids[kept]]


def search(rows: DataFrame, anchors: Anchors, targets: Targets, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` of ``rows`` (vec_id, label, x, summary) for every target: ``target, score, vec_id, rank``.

    Rows have their anchor's label or, without ``same_label``, another one.  An anchor
    never finds its own vec_id.  Each task forwards at most ``k`` rows for a target.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, targets))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, wanted = shared.value
        length, n = own.x.shape[1], len(own.ids)
        first = np.searchsorted(wanted.anchor, np.arange(n + 1))
        floor = wanted.floor.copy()
        highest = np.full(n, np.iinfo(np.int64).min)
        np.maximum.at(highest, wanted.anchor, wanted.cap)
        found = [np.zeros(0, np.int64)] * 3
        norms = lambda summary: np.linalg.norm(_levels(summary, length)[0].astype(np.float64), axis=1)
        own_norms, own_levels = ROUNDING * norms(own.summaries), _levels(own.summaries, length)

        def meet(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, summary: np.ndarray) -> list[np.ndarray]:
            """(target, score, id) of whatever may be among the best, for one tile of rows."""
            levels, row_norms, out = _levels(summary, length), norms(summary), [found]
            need = np.full(n, np.inf)
            np.minimum.at(need, wanted.anchor, floor)
            for at in range(0, n, TILE):
                tile = slice(at, at + TILE)
                half = own_levels[0].shape[1] // 2
                means = own_levels[0][tile, :half] @ levels[0][:, :half].T
                spread = own_levels[0][tile, half:] @ levels[0][:, half:].T + own_norms[tile, None] * row_norms
                possible = (means + spread >= need[tile, None]) & (means - spread <= highest[tile, None])
                possible &= (own.labels[tile, None] == labels) == same_label
                possible &= own.ids[tile, None] != ids
                a, b = np.nonzero(possible)
                a += at
                for part in range(0, len(a), PAIRS):
                    i, j = a[part : part + PAIRS], b[part : part + PAIRS]
                    for upper, lower in zip(own_levels[1:], levels[1:]):
                        half = upper.shape[1] // 2
                        products = upper[i] * lower[j]
                        means, spread = products[:, :half].sum(1), products[:, half:].sum(1) + own_norms[i] * row_norms[j]
                        close = (means + spread >= need[i]) & (means - spread <= highest[i])
                        i, j = i[close], j[close]
                    score = np.einsum("ij,ij->i", own.x[i], x[j])
                    close = score >= need[i]
                    i, j, score = i[close], j[close], score[close]
                    # Each pair is offered to all targets of its anchor.
                    count = first[i + 1] - first[i]
                    pair = np.repeat(np.arange(len(i)), count)
                    target = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + first[i][pair]
                    fits = (score[pair] >= floor[target]) & (score[pair] <= wanted.cap[target])
                    out.append([target[fits], score[pair][fits], ids[j[pair]][fits]])
            return [np.concatenate(c) for c in zip(*out)]

        for batch in batches:
            columns = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["x"]).astype(np.int64), matrix(batch["summary"])
            for at in range(0, len(batch), TILE):
                found = _best(meet(*(c[at : at + TILE] for c in columns)), k)
                # Targets that have k rows only need what scores at least as high as the last.
                full = np.flatnonzero(np.bincount(found[0], minlength=len(floor)) == k)
                last = np.searchsorted(found[0], full, "right") - 1
                floor[full] = np.maximum(floor[full], found[1][last])
        yield pa.record_batch(dict(zip(("target", "score", "vec_id"), map(pa.array, found))))

    return top_k_per_group(rows.mapInArrow(scan, "target long, score long, vec_id long"), ["target"], [F.desc("score"), F.asc("vec_id")], k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score nearly as high.

    ``vectors`` holds vec_id, label, embedding; a component x counts as
    ``floor(scale * x)``, and a score is the inner product with the anchor.  Anchors are
    the rows for which ``is_anchor`` holds.  An anchor's positives are the ``positives``
    best other rows of its label.  A negative has another label and scores between
    ``least_percent`` per cent of the positive's score and all of it; the best
    ``negatives`` are returned, ties by the smaller vec_id.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a null vec_id, label, vector or component, or a non-finite component, take no
    part.  A shorter vector is filled up with zeros.  Rows that repeat a vec_id count as
    often as they occur, but never as each other's positives.  Other columns are ignored.

    Anchors are taken in blocks of ``BLOCK``, each with two passes over all rows, so the
    work grows with anchors times rows and what a task holds doesn't grow.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "hard-negatives")
    usable = vectors.where(is_complete(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    length = -(-max(longest, 1) // SEGMENTS[0]) * SEGMENTS[0]
    x = F.concat(scaled(F.col("embedding"), scale), F.array_repeat(F.lit(0), F.lit(length) - F.size("embedding")))

    def add_summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                summary = summarise(matrix(batch["x"]))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * summary.shape[1], pa.int32()), pa.array(summary.ravel()))
                yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "summary"])

    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), x.alias("x"), is_anchor.alias("is_anchor"))
    rows.mapInArrow(add_summary, rows.select("*").schema.add("summary", T.ArrayType(T.FloatType()))).write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    global_row_number(stored.where("is_anchor"), [F.asc("vec_id"), F.asc("label"), F.asc("x")], "at").write.parquet(f"{path}/anchors")
    numbered = spark.read.parquet(f"{path}/anchors")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    names = [field.split()[0] for field in schema.split(", ")]
    whole = np.iinfo(np.int64)

    for at in range(0, numbered.agg(F.max("at")).first()[0] or 0, BLOCK):
        block = numbered.where(F.col("at").between(at + 1, at + BLOCK)).toArrow().combine_chunks()
        column = lambda name: block[name].combine_chunks()
        anchors = Anchors(column("vec_id").to_numpy(), column("label").to_numpy(), matrix(column("x")).astype(np.int64), matrix(column("summary")))
        n = len(anchors.ids)
        nearest = search(stored, anchors, Targets(np.arange(n), np.full(n, whole.min), np.full(n, whole.max)), positives, True).toArrow()
        order = np.lexsort((nearest["rank"].to_numpy(), nearest["target"].to_numpy()))
        anchor, score, ids = (nearest[c].to_numpy()[order] for c in ("target", "score", "vec_id"))
        mined = search(stored, anchors, Targets(anchor, -(-least_percent * score // 100), score), negatives, False)
        pairs = pa.table({"target": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor], "positive_id": ids, "positive_score": score})
        named = mined.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(F.broadcast(spark.createDataFrame(pairs)), "target")
        named.select(names).write.parquet(f"{path}/mined/block={at // BLOCK}")
    spark.createDataFrame([], schema).write.parquet(f"{path}/mined/block=-1")
    return spark.read.schema(schema).parquet(f"{path}/mined").select(names)
