"""SimHash near-dedup: group documents whose 64-bit fingerprints differ in few bits.

Two fingerprints at most four bits apart agree to within two bits in one of their
halves.  So every distinct fingerprint is listed under all values at most one bit
away from either half: any such pair meets under the value halfway between them.
Candidates that meet are verified over all 64 bits and linked, and connected
fingerprints form a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.tokens import VISIBLE, find_words, small_batches
from tourlake.llm.words import read_rows
from tourlake.operators.graph import undirected_components
from tourlake.session import scratch_path

#: Shingles whose bits are counted at a time, and runs of candidates compared pair by pair.
CHUNK, SMALL_RUN = 1 << 16, 16


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """The SimHash of each text over all its shingles of ``size`` words."""
    words = find_words(texts, VISIBLE)
    counts = np.diff(words.first)
    # One space between words and none elsewhere, so that each shingle is one run of bytes.
    length = words.end - words.start + 1
    end = np.cumsum(length)
    spaced = np.full(int(end[-1]) if len(end) else 0, 32, np.uint8)
    spaced[np.arange(len(spaced)) - np.repeat(np.arange(len(end)), length) < np.repeat(end - np.arange(len(end)) - 1, length)] = words.data[words.data != 0]
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    first = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + words.first[text]
    last = first + np.minimum(counts, size)[text] - 1
    data, digest, bits = spaced.tobytes(), xxhash.xxh64_intdigest, np.zeros((len(n), 64), np.int64)
    for at in range(0, len(text), CHUNK):
        own = slice(at, at + CHUNK)
        ranges = zip((end[first[own]] - length[first[own]]).tolist(), (end[last[own]] - 1).tolist())
        hashes = np.array([digest(data[a:b], 42) for a, b in ranges], ">u8")
        starts = np.flatnonzero(np.diff(text[own], prepend=-1))
        bits[text[own][starts]] += np.add.reduceat(np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64), starts, axis=0, dtype=np.int64)
    return np.packbits(2 * bits > n[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _links(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal keys, what is at most ``distance`` bits apart."""
    edge = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1, append=keys[-1:] ^ 1))
    run = np.diff(edge)
    a, b = [], []
    small = np.repeat(np.where(run <= SMALL_RUN, run, 0), run)
    place = np.arange(len(keys)) - np.repeat(edge[:-1], run)
    for step in range(1, SMALL_RUN):
        at = np.flatnonzero(place + step < small)
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
        a.append(values[near])
        b.append(values[near + step])
    for i in np.flatnonzero(run > SMALL_RUN):
        # Whatever has been linked isn't compared again, so a dense group takes about one pass.
        left = values[edge[i] : edge[i + 1]]
        while len(left):
            first, left = left[0], left[1:]
            reached = [np.array([first])]
            while reached and len(left):
                near = np.zeros(len(left), bool)
                for value in (front := reached.pop())[:64]:
                    near |= np.bitwise_count(left ^ value) <= distance
                if len(front) > 64:
                    reached.append(front[64:])
                if near.any():
                    reached.append(left[near])
                    a.append(np.full(near.sum(), first))
                    b.append(left[near])
                    left = left[~near]
    return np.concatenate(a), np.concatenate(b)


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (f) at most ``distance`` (4 at most) bits apart."""
    if not 0 <= distance <= 4:
        raise ValueError("fingerprint halves one bit apart find pairs of up to 4 differing bits")
    mask = (1 << 32) - 1
    balls = lambda half, side: [F.lit(side << 32) + half] + [F.lit(side << 32) + half.bitwiseXOR(F.lit(1 << bit)) for bit in range(32)]
    upper, lower = F.shiftrightunsigned("f", 32), F.col("f").bitwiseAND(F.lit(mask))
    listed = distinct.select("f", F.explode(F.array(*balls(upper, 0), *balls(lower, 1))).alias("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda a, b: pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            own = batch["key"].to_numpy(), batch["f"].to_numpy().view(np.uint64)  # counting bits needs unsigned numbers
            if waiting and own[0][-1] == waiting[0][0][0]:
                waiting.append(own)
                continue
            waiting.append(own)
            keys, values = (np.concatenate(x) for x in zip(*waiting))
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            waiting = [(keys[cut:], values[cut:])]
            if cut:
                yield out(*_links(keys[:cut], values[:cut], distance))
        if waiting:
            yield out(*_links(*(np.concatenate(x) for x in zip(*waiting)), distance))

    return listed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def group_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with its fingerprint and group.

    Columns: ``doc_id``; ``fingerprint``, 16 hexadecimal digits; ``component_id``,
    the smallest doc_id that links lead to, its own included.  A link joins two
    fingerprints that differ in at most ``distance`` bits.  Words lie between ASCII
    white space, A-Z lower-cased; each shingle of ``shingle`` words counts as often
    as it occurs, and a text of fewer words is one shingle.

    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated
    rows fall into one group.  A null doc_id never names a group unless it is alone
    there.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "f": pa.array(fingerprints(batch["text"], shingle).view(np.int64))})

    docs.select("doc_id", "text").mapInArrow(digest, docs.select("doc_id").schema.add("f", "long")).write.parquet(f"{path}/documents")
    marked = spark.read.parquet(f"{path}/documents")
    # Exact copies and equal fingerprints need one comparison for all.
    distinct = marked.groupBy("f").agg(F.min("doc_id").alias("smallest"))
    parts = undirected_components(distinct.select(F.col("f").alias("v")), near_links(distinct.select("f"), distance))
    grouped = parts.withColumnRenamed("v", "f").join(distinct, "f")
    names = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    # Stored first: a join of two stored tables can be split where one fingerprint is very common.
    grouped.join(names, "component").select("f", "component_id").write.parquet(f"{path}/groups")
    return marked.join(spark.read.parquet(f"{path}/groups"), "f").select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document of the corpus."""
    return group_near_copies(read_rows(spark, tables_dir, "documents"))
