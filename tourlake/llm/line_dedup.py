"""Line dedup: drop lines that many documents share, keeping them in one document.

Two Bloom filters over the keys of all lines tell apart keys seen once and keys
seen again.  Only lines in the second filter can be shared, so only they are
shuffled and counted exactly; everything else stays where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.tokens import small_batches
from tourlake.llm.words import read_rows
from tourlake.session import scratch_path

#: Bits of a filter that travel together.
PART_BITS = 17
PROBES = 3


def _lines(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """All lines of the texts, their keys, and the text each belongs to; a null text has one empty line."""
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.list_flatten(lists)
    return lines, pc.ascii_lower(pc.ascii_trim_whitespace(lines)), pc.list_parent_indices(lists).to_numpy()


def _keys_by_text(texts: pa.Array, min_chars: int) -> tuple[pa.Array, np.ndarray]:
    """Every key of at least ``min_chars`` characters once for each text, and its text."""
    _, keys, parent = _lines(texts)
    long = pc.greater_equal(pc.utf8_length(keys), min_chars)
    table = pa.table({"key": keys.filter(long), "text": parent[long.to_numpy(zero_copy_only=False)]}).group_by(["key", "text"]).aggregate([])
    return table["key"].combine_chunks(), table["text"].to_numpy()


def _positions(keys: pa.Array, bits: int) -> np.ndarray:
    """The bits of every key in a filter, a row each."""
    digests = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys.to_pylist()), np.uint64, len(keys))
    step = (digests >> np.uint64(32)) | np.uint64(1)
    return np.stack([(digests + np.uint64(i) * step) & np.uint64((1 << bits) - 1) for i in range(PROBES)], 1).astype(np.int64)


def _holds(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(1)


def _set(bitmap: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, (at >> 3).ravel(), (1 << (at & 7)).astype(np.uint8).ravel())


def repeated_line_filter(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """A Bloom filter of ``2 ** bits`` bits that holds every line key found in two texts or more."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(1 << (bits - 3), np.uint8), np.zeros(1 << (bits - 3), np.uint8)
        for batch in small_batches(batches):
            keys, _ = _keys_by_text(batch["text"], min_chars)
            at = _positions(keys, bits)
            # Keys repeated inside this batch aren't in the filter yet, so they are found by sorting.
            order = np.lexsort(at.T)
            same = (at[order[1:]] == at[order[:-1]]).all(1)
            _set(again, at[order[1:]][same])
            _set(again, at[_holds(once, at)])
            _set(once, at)
        parts = np.flatnonzero(once.reshape(-1, 1 << (PART_BITS - 3)).any(1))
        for part in parts:
            own = slice(part << (PART_BITS - 3), (part + 1) << (PART_BITS - 3))
            yield pa.record_batch({"part": pa.array([part], pa.int64()), "once": pa.array([once[own].tobytes()]), "again": pa.array([again[own].tobytes()])})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, once, again = None, 0, 0
        done = lambda: pa.record_batch({"part": pa.array([part], pa.int64()), "again": pa.array([again.tobytes()])})
        for batch in batches:
            for p, o, a in zip(*(batch[c].to_pylist() for c in ("part", "once", "again"))):
                o, a = np.frombuffer(o, np.uint8), np.frombuffer(a, np.uint8)
                if p != part:
                    if part is not None:
                        yield done()
                    part, once, again = p, o, a
                else:
                    # Seen again: in either half, or once in each.
                    once, again = once | o, again | a | (once & o)
        if part is not None:
            yield done()

    built = docs.select("text").mapInArrow(build, "part long, once binary, again binary")
    merged = built.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part long, again binary")
    whole = np.zeros(1 << (bits - 3), np.uint8)
    # At most 2 ** bits bits reach the driver, whatever the size of the corpus.
    for row in merged.toLocalIterator():
        whole[row.part << (PART_BITS - 3) : (row.part + 1) << (PART_BITS - 3)] = np.frombuffer(row.again, np.uint8)
    return whole


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = 27) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that at least ``min_docs`` documents share.

    A line's key is the line without ASCII white space at its ends and with A-Z in
    lower case.  Keys of at least ``min_chars`` characters found in ``min_docs`` rows
    or more lose all their lines except in the rows of the largest doc_id.  The
    other lines stay, joined by newlines.  Adds ``n_lines`` (before) and
    ``n_dropped``; earlier columns of these names are replaced, all others stay.

    A null or empty text has one empty line and becomes empty.  Rows that share a
    doc_id count as several documents and keep or lose a line together; a null
    doc_id is smaller than all others.  The filters take ``2 ** filter_bits`` bits
    each, about eight for a line; with less room more lines are counted exactly
    and the result is the same.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    repeated = spark.sparkContext.broadcast(repeated_line_filter(docs, min_chars, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys, text = _keys_by_text(batch["text"], min_chars)
            likely = pa.array(_holds(repeated.value, _positions(keys, filter_bits)))
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(text)).filter(likely), "key": keys.filter(likely)})

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines, keys, parent = _lines(batch["text"])
            counts = np.bincount(parent, minlength=len(batch))
            first = np.concatenate([[0], np.cumsum(counts)])
            texts, dropped = batch["text"].fill_null("").to_pylist(), np.zeros(len(batch), np.int64)
            for i in np.flatnonzero(batch["_drop"].is_valid().to_numpy(zero_copy_only=False)):
                drop, own = set(batch["_drop"][i].as_py()), slice(first[i], first[i + 1])
                left = [x for x, k in zip(lines[own].to_pylist(), keys[own].to_pylist()) if k not in drop]
                texts[i], dropped[i] = "\n".join(left), counts[i] - len(left)
            columns = {c: pa.array(texts, pa.string()) if c == "text" else batch[c] for c in kept}
            yield pa.record_batch(columns | {"n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped)})

    path = scratch_path(spark, "shared-lines")
    docs.select("doc_id", "text").mapInArrow(suspects, docs.select("doc_id").schema.simpleString()[7:-1].replace(":", " ") + ", key string").write.parquet(f"{path}/suspects")
    found = spark.read.parquet(f"{path}/suspects")
    shared = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    # Written first: a join of two stored tables can be split where one line is very common.
    shared.select("key", "keeper").write.parquet(f"{path}/shared")
    drops = (
        found.join(spark.read.parquet(f"{path}/shared"), "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_drop"))
    )
    joined = docs.select(*kept).join(drops, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    schema = docs.select(*kept).schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(rewrite, schema)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many lines it had and lost, and a digest of the text that is left."""
    cleaned = drop_shared_lines(read_rows(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
