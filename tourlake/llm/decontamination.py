"""Benchmark decontamination: find the documents that contain passages of benchmark items.

A prefix-filtered set join.  Every window of consecutive item words is looked up
by its rarest word alone, since a document that holds the window must hold that
word.  The word's place in the window then says where the window would begin; it
must fit into the document there and agree word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.llm.tokens import LETTERS_AND_DIGITS, find_words, hash_words, small_batches
from tourlake.llm.words import read_rows

#: Benchmark text that a task holds at a time; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16 << 20
RUN = T.StructType().add("first", "long").add("length", "long")
ADDED = T.StructType().add("n_words", "long").add("n_hit", "long").add("hits", T.ArrayType(RUN)).add("items", T.ArrayType(T.LongType()))
#: Pairs of a document word and a window that are compared at a time.
PAIRS = 1 << 20


class Vocabulary:
    """A fixed set of word hashes with a quick test that rules out most other words."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words in ``hashes`` that belong to the set, and their numbers in it."""
        at = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[at]), max(0, len(self.hashes) - 1))
        own = self.hashes[number] == hashes[at] if len(self.hashes) else np.zeros(0, bool)
        return at[own], number[own]


class Windows:
    """All windows of some benchmark items: word hashes, lengths and items."""

    def __init__(self, items: pa.Table, size: int) -> None:
        words = find_words(items["text"].combine_chunks().cast(pa.string()), LETTERS_AND_DIGITS)
        hashes, counts = hash_words(words), np.diff(words.first)
        n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        self.item = np.repeat(np.arange(len(counts)), n)
        start = np.arange(len(self.item)) - np.repeat(np.cumsum(n) - n, n) + words.first[self.item]
        self.length = np.minimum(counts[self.item], size)
        inside = np.arange(size) < self.length[:, None]
        at = np.where(inside, start[:, None] + np.arange(size), 0)
        self.hashes = np.where(inside, hashes[at], np.uint64(0)) if len(at) else np.zeros((0, size), np.uint64)
        text = [words.data[s:e].tobytes() for s, e in zip(words.start, words.end)]
        self.words = [text[s : s + k] for s, k in zip(start, self.length)]
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = Vocabulary(hashes)

    def index(self, frequency: np.ndarray) -> None:
        """Choose each window's rarest word and list the windows by it."""
        if not len(self.item):
            return
        number = np.searchsorted(self.vocabulary.hashes, self.hashes)
        rank = np.where(np.arange(self.hashes.shape[1]) < self.length[:, None], frequency[np.minimum(number, len(frequency) - 1)], np.iinfo(np.int64).max)
        self.rarest = rank.argmin(1)
        key = self.hashes[np.arange(len(self.item)), self.rarest]
        self.prefix = Vocabulary(key)
        self.by_key = np.argsort(key, kind="stable")
        self.bounds = np.append(np.searchsorted(key[self.by_key], self.prefix.hashes), len(key))

    def occurrences(self, words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in the texts: numbers of their first words and of the windows."""
        if not len(self.item) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, number = self.prefix.find(hashes)
        count = self.bounds[number + 1] - self.bounds[number]
        total, found = np.cumsum(count), []
        low = 0
        while low < len(at):
            high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + PAIRS, "right")))
            n = count[low:high]
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            window = self.by_key[np.repeat(self.bounds[number[low:high]], n) + offset]
            word = np.repeat(at[low:high], n)
            text = np.searchsorted(words.first, word, "right") - 1
            start = word - self.rarest[window]
            fits = (start >= words.first[text]) & (start + self.length[window] <= words.first[text + 1])
            start, window = start[fits], window[fits]
            for k in range(self.hashes.shape[1]):
                same = (k >= self.length[window]) | (hashes[np.minimum(start + k, len(hashes) - 1)] == self.hashes[window, k])
                start, window = start[same], window[same]
            found.append((start, window))
            low = high
        start, window = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        spell = lambda s, k: [words.data[a:b].tobytes() for a, b in zip(words.start[s : s + k], words.end[s : s + k])]
        exact = np.fromiter((spell(s, self.length[w]) == self.words[w] for s, w in zip(start, window)), bool, len(start))
        return start[exact], window[exact]


def _frequency(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(len(vocabulary.hashes), np.int64)
        for batch in small_batches(batches):
            _, number = vocabulary.find(hash_words(find_words(batch["text"], LETTERS_AND_DIGITS)))
            own += np.bincount(number, minlength=len(own))
        seen = np.flatnonzero(own)
        yield pa.record_batch({"word": pa.array(seen, pa.int64()), "n": pa.array(own[seen])})

    total = np.zeros(len(vocabulary.hashes), np.int64)
    for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).toLocalIterator():
        total[word] = n
    return total


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` (text) with the benchmark passages that each whole text contains.

    A passage is a window of ``window`` consecutive words of an item (item_id, text),
    or all its words if it has fewer.  Adds ``n_words``; ``n_hit``, the words inside
    any occurrence of a passage; ``hits``, the runs of such words (first, length);
    and ``items``, the distinct ids of the items found, sorted.  Earlier columns of
    these names are replaced, all others stay.

    Null and empty texts have no words, and items without words are never found.
    Items that share an id count as one, null included.  Repeated documents are
    marked alike.  The benchmark is taken in blocks of bounded size.
    """
    kept = [c for c in docs.columns if c not in ADDED.names]
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = docs.select(*kept)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        out = _mark(out, docs, Windows(own, window), kept, block > 0)
    return out


def _mark(marked: DataFrame, docs: DataFrame, windows: Windows, kept: list[str], again: bool) -> DataFrame:
    """Add one block's hits to those of earlier blocks."""
    windows.index(_frequency(docs, windows.vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in small_batches(batches):
            words = find_words(batch["text"], LETTERS_AND_DIGITS)
            start, window = own.occurrences(words, hash_words(words))
            first, length = start, own.length[window]
            found = [set(x) for x in batch["items"].to_pylist()] if again else [set() for _ in range(len(batch))]
            if again and any(found):
                runs = [(words.first[i] + h["first"], h["length"]) for i, hits in enumerate(batch["hits"].to_pylist()) for h in hits]
                first, length = (np.concatenate([x, y]) for x, y in zip((first, length), np.array(runs).T))
            n = len(words.start)
            hit = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(first + length, minlength=n + 1))[:n] > 0
            total = np.concatenate([[0], np.cumsum(hit)])
            text = np.searchsorted(words.first, start, "right") - 1
            for t, item in set(zip(text.tolist(), own.item[window].tolist())):
                found[t].add(own.ids[item].as_py())
            spans = [[] for _ in found]
            for t in np.flatnonzero(total[words.first[1:]] - total[words.first[:-1]]):
                edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[words.first[t] : words.first[t + 1]], [0]])))
                spans[t] = [{"first": int(a), "length": int(b - a)} for a, b in zip(edge[::2], edge[1::2])]
            yield pa.record_batch({c: batch[c] for c in kept} | {
                "n_words": pa.array(np.diff(words.first), pa.int64()), "n_hit": pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()),
                "hits": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("length", pa.int64())]))),
                "items": pa.array([sorted(x, key=lambda i: (i is not None, i or 0)) for x in found], pa.list_(pa.int64())),
            })

    return marked.mapInArrow(mark, T.StructType(docs.select(*kept).schema.fields + ADDED.fields))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how much of it repeats benchmark items, and a digest of which items."""
    docs = read_rows(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, read_rows(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
