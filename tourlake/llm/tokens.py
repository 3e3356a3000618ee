"""Word positions of whole Arrow columns of texts at once, for tasks that work on bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: For each byte its lower-case form, or 0 for separators.  Bytes from 0x80 on belong to non-ASCII characters.
LETTERS_AND_DIGITS = np.where(np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]), _LOWER, 0).astype(np.uint8)
VISIBLE = np.where(np.isin(np.arange(256), [32, *range(9, 14)]), 0, _LOWER).astype(np.uint8)


class Words(NamedTuple):
    """Words of a slice of texts: ``data[start[i]:end[i]]`` is word i; text t has words ``first[t]`` up to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after another, and where each begins; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8), offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` holds about ``SLICE_BYTES`` each, a larger text alone."""
    for batch in batches:
        offsets, at = text_bytes(batch["text"])[1], 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of each text: runs of bytes that ``table`` doesn't map to 0, lower-cased by it."""
    raw, offsets = text_bytes(texts)
    data = table[raw]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    # A word begins or ends at a separator or where a text does.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2^64, kept for the next call."""
    if name not in _powers or len(_powers[name]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[name] = np.multiply.accumulate(factors)
    return _powers[name][:n]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same wherever the word stands."""
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(words.data * _power("up", _BASE, len(words.data)), out=sums[1:])
    own = (sums[words.end] - sums[words.start]) * _power("down", _INVERSE, len(words.data) + 1)[words.start]
    own ^= own >> np.uint64(32)
    own *= np.uint64(0xD6E8FEB86659FD93)
    return own ^ (own >> np.uint64(32))
