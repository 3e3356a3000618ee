"""Plain Python versions of the corpus operations, for comparison on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACE = " \t\n\x0b\f\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def without_shared_lines(docs: list[tuple], min_chars: int = 20, min_docs: int = 3) -> list[tuple]:
    """(doc_id, text left, lines before, lines dropped) for (doc_id, text)."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    rank = lambda doc: -(1 << 63) if doc is None else doc
    holders = defaultdict(list)
    for doc, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(rank(doc))
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        stays = lambda k: len(k) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == rank(doc)
        left = [line for line in lines if stays(key(line))]
        out.append((doc, "\n".join(left), len(lines), len(lines) - len(left)))
    return out


def leaks(docs: list[tuple], items: list[tuple], window: int = 10) -> list[tuple]:
    """(doc_id, words, words hit, items found) for (doc_id, text) and (item_id, text)."""
    passages = defaultdict(set)
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            passages[tuple(own[at : at + window])].add(item)
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(p) for p in passages}:
            for at in range(len(own) - size + 1):
                if ids := passages.get(tuple(own[at : at + size])):
                    hit |= {*range(at, at + size)}
                    found |= ids
        out.append((doc, len(own), len(hit), sorted(found, key=lambda i: (i is not None, i or 0))))
    return out


def without_repeated_passages(docs: list[tuple], size: int = 50) -> list[tuple]:
    """(doc_id, bytes, bytes removed, runs removed, bytes left) for (doc_id, text)."""
    texts = [(-(1 << 63) if doc is None else doc, (text or "").encode()) for doc, text in docs]
    first: dict[bytes, int] = {}
    for doc, data in texts:
        for at in range(len(data) - size + 1):
            first[data[at : at + size]] = min(doc, first.get(data[at : at + size], doc))
    out = []
    for (doc_id, _), (doc, data) in zip(docs, texts):
        gone = {k for at in range(len(data) - size + 1) if first[data[at : at + size]] < doc for k in range(at, at + size)}
        runs = sum(k - 1 not in gone for k in gone)
        out.append((doc_id, len(data), len(gone), runs, bytes(b for k, b in enumerate(data) if k not in gone)))
    return out


def fingerprint(text: str | None) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 4]).encode(), 42) for i in range(max(1, len(own) - 3) if own else 0)]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def components(values: dict[int, int], distance: int = 4) -> dict[int, int]:
    """The smallest id that links lead to, for ids with fingerprints."""
    names = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and names[a] > names[b]:
                    names[a], changed = names[b], True
    return names


def quality(text: str | None) -> tuple:
    """(words, characters in words, symbols, repeated lines, words in repeated windows)."""
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    windows = defaultdict(list)
    for at in range(len(own) - 2):
        windows[tuple(own[at : at + 3])].append(at)
    repeated = {k for places in windows.values() if len(places) > 1 for at in places for k in range(at, at + 3)}
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
