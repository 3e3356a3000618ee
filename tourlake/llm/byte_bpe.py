"""Byte-level BPE encoding and decoding with a published vocabulary.

A vocabulary of byte strings and ranks becomes a SentencePiece BPE model: each byte is
written as a letter of its own, and a piece scores higher the lower its rank, so the
model joins pieces in the order of their ranks.  Texts are cut by the vocabulary's split
pattern, and each distinct piece of text is encoded once.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.llm.tokens import small_batches
from tourlake.llm.words import read_rows

#: How the vocabularies of this kind cut a text: contractions, then runs of letters, digits, other characters and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of text whose ids a task remembers, and the longest that it does.
REMEMBERED, REMEMBERED_CHARS = 1 << 18, 48

#: Every byte as a letter: U+0100 stands for 0, U+01FF for 255.
_LETTERS = [chr(0x100 + byte) for byte in range(256)]


class Vocabulary(NamedTuple):
    """``tokens[i]`` has the id ``ids[i]``; ``model`` is the serialised SentencePiece model, whose piece i is token i."""

    tokens: list[bytes]
    ids: list[int]
    model: bytes


def as_letters(data: bytes) -> str:
    """``data`` with each byte written as one letter."""
    return data.decode("latin-1").translate(_LETTERS)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: an integer, a 32-bit float or bytes."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose pieces are ``tokens``, given in the order in which they are joined.

    Texts aren't normalized.  The unknown piece, which every model must have, comes last.
    """
    piece = lambda text, score, kind: _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))
    normal, unknown, bpe = 1, 2, 2
    trainer = _field(3, bpe) + _field(4, len(tokens) + 1)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    pieces = [piece(as_letters(token), float(-rank), normal) for rank, token in enumerate(tokens)]
    return b"".join([*pieces, piece("<unk>", 0.0, unknown), _field(2, trainer), _field(3, normalizer)])


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in file if line.strip()))
    missing = {bytes([b]) for b in range(256)} - {token for _, token in ranked}
    if missing:
        raise ValueError(f"{path} has no token for {len(missing)} of the 256 bytes")
    tokens = [token for _, token in ranked]
    return Vocabulary(tokens, [rank for rank, _ in ranked], sentencepiece_model(tokens))


class Encoder:
    """Encodes texts with one vocabulary, remembering the ids of the pieces of text it has met."""

    def __init__(self, vocabulary: Vocabulary, split: str):
        packed = np.array(vocabulary.ids, np.int32)
        self.ids = [packed[i : i + 1].tobytes() for i in range(len(packed))]
        self.whole = dict(zip(vocabulary.tokens, self.ids))
        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        self.find = regex.compile(split).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of ``pieces``, as bytes of 32-bit numbers that only need to be joined."""
        data = {piece: piece.encode() for piece in pieces}
        # What is a token as a whole stays whole; the model joins the bytes of everything else.
        parts = [piece for piece in pieces if data[piece] not in self.whole]
        self.known.update((piece, self.whole.get(own)) for piece, own in data.items())
        encoded = self.model.encode([as_letters(data[piece]) for piece in parts], num_threads=1) if parts else []
        self.known.update((piece, b"".join([self.ids[i] for i in own])) for piece, own in zip(parts, encoded))

    def __call__(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        pieces = [self.find(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [piece for piece in set(chain.from_iterable(pieces)) if piece not in self.known]
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, own)) for own in pieces]
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                del self.known[piece]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, split: str = SPLIT) -> DataFrame:
    """``docs`` (text, ...) with ``ids``, an array of the text's token ids; an earlier column of that name is replaced.

    All text is ordinary text: there are no special tokens.  A null or empty text has an
    empty array.  All other columns, repeated rows and very long texts stay as they are;
    a text must fit into a task's memory together with its ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c != "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, split)
        for batch in small_batches(batches):
            yield pa.record_batch([*(batch[c] for c in kept), encoder(batch["text"].to_pylist())], [*kept, "ids"])

    return docs.select(kept).mapInArrow(encode, docs.select(kept).schema.add("ids", T.ArrayType(T.IntegerType())))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (ids, ...) with ``decoded``, the bytes that the ids stand for, in place of ``ids``.

    The bytes of whole texts are UTF-8; those of a part may begin or end within a
    character.  Null or empty ids give no bytes, and an unknown id is an error.
    """
    token = dict(zip(vocabulary.ids, vocabulary.tokens))
    shared = encoded.sparkSession.sparkContext.broadcast([token.get(i) for i in range(max(token) + 1)])
    kept = [c for c in encoded.columns if c not in ("ids", "decoded")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            ids = batch["ids"].fill_null([])
            parts = tokens.take(ids.values)
            if parts.null_count:
                raise ValueError("an id isn't in the vocabulary")
            data = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, parts), b"")
            yield pa.record_batch([*(batch[c] for c in kept), data], [*kept, "decoded"])

    return encoded.select(*kept, "ids").mapInArrow(decode, encoded.select(kept).schema.add("decoded", "binary"))


def token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return its number of tokens with digests of both.

    ``vocabulary_path`` names a rank file and defaults to ``byte_bpe_50k.tiktoken`` in the
    folder of the environment variable TOKENIZER_DIR.
    """
    vocabulary = read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(read_rows(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, vocabulary).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
