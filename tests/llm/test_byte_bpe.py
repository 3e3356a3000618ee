"""Encoding and decoding against the tiktoken library on odd texts."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken
from pyspark.errors import PythonException

from tourlake.llm import byte_bpe


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def made_up_texts() -> list:
    """Invented texts, with control strings, rare characters, odd white space and very long runs."""
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\r\n", "'s", "'LL", "é", "the", "ing", "\t", "1", "99", "☃", "Ж", "字", "👩‍🚀", "\x1c", "\xa0", "?!", "</s>", "<|endoftext|>", "Ā", "ǿ"]
    return [None, "", " ", "a" * 30_000, "word " * 20_000, " " * 5_000 + "x"] + ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(300)]


def test_ids_equal_those_of_tiktoken(spark, path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)] + [(0, "twice", "own", "own")] * 2, "doc_id long, text string, ids string, decoded string")
    vocabulary = byte_bpe.read_vocabulary(path)
    encoded = byte_bpe.encode_texts(docs.repartition(3), vocabulary)
    assert encoded.columns == ["doc_id", "text", "decoded", "ids"]
    rows = encoded.collect()
    assert len(rows) == len(texts) + 2
    assert all(r.ids == other.encode_ordinary(r.text or "") for r in rows)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in byte_bpe.decode_ids(encoded, vocabulary).collect())


def test_vocabulary_without_all_bytes_is_refused(tmp_path):
    (tmp_path / "part").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="255 of the 256 bytes"):
        byte_bpe.read_vocabulary(str(tmp_path / "part"))


def test_null_and_unknown_ids(spark, path):
    vocabulary = byte_bpe.read_vocabulary(path)
    rows = spark.createDataFrame([(1, None), (2, []), (3, [0, 1])], "doc_id long, ids array<int>").coalesce(1)
    assert [bytes(r.decoded) for r in byte_bpe.decode_ids(rows, vocabulary).collect()] == [b"", b"", vocabulary.tokens[0] + vocabulary.tokens[1]]
    with pytest.raises(PythonException):
        byte_bpe.decode_ids(spark.createDataFrame([(1, [10_000_000])], "doc_id long, ids array<int>"), vocabulary).collect()


def test_no_texts(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    vocabulary = byte_bpe.read_vocabulary(path)
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(empty, vocabulary), vocabulary).collect() == []
