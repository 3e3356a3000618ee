"""The pretrained encoder, loaded from a folder with a tiny model that the test writes."""

from __future__ import annotations

import numpy as np
import pytest

from tourlake.functions.sentence_encoder import SentenceEncoder
from tourlake.operators import vectors as V

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

WORDS = {"[UNK]": 0, "anna": 1, "ivan": 2, "petrov": 3}
TABLE = np.array([[0, 0, 1], [1, 0, 0], [0, 1, 0], [0, 2, 2]], np.float32)


def _field(number: int, value: int | str | bytes) -> bytes:
    """One protobuf field: a small number, or a text or message of less than 16,384 bytes."""
    if isinstance(value, int):
        return bytes([number << 3, value])
    data = value.encode() if isinstance(value, str) else value
    return bytes([number << 3 | 2, len(data) & 127 | 128, len(data) >> 7]) + data


def _tensor(name: str, kind: int) -> bytes:
    """A graph input or output with the dimensions batch and sequence, and for floats the vector length."""
    sizes = [_field(2, "batch"), _field(2, "sequence"), *([_field(1, TABLE.shape[1])] if kind == 1 else [])]
    shape = b"".join(_field(1, size) for size in sizes)
    return _field(1, name) + _field(2, _field(1, _field(1, kind) + _field(2, shape)))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """A made-up model whose hidden state of a token is a row of ``TABLE``."""
    path = tmp_path_factory.mktemp("encoder")
    table = b"".join(_field(1, n) for n in TABLE.shape) + _field(2, 1) + _field(8, "table") + _field(9, TABLE.tobytes())
    gather = _field(1, "table") + _field(1, "input_ids") + _field(2, "states") + _field(4, "Gather")
    graph = _field(1, gather) + _field(2, "tiny") + _field(5, table) + _field(11, _tensor("input_ids", 7)) + _field(12, _tensor("states", 1))
    (path / "model.onnx").write_bytes(_field(1, 8) + _field(7, graph) + _field(8, _field(2, 13)))
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(WORDS, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(path / "tokenizer.json"))
    return str(path)


def _expected(text: str | None) -> np.ndarray:
    total = sum((TABLE[WORDS.get(w, 0)] for w in (text or "").split()), np.zeros(3))
    return total / (np.linalg.norm(total) or 1)


@pytest.mark.parametrize("max_tokens", [512, 2])
def test_embeddings_are_means_of_token_states(spark, folder, max_tokens):
    texts = ["anna petrov", "ivan", "anna ivan petrov somebody anna", "", None, "ivan"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, name string")
    got = V.embed(df, "name", "e", lambda: SentenceEncoder(folder, max_tokens, batch=2), 3).collect()
    assert len(got) == len(texts)
    for row in got:
        np.testing.assert_allclose(row.e, _expected(texts[row.id]), atol=1e-6)
