"""A pretrained sentence encoder read from a model folder."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd


class SentenceEncoder:
    """Embeds texts with the transformer in ``folder``: ``model.onnx`` and its ``tokenizer.json``.

    A text's embedding is the mean of its tokens' last hidden states, scaled to length 1.
    Texts beyond ``max_tokens`` are read in pieces of that size and their tokens averaged
    together; a text without tokens, like a null one, gets zeros.  ``onnxruntime`` and
    ``tokenizers`` must be installed, and every executor must be able to read the folder.
    """

    def __init__(self, folder: str, max_tokens: int = 512, batch: int = 64):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Spark already runs one task on each core.
        options.intra_op_num_threads = 1
        self.model = onnxruntime.InferenceSession(os.path.join(folder, "model.onnx"), options, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, "tokenizer.json"))
        self.tokenizer.enable_truncation(max_tokens)
        self.tokenizer.no_padding()
        self.inputs = {i.name for i in self.model.get_inputs()}
        self.dim = self.model.get_outputs()[0].shape[-1]
        self.batch = batch

    def __call__(self, texts: pd.Series) -> np.ndarray:
        whole = self.tokenizer.encode_batch(["" if pd.isna(t) else t for t in texts])
        pieces = [(row, piece.ids) for row, first in enumerate(whole) for piece in (first, *first.overflowing) if piece.ids]
        # Pieces of similar length share a batch, which keeps padding short.
        pieces.sort(key=lambda p: len(p[1]))
        sums = np.zeros((len(texts), self.dim))
        for start in range(0, len(pieces), self.batch):
            rows, ids = zip(*pieces[start : start + self.batch])
            mask = np.arange(max(map(len, ids))) < np.array([[len(i)] for i in ids])
            tokens = np.zeros(mask.shape, np.int64)
            tokens[mask] = np.concatenate(ids)
            known = {"input_ids": tokens, "attention_mask": mask.astype(np.int64), "token_type_ids": np.zeros_like(tokens)}
            states = self.model.run(None, {name: known[name] for name in self.inputs})[0]
            np.add.at(sums, list(rows), (states * mask[:, :, None]).sum(1))
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return np.divide(sums, norms, out=np.zeros_like(sums), where=norms > 0).astype(np.float32)
