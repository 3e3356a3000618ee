"""Embeddings leave the encoder as one flat column; all other columns pass by unchanged."""

from __future__ import annotations

import numpy as np
from pyspark.util import PythonEvalType

from tourlake.operators.vectors import HashedNgramEncoder, embed


def test_embeddings_are_not_converted_row_by_row(spark):
    df = spark.createDataFrame([(1, "Анна", ["a", None]), (None, None, None), (3, "Анна", [])], "id long, name string, tags array<string>")
    found = embed(df, "name", "vector", lambda: HashedNgramEncoder(8), 8)
    assert f"], {PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF}" in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert [(r.id, r.name, r.tags) for r in rows] == [tuple(r) for r in df.collect()]
    assert rows[0].vector == rows[2].vector and rows[1].vector == [0.0] * 8
    assert abs(np.linalg.norm(rows[0].vector) - 1) < 1e-6
