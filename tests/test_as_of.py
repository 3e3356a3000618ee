"""The as-of join against a plain search, on made-up prices with one very common key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tourlake.operators.as_of import join_as_of


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_rows_get_the_version_in_force(spark, batch):
    pick = random.Random(8)
    day = lambda n: None if n is None else datetime(2022, 1, 1) + timedelta(days=n)
    # Key 1 holds half of all rows; key 5 has no version, and key 1 has hardly any.
    key = lambda: pick.choice([1, 1, 1, 1, 2, 3, 4, 5, None])
    rows = [(i, key(), pick.choice([None, *range(40)])) for i in range(900)]
    versions = [(1, 20, "a"), (1, 20, "b"), (None, 3, "c"), (2, None, "d")] + [(pick.choice([2, 3, 4]), pick.randrange(40), f"v{i:03d}") for i in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = join_as_of(
            spark.createDataFrame([(i, k, day(t)) for i, k, t in rows], "id long, k int, at timestamp"),
            spark.createDataFrame([(k, day(t), f) for k, t, f in versions], "k int, since timestamp, file string"),
            "k", "at", "since", "file",
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    in_force = lambda k, t: max(((s, f) for own, s, f in versions if own == k and s is not None and s <= t), default=(None, None))[1] if k and t is not None else None
    assert {r.id: r.version and r.version.file for r in got} == {i: in_force(k, t) for i, k, t in rows}
    assert len(got) == len(rows) and {r.version.k for r in got if r.version} == {1, 2, 3, 4}


def test_no_versions_and_no_rows(spark):
    rows = spark.createDataFrame([(1, datetime(2022, 1, 1))], "k int, at timestamp")
    versions = rows.withColumnRenamed("at", "since").selectExpr("k", "since", "'f' AS file")
    assert [r.version for r in join_as_of(rows, versions.limit(0), "k", "at", "since", "file").collect()] == [None]
    assert join_as_of(rows.limit(0), versions, "k", "at", "since", "file").collect() == []
