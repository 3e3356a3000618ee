"""Laws of the building blocks, checked on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tourlake.operators.collections import latest_per_key, upsert
from tourlake.operators.facets import date_histogram, terms

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

docs = st.lists(
    st.tuples(
        st.integers(1, 6),  # key
        st.integers(0, 20),  # loaded_at minute
        st.sampled_from(["f1", "f2", "f3"]),  # src_file
        st.sampled_from(["Грузия", "грузия", "Армения", None]),  # country
    ),
    min_size=0,
    max_size=25,
)

SCHEMA = "k long, loaded_at long, src_file string, country string"


def _expected_latest(rows):
    best = {}
    for k, t, f, c in rows:
        cand = (t, f, c is not None, c or "")
        if k not in best or cand > best[k][0]:
            best[k] = (cand, c)
    return {k: v[1] for k, v in best.items()}


@SETTINGS
@given(rows=docs, split=st.integers(0, 25), partitions=st.integers(1, 4))
def test_upsert_is_batch_and_partition_independent(spark, rows, split, partitions):
    # Rows equal in (loaded_at, src_file) must be copies, as in the feeds.
    seen = {}
    rows = [(k, t, f, seen.setdefault((k, t, f), c)) for k, t, f, c in rows]
    first = spark.createDataFrame(rows[:split], SCHEMA).repartition(partitions)
    second = spark.createDataFrame(rows[split:], SCHEMA)
    merged = upsert(first, second, "k")
    got = {r.k: r.country for r in merged.collect()}
    assert got == _expected_latest(rows)
    again = {r.k: r.country for r in upsert(merged, second, "k").collect()}
    assert again == got
    direct = {r.k: r.country for r in latest_per_key(first.unionByName(second), "k", ["country"]).collect()}
    assert direct == got


@SETTINGS
@given(values=st.lists(st.sampled_from(["a", "b", "c", "d", "e", None]), max_size=40), size=st.integers(1, 6))
def test_terms_counts_plus_remainder_equal_the_non_null_total(spark, values, size):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    rows = terms(df, "k", size).collect()
    non_null = sum(v is not None for v in values)
    if not rows:
        assert non_null == 0
        return
    assert sum(r.doc_count for r in rows) + rows[0].sum_other_doc_count == non_null
    assert len({r.sum_other_doc_count for r in rows}) == 1
    ordered = sorted(rows, key=lambda r: r.rank)
    assert [r.rank for r in ordered] == list(range(1, len(rows) + 1))
    assert all((a.doc_count, b.key) >= (b.doc_count, a.key) for a, b in zip(ordered, ordered[1:]))


@SETTINGS
@given(days=st.lists(st.one_of(st.none(), st.integers(0, 3000)), max_size=30))
def test_histogram_buckets_are_contiguous_and_complete(spark, days):
    start = dt.date(2019, 1, 1)
    dates = [None if d is None else start + dt.timedelta(days=d) for d in days]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    rows = sorted(date_histogram(df, "d", "year").collect(), key=lambda r: r.bucket)
    present = [d for d in dates if d is not None]
    if not present:
        assert rows == []
        return
    years = [r.bucket.year for r in rows]
    assert years == list(range(min(d.year for d in present), max(d.year for d in present) + 1))
    assert sum(r.doc_count for r in rows) == len(present)
