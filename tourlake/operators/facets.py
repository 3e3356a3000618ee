"""Facets: terms counts with a remainder, calendar histograms, and both nested.

These follow the search engine's bucket aggregations: a terms facet counts
documents per exact value (a document once per distinct value), skips missing
values, orders by count descending then value ascending, keeps ``size`` values
and reports how many documents the cut values held.  A date histogram emits
every bucket between the first and the last, empty ones included.

All counting is ``groupBy(...).count()``, which pre-aggregates in every task
before the shuffle.  The bucket spine is generated from the min and max bucket,
so its size is bounded by the date range, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlake.functions.dates import bucket_start, interval
from tourlake.operators.ranking import top_k, top_k_per_group


def terms(df: DataFrame, field: str, size: int = 20, key_col: str = "key") -> DataFrame:
    """Top ``size`` values of ``field`` as ``rank, key, doc_count, sum_other_doc_count``.

    ``df`` has one row per document and value (already distinct per document).
    """
    counts = df.where(F.col(field).isNotNull()).groupBy(F.col(field).alias(key_col)).agg(
        F.count(F.lit(1)).alias("doc_count")
    )
    return top_terms(counts, size, key_col)


def top_terms(counts: DataFrame, size: int = 20, key_col: str = "key") -> DataFrame:
    """The terms facet of pre-aggregated ``key, doc_count`` rows (null keys must be removed)."""
    total = counts.agg(F.coalesce(F.sum("doc_count"), F.lit(0))).scalar()
    best = top_k(counts, [F.desc("doc_count"), F.asc(key_col)], size)
    kept = F.sum("doc_count").over(Window.partitionBy())
    return best.select(
        "rank",
        key_col,
        "doc_count",
        (total - kept).cast("long").alias("sum_other_doc_count"),
    )


def multi_value_terms(df: DataFrame, values: str, size: int = 20, key_col: str = "key") -> DataFrame:
    """Terms facet of an array column: a document counts once per distinct non-null element."""
    exploded = df.select(F.explode(F.array_distinct(F.col(values))).alias("_value"))
    return terms(exploded, "_value", size, key_col)


def _spine(buckets: DataFrame, unit: str) -> DataFrame:
    """Every bucket from the least to the greatest of ``buckets.bucket``."""
    bounds = buckets.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", interval(unit))).alias("bucket")
    )


def date_histogram(df: DataFrame, date_col: str, unit: str = "year") -> DataFrame:
    """Documents per calendar bucket of ``date_col``, as ``bucket, doc_count``, gaps filled."""
    counts = (
        df.where(F.col(date_col).isNotNull())
        .groupBy(bucket_start(F.col(date_col), unit).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    return _spine(counts, unit).join(counts, "bucket", "left").select(
        "bucket", F.coalesce("doc_count", F.lit(0)).alias("doc_count")
    )


def date_histogram_terms(df: DataFrame, date_col: str, field: str, unit: str = "year", size: int = 20) -> DataFrame:
    """A terms facet of ``field`` inside every calendar bucket of ``date_col``.

    Rows: ``bucket, bucket_doc_count, key, doc_count, rank, sum_other_doc_count``.
    The bucket total counts documents with a null ``field`` too; the remainder
    counts only non-null values that were cut.  A bucket without any non-null
    value is one row with a null key and rank and ``doc_count`` 0.
    """
    pairs = (
        df.where(F.col(date_col).isNotNull())
        .groupBy(bucket_start(F.col(date_col), unit).alias("bucket"), F.col(field).alias("key"))
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    return histogram_terms(pairs, unit, size)


def histogram_terms(pairs: DataFrame, unit: str = "year", size: int = 20) -> DataFrame:
    """``date_histogram_terms`` of documents already counted by ``bucket, key`` (a null key included)."""
    totals = pairs.groupBy("bucket").agg(
        F.sum("doc_count").alias("bucket_doc_count"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("doc_count")).otherwise(0)).alias("_non_null"),
    )
    best = top_k_per_group(pairs.where(F.col("key").isNotNull()), ["bucket"], [F.desc("doc_count"), F.asc("key")], size)
    best = best.withColumn("_kept", F.sum("doc_count").over(Window.partitionBy("bucket")))
    rows = _spine(totals, unit).join(totals, "bucket", "left").join(best, "bucket", "left")
    return rows.select(
        "bucket",
        F.coalesce("bucket_doc_count", F.lit(0)).cast("long").alias("bucket_doc_count"),
        "key",
        F.coalesce("doc_count", F.lit(0)).cast("long").alias("doc_count"),
        "rank",
        (F.coalesce("_non_null", F.lit(0)) - F.coalesce("_kept", F.lit(0))).cast("long").alias("sum_other_doc_count"),
    )
