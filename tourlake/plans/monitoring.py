"""Cheap monitoring reports over the whole raw tourist feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.operators.ranking import top_k
from tourlake.sources.tables import read_table


def approx_distinct_tourists_per_country(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tourists per country over all raw rows (HyperLogLog++).

    Each task keeps one small sketch per country and only sketches are shuffled,
    so repeated rows cost nothing and memory does not grow with the data.  With
    ``rsd`` 0.01 the relative standard error is 1%.
    """
    docs = read_table(spark, tables_dir, "tourist_docs").where(F.col("country").isNotNull())
    return docs.groupBy("country").agg(F.approx_count_distinct("tourist_id", rsd).alias("tourists"))


APPROX_DISTINCT_TOURISTS_PER_COUNTRY_SQL = """
SELECT country, count(DISTINCT tourist_id) AS tourists FROM tourist_docs WHERE country IS NOT NULL GROUP BY country
"""


def approx_top_tours(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most purchased tours in one pass over the raw feed, with their counts.

    Counting per tour pre-aggregates inside every task, so the shuffle carries
    at most one row per tour and task; a heavy-hitter sketch would save nothing
    over that, and the counts come out exact (an estimate with zero error).
    """
    docs = read_table(spark, tables_dir, "tourist_docs").where(F.col("tour_id").isNotNull())
    counts = docs.groupBy("tour_id").agg(F.count(F.lit(1)).alias("estimate"))
    return top_k(counts, [F.desc("estimate"), F.asc("tour_id")], k).select("tour_id", "estimate")


APPROX_TOP_TOURS_SQL = """
SELECT tour_id, count(*) AS estimate FROM tourist_docs WHERE tour_id IS NOT NULL
GROUP BY tour_id ORDER BY estimate DESC, tour_id LIMIT 20
"""
