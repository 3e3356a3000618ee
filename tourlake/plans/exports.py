"""Normalized CSV export of the collections, and the popularity report over it and over SQL views.

The export splits the two collections into three tables with the original
Cyrillic column names: purchases and tourists (one row per current tourist)
and tours (one row per current tour, without description and services).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.plans import inputs
from tourlake.plans.collections_sql import BOTH_COLLECTIONS_SQL
from tourlake.plans.popularity import rank_popularity
from tourlake.session import scratch_path
from tourlake.sources.files import read_csv_text, write_csv, write_single_csv

EXPORT_TABLES = ("purchases", "tourists", "tours")


def _normalized_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three exported tables, columns renamed to the collections' original names."""
    tourists = inputs.tourists(spark, tables_dir, ["tourist_name", "tour_id", "tour_date"])
    tours = inputs.tours(spark, tables_dir, ["name", "country", "price"])
    return {
        "purchases": tourists.select(
            F.col("tourist_id").alias("id_туриста"),
            F.col("tour_id").alias("id_тура"),
            F.col("tour_date").alias("дата_тура"),
        ),
        "tourists": tourists.select(
            F.col("tourist_id").alias("id_туриста"),
            F.col("tourist_name").alias("персональные_данные"),
            F.col("tour_id").alias("id_тура"),
        ),
        "tours": tours.select(
            F.col("tour_id").alias("id_тура"),
            F.col("name").alias("название"),
            F.col("country").alias("страна"),
            F.col("price").alias("стоимость"),
        ),
    }


def export_normalized_csv(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, single_files: bool = True
) -> DataFrame:
    """Write purchases, tourists and tours as CSV folders (and one named file each).

    Returns ``table, rows``: the row count of each written folder, read back.
    """
    out_dir = (out_dir or scratch_path(spark, "export")).rstrip("/")
    tables = _normalized_tables(spark, tables_dir)
    counts = []
    for name in EXPORT_TABLES:
        write_csv(tables[name], f"{out_dir}/{name}")
        if single_files:
            # The one-file copy is read from the folder just written, not recomputed.
            write_single_csv(read_csv_text(spark, f"{out_dir}/{name}"), f"{out_dir}/{name}.csv")
        counts.append(read_csv_text(spark, f"{out_dir}/{name}").agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


EXPORT_NORMALIZED_CSV_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """
SELECT 'purchases' AS "table", count(*) AS rows FROM current_tourists
UNION ALL SELECT 'tourists', count(*) FROM current_tourists
UNION ALL SELECT 'tours', count(*) FROM current_tours
"""
)


def popular_tours_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The popularity report recomputed from the exported CSV, joining on the tour id as text."""
    out_dir = (out_dir or scratch_path(spark, "export")).rstrip("/")
    tables = _normalized_tables(spark, tables_dir)
    for name in ("tourists", "tours"):
        write_csv(tables[name], f"{out_dir}/{name}")
    tourists = read_csv_text(spark, f"{out_dir}/tourists")
    tours = read_csv_text(spark, f"{out_dir}/tours")
    per_tour = (
        tourists.where(F.col("id_тура").isNotNull() & (F.col("id_тура") != ""))
        .groupBy("id_тура")
        .agg(F.count(F.lit(1)).alias("sales_count"))
    )
    sales = (
        per_tour.join(tours.select("id_тура", "название"), "id_тура")
        .groupBy(F.col("название").alias("name"))
        .agg(F.sum("sales_count").alias("sales_count"))
    )
    return rank_popularity(sales)


# Joins the tourists and tours views on id_тура and counts rows per название.
POPULAR_TOURS_BY_NAME_SQL = """
WITH per_tour AS (
  SELECT `id_тура`, count(*) AS n FROM tourists_view WHERE `id_тура` IS NOT NULL GROUP BY `id_тура`
)
SELECT r.`название` AS name, sum(p.n) AS sales_count
FROM per_tour p JOIN tours_view r ON p.`id_тура` = r.`id_тура`
GROUP BY r.`название`
ORDER BY sales_count DESC, name ASC NULLS LAST
"""


def popular_tours_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popularity report as one SQL statement over views with the original column names."""
    tourists = inputs.tourists(spark, tables_dir, ["tourist_name", "tour_date", "tour_id", "country"])
    tours = inputs.tours(spark, tables_dir, ["name", "country", "price"])
    tourists.select(
        F.col("tourist_id").alias("id_туриста"),
        F.col("tourist_name").alias("персональные_данные"),
        F.col("tour_date").alias("дата_тура"),
        F.col("tour_id").alias("id_тура"),
        F.col("country").alias("страна"),
    ).createOrReplaceTempView("tourists_view")
    tours.select(
        F.col("tour_id").alias("id_тура"),
        F.col("name").alias("название"),
        F.col("country").alias("страна"),
        F.col("price").alias("стоимость"),
    ).createOrReplaceTempView("tours_view")
    return rank_popularity(spark.sql(POPULAR_TOURS_BY_NAME_SQL))
