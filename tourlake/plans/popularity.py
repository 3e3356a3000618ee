"""Popularity reports: which tours sell, from the tourists joined to the tours they bought.

A current tourist document is one purchase.  Sales are grouped by the tour's
*name* (tours sharing a name merge; unsold tours do not appear), most sold
first, ties broken by name with a null name last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.functions.validity import in_decimal
from tourlake.operators.ranking import global_row_number, top_k_per_group
from tourlake.operators.relational import sales_by
from tourlake.plans import inputs
from tourlake.plans.collections_sql import BOTH_COLLECTIONS_SQL
from tourlake.session import work_dir


def sales_order() -> list:
    """Most sold first, ties by name ascending with a null name last."""
    return [F.desc("sales_count"), F.asc_nulls_last("name")]


def rank_popularity(sales: DataFrame) -> DataFrame:
    """``rank, name, sales_count`` over all names, 1 for the best seller."""
    return global_row_number(sales, sales_order()).select(F.col("rank").cast("int").alias("rank"), "name", "sales_count")


def popular_tours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: purchases per tour name over the current collections, ranked."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_id"])
    tours = inputs.tours(spark, tables_dir, ["name"])
    return rank_popularity(sales_by(tourists, tours, ["name"]))


POPULAR_TOURS_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, r.name ASC NULLS LAST) AS INTEGER) AS rank,
       r.name AS name, count(*) AS sales_count
FROM current_tourists t JOIN current_tours r ON t.tour_id = r.tour_id
GROUP BY r.name
"""
)


def popular_tours_by_year(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most sold tour names in each calendar year of the trip date."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_id", "tour_date"])
    purchases = tourists.where(F.col("tour_date").isNotNull()).select("tour_id", F.year("tour_date").alias("year"))
    sales = sales_by(purchases, inputs.tours(spark, tables_dir, ["name"]), ["name"], extra_keys=["year"])
    best = top_k_per_group(sales, ["year"], sales_order(), k)
    return best.select(F.col("year").cast("int"), "rank", "name", "sales_count")


POPULAR_TOURS_BY_YEAR_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """,
sales AS (
  SELECT CAST(year(t.tour_date) AS INTEGER) AS year, r.name, count(*) AS sales_count
  FROM current_tourists t JOIN current_tours r ON t.tour_id = r.tour_id
  WHERE t.tour_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT year, rank, name, sales_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY sales_count DESC, name ASC NULLS LAST) AS INTEGER) AS rank
  FROM sales
) WHERE rank <= 5
"""
)


def popular_tours_by_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most sold tour names for each destination country (null country skipped)."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_id"])
    tours = inputs.tours(spark, tables_dir, ["name", "country"]).where(F.col("country").isNotNull())
    sales = sales_by(tourists, tours, ["country", "name"])
    best = top_k_per_group(sales, ["country"], sales_order(), k)
    return best.select("country", "rank", "name", "sales_count")


POPULAR_TOURS_BY_COUNTRY_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """,
sales AS (
  SELECT r.country, r.name, count(*) AS sales_count
  FROM current_tourists t JOIN current_tours r ON t.tour_id = r.tour_id
  WHERE r.country IS NOT NULL
  GROUP BY 1, 2
)
SELECT country, rank, name, sales_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY sales_count DESC, name ASC NULLS LAST) AS INTEGER) AS rank
  FROM sales
) WHERE rank <= 5
"""
)


def tours_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tours that no current tourist document names (an anti join)."""
    # One row for each tour sold: a tour with a large share of all sales is no hot key.
    sold = inputs.tourists(spark, tables_dir, ["tour_id"]).where(F.col("tour_id").isNotNull()).select("tour_id").distinct()
    tours = inputs.tours(spark, tables_dir, ["name", "country"])
    return tours.join(sold, "tour_id", "left_anti").select("tour_id", "name", "country")


TOURS_NEVER_SOLD_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """
SELECT tour_id, name, country FROM current_tours r
WHERE NOT EXISTS (SELECT 1 FROM current_tourists t WHERE t.tour_id = r.tour_id)
"""
)


def dangling_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tourists whose purchase joins no current tour, with the reason."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_id"])
    work_dir(spark)
    # Checkpointed, so that both sides are plain shuffles and a very common tour can be split.
    known = inputs.tours(spark, tables_dir, ["tour_id"]).checkpoint()
    unmatched = tourists.join(known, "tour_id", "left_anti")
    reason = F.when(F.col("tour_id").isNull(), F.lit("missing_tour_id")).otherwise(F.lit("unknown_tour"))
    return unmatched.select("tourist_id", "tour_id", reason.alias("reason"))


DANGLING_PURCHASES_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """
SELECT tourist_id, tour_id,
       CASE WHEN tour_id IS NULL THEN 'missing_tour_id' ELSE 'unknown_tour' END AS reason
FROM current_tourists t
WHERE tour_id IS NULL OR NOT EXISTS (SELECT 1 FROM current_tours r WHERE r.tour_id = t.tour_id)
"""
)


def revenue_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, priced purchases and revenue per trip year and destination country."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_id", "tour_date"])
    purchases = (
        tourists.where(F.col("tour_date").isNotNull() & F.col("tour_id").isNotNull())
        .groupBy(F.year("tour_date").cast("int").alias("year"), "tour_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tours = inputs.tours(spark, tables_dir, ["country", "price"])
    joined = purchases.join(tours, "tour_id")
    return joined.groupBy("year", "country").agg(
        F.sum("n").alias("purchases"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("priced"),
        in_decimal("price", lambda price: F.sum(price * F.col("n"))).alias("revenue"),
    )


REVENUE_BY_COUNTRY_YEAR_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """
SELECT CAST(year(t.tour_date) AS INTEGER) AS year, r.country, count(*) AS purchases,
       count(r.price) AS priced, CAST(sum(CAST(r.price AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM current_tourists t JOIN current_tours r ON t.tour_id = r.tour_id
WHERE t.tour_date IS NOT NULL
GROUP BY 1, 2
"""
)


def country_mismatch_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip year, how often a tourist's country differs from the bought tour's country."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_id", "tour_date", "country"])
    pairs = (
        tourists.where(F.col("tour_date").isNotNull() & F.col("country").isNotNull())
        .groupBy(F.year("tour_date").cast("int").alias("year"), "tour_id", F.col("country").alias("home"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tours = inputs.tours(spark, tables_dir, ["country"]).where(F.col("country").isNotNull())
    joined = pairs.join(tours, "tour_id")
    counts = joined.groupBy("year").agg(
        F.sum("n").alias("compared"),
        F.sum(F.when(F.col("home") != F.col("country"), F.col("n")).otherwise(0)).cast("long").alias("different"),
    )
    return counts.withColumn("share", F.col("different") / F.col("compared"))


COUNTRY_MISMATCH_BY_YEAR_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """
SELECT CAST(year(t.tour_date) AS INTEGER) AS year, count(*) AS compared,
       count(*) FILTER (WHERE t.country <> r.country) AS different,
       (count(*) FILTER (WHERE t.country <> r.country)) / count(*) AS share
FROM current_tourists t JOIN current_tours r ON t.tour_id = r.tour_id
WHERE t.tour_date IS NOT NULL AND t.country IS NOT NULL AND r.country IS NOT NULL
GROUP BY 1
"""
)
