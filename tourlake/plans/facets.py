"""Facets of the collections: terms counts with remainders and calendar histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourlake.operators.facets import date_histogram, date_histogram_terms, multi_value_terms, terms
from tourlake.plans import inputs
from tourlake.plans.collections_sql import CURRENT_TOURISTS_SQL, CURRENT_TOURS_SQL


def tours_per_country(spark: SparkSession, tables_dir: str, size: int = 20) -> DataFrame:
    """The ``size`` most frequent destination countries of current tours, with the remainder."""
    return terms(inputs.tours(spark, tables_dir, ["country"]), "country", size)


def _terms_sql(cte: str, source: str, field: str, size: int = 20) -> str:
    return f"""WITH{cte},
counts AS (SELECT {field} AS key, count(*) AS doc_count FROM {source} WHERE {field} IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY doc_count DESC, key ASC) AS INTEGER) AS rank FROM counts)
SELECT rank, key, doc_count,
       CAST((SELECT sum(doc_count) FROM counts) - (SELECT sum(doc_count) FROM ranked WHERE rank <= {size}) AS BIGINT)
         AS sum_other_doc_count
FROM ranked WHERE rank <= {size}
"""


TOURS_PER_COUNTRY_SQL = _terms_sql(CURRENT_TOURS_SQL, "current_tours", "country")


def tourist_country_facet(spark: SparkSession, tables_dir: str, size: int = 20) -> DataFrame:
    """The ``size`` most frequent tourist countries of current tourists, with the remainder."""
    return terms(inputs.tourists(spark, tables_dir, ["country"]), "country", size)


TOURIST_COUNTRY_FACET_SQL = _terms_sql(CURRENT_TOURISTS_SQL, "current_tourists", "country")


def services_facet(spark: SparkSession, tables_dir: str, size: int = 20) -> DataFrame:
    """How many current tours include each service (once per tour), top ``size`` with remainder."""
    return multi_value_terms(inputs.tours(spark, tables_dir, ["services"]), "services", size)


SERVICES_FACET_SQL = _terms_sql(
    CURRENT_TOURS_SQL + ",\nservice_values AS (SELECT DISTINCT tour_id, unnest(services) AS service FROM current_tours)",
    "service_values",
    "service",
)


def purchases_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per calendar year of the trip date, empty years included."""
    return date_histogram(inputs.tourists(spark, tables_dir, ["tour_date"]), "tour_date", "year")


def _histogram_sql(unit: str) -> str:
    return f"""WITH{CURRENT_TOURISTS_SQL},
counts AS (SELECT CAST(date_trunc('{unit}', tour_date) AS DATE) AS bucket, count(*) AS doc_count
           FROM current_tourists WHERE tour_date IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 {unit})) AS DATE) AS bucket
          FROM counts)
SELECT s.bucket, coalesce(c.doc_count, 0) AS doc_count FROM spine s LEFT JOIN counts c USING (bucket)
"""


PURCHASES_BY_YEAR_SQL = _histogram_sql("year")


def purchases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per trip day, every empty day between the first and the last filled in."""
    return date_histogram(inputs.tourists(spark, tables_dir, ["tour_date"]), "tour_date", "day")


PURCHASES_BY_DAY_SQL = _histogram_sql("day")


def sales_by_year_country(spark: SparkSession, tables_dir: str, size: int = 20) -> DataFrame:
    """Per calendar year of the trip, the ``size`` most frequent tourist countries with totals."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_date", "country"])
    return date_histogram_terms(tourists, "tour_date", "country", "year", size)


def _histogram_terms_sql(unit: str, size: int) -> str:
    return f"""WITH{CURRENT_TOURISTS_SQL},
pairs AS (SELECT CAST(date_trunc('{unit}', tour_date) AS DATE) AS bucket, country AS key, count(*) AS doc_count
          FROM current_tourists WHERE tour_date IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT bucket, sum(doc_count) AS bucket_doc_count,
                  sum(CASE WHEN key IS NOT NULL THEN doc_count ELSE 0 END) AS non_null FROM pairs GROUP BY 1),
ranked AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY bucket ORDER BY doc_count DESC, key ASC)
                                      AS INTEGER) AS rank FROM pairs WHERE key IS NOT NULL) WHERE rank <= {size}),
kept AS (SELECT bucket, sum(doc_count) AS kept FROM ranked GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 {unit})) AS DATE) AS bucket
          FROM pairs)
SELECT s.bucket, CAST(coalesce(t.bucket_doc_count, 0) AS BIGINT) AS bucket_doc_count, r.key,
       CAST(coalesce(r.doc_count, 0) AS BIGINT) AS doc_count, r.rank,
       CAST(coalesce(t.non_null, 0) - coalesce(k.kept, 0) AS BIGINT) AS sum_other_doc_count
FROM spine s LEFT JOIN totals t USING (bucket) LEFT JOIN ranked r USING (bucket) LEFT JOIN kept k USING (bucket)
"""


SALES_BY_YEAR_COUNTRY_SQL = _histogram_terms_sql("year", 20)


def sales_by_month_country(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """Per calendar month of the trip, the ``size`` most frequent tourist countries with totals."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_date", "country"])
    return date_histogram_terms(tourists, "tour_date", "country", "month", size)


SALES_BY_MONTH_COUNTRY_SQL = _histogram_terms_sql("month", 3)
