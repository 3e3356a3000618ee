"""Join-based reports: sales per tour property, lookups with defaults, anti joins.

Purchases are skewed (one tour can hold a large share of all sales), so sales
are always counted per tour id first.  That aggregate pre-combines in every
task, and the join that follows sees one row per tour on each side instead of
one row per purchase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_per_tour(purchases: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Purchases counted per ``tour_id`` (and ``extra_keys``); null tour ids drop out."""
    return (
        purchases.where(F.col("tour_id").isNotNull())
        .groupBy(*extra_keys, "tour_id")
        .agg(F.count(F.lit(1)).alias("sales_count"))
    )


def sales_by(purchases: DataFrame, tours: DataFrame, by: Sequence[str], extra_keys: Sequence[str] = ()) -> DataFrame:
    """Purchases per ``extra_keys`` and the tour columns ``by``; unknown tours drop out.

    Tours with equal ``by`` values merge, and a null value is a group of its own.
    """
    return named_sales(sales_per_tour(purchases, extra_keys), tours, by, extra_keys)


def named_sales(per_tour: DataFrame, tours: DataFrame, by: Sequence[str], extra_keys: Sequence[str] = ()) -> DataFrame:
    """``sales_by`` of purchases already counted per ``tour_id`` (and ``extra_keys``) as ``sales_count``."""
    joined = per_tour.join(tours.select("tour_id", *by), "tour_id")
    return joined.groupBy(*extra_keys, *by).agg(F.sum("sales_count").alias("sales_count"))


def label_with_default(ids: DataFrame, labels: DataFrame, key: str, label: str, default: str = "N/A") -> DataFrame:
    """``ids`` with ``labels.label`` attached; a missing, null or empty label becomes ``default``."""
    joined = ids.join(labels.select(key, F.col(label).alias("_label")), key, "left")
    return joined.withColumn(label, F.coalesce(F.nullif(F.col("_label"), F.lit("")), F.lit(default))).drop("_label")
