"""Vector expressions: exact Euclidean distance between array columns, in double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def l2_distance(a: Column, b: Column) -> Column:
    """sqrt(sum((a_i - b_i)^2)) computed in double; null if either side is null.

    Vectors of unequal length raise an error rather than being silently cut.
    """
    squared = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), F.lit(2.0)))
    total = F.aggregate(squared, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(
        a.isNotNull() & b.isNotNull() & (F.size(a) != F.size(b)),
        F.raise_error(F.lit("vectors of unequal length")).cast("double"),
    ).otherwise(F.sqrt(total))
