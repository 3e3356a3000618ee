"""Ordering, ranking and top-k without funnelling unbounded data through one task.

* ``top_k``: ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each
  task keeps its own k best rows and only those reach the final merge.  The
  rank is then numbered over the k survivors.
* ``top_k_per_group``: ``row_number`` over a window partitioned by the group;
  Spark inserts a ``WindowGroupLimit`` below the shuffle, so each task forwards
  at most k rows per group.
* ``global_row_number``: a rank over a whole table (no limit).  The table is
  range-partitioned and sorted, every row records its partition and position,
  and the rank is the position plus the sizes of all earlier partitions.  Only
  one row per partition is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Per distinct value of ``group``, the first ``k`` rows by ``order``, ranked 1..k."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("int")).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of ``df`` 1..n by ``order`` (which must be a total order).

    The sorted table is checkpointed to the shared work folder, so the recorded
    partition positions stay fixed however later stages are re-planned or retried.
    """
    from tourlake.session import work_dir

    work_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_row_id", _POSITION_BITS)
    position = F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a bounded table, safe to number globally and broadcast.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    rank = (F.col("_offset") + position + 1).alias(rank_col)
    return ranked.select(*[c for c in df.columns], rank)
