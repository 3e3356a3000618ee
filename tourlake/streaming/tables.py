"""Tables that a stream keeps current, one micro-batch at a time.

A micro-batch writes only its own rows, as a run sorted by key.  Eight runs in a row
are merged into a larger one, eight of those into a still larger one, and so on: a row
is written again a few times in all, however large the table grows, and a reader opens
few runs.  A run is named after the micro-batches it holds.  A replayed micro-batch finds
the same earlier runs and writes the same again, so a stop at any point loses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.operators.collections import ARRIVAL_ORDER, latest_per_key

#: Runs that are merged into one.
WAYS = 8
#: Up to so many keys are looked up by a filter that skips all pages of a run without them.
LOOKUP_KEYS = 200


class RunTable:
    """A table at ``path`` whose rows with equal ``sort_by`` are made one by ``combine``.

    ``combine`` turns rows of several runs into rows of one; it must not matter in which
    order or how often rows are combined on the way.
    """

    def __init__(self, path: str, schema: T.StructType, sort_by: Sequence[str], combine: Callable[[DataFrame], DataFrame]):
        self.path, self.schema, self.sort_by, self.combine = path, schema, list(sort_by), combine
        self._made: set[str] = set()
        self._merged: list[tuple[int, str]] = []

    def _runs(self, spark: SparkSession, first: int, last: int | None) -> list[str]:
        """The fewest complete runs that hold micro-batches ``first`` to ``last``."""
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = pattern(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getParent().getName() for status in fs.globStatus(pattern(f"{self.path}/run=*/_SUCCESS")) or []]
        spans = [tuple(map(int, re.findall(r"\d+", name))) for name in names]
        chosen: list[str] = []
        while inside := [(end, -begin) for begin, end in spans if begin >= first and (last is None or end <= last)]:
            end, begin = max(inside)
            chosen.append(f"{self.path}/run={-begin}-{end}")
            last = -begin - 1
        return chosen

    def _rows(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*runs) if runs else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as of the last complete micro-batch, or as it was before micro-batch ``before``."""
        return self.combine(self._rows(spark, self._runs(spark, 0, None if before is None else before - 1)))

    def find(self, keys: DataFrame, before: int) -> DataFrame:
        """The rows with one of ``keys`` (one column) as they were before micro-batch ``before``."""
        spark, key = keys.sparkSession, keys.columns[0]
        rows = self._rows(spark, self._runs(spark, 0, before - 1))
        few = [row[0] for row in keys.limit(LOOKUP_KEYS + 1).collect()]
        if len(few) > LOOKUP_KEYS:
            return self.combine(rows.join(keys, key, "left_semi"))
        spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", LOOKUP_KEYS)
        return self.combine(rows.where(F.col(key).isin(few)))

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = f"{self.path}/run={first}-{last}"
        self.combine(rows).repartitionByRange(*self.sort_by).sortWithinPartitions(*self.sort_by).write.mode("overwrite").parquet(folder)
        self._made.add(folder)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a micro-batch and merge earlier runs where it is time to."""
        spark = rows.sparkSession
        self._write(rows, batch_id, batch_id)
        size = 1
        while (batch_id + 1) % (size * WAYS) == 0:
            size *= WAYS
        if size > 1:
            parts = self._runs(spark, batch_id + 1 - size, batch_id)
            self._write(self._rows(spark, parts), batch_id + 1 - size, batch_id)
            # Only what this object wrote itself is removed, and only once readers had time to finish.
            self._merged += [(batch_id, part) for part in parts if part in self._made]
        for merged_at, part in [m for m in self._merged if m[0] <= batch_id - WAYS]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(part)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._merged.remove((merged_at, part))


def newest_rows(path: str, key: str, fields: T.StructType, columns: Sequence[str]) -> RunTable:
    """A table that keeps the newest row by arrival of every ``key``, whatever micro-batch it comes in."""
    carried = [*ARRIVAL_ORDER, *[c for c in columns if c != key]]
    schema = T.StructType([fields[c] for c in (key, *carried)])
    return RunTable(path, schema, [key], lambda rows: latest_per_key(rows, key, carried))


def row_counts(path: str, fields: T.StructType) -> RunTable:
    """A table with the number ``n`` of rows for each combination of ``fields``, adding up signed changes."""
    names = fields.names
    combine = lambda rows: rows.groupBy(*names).agg(F.sum("n").alias("n")).where("n <> 0")
    return RunTable(path, T.StructType([*fields.fields, T.StructField("n", T.LongType())]), names, combine)


def signed_changes(old: DataFrame, new: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """How ``new`` rows change the number of rows for each combination of ``values``.

    A new row counts once, and the older row that it replaces is taken off again; a row
    that arrives after a newer one changes nothing.
    """
    newest = latest_per_key(old.unionByName(new), key, old.columns)
    value = lambda rows, n: rows.select(*[c.alias(name) for name, c in values.items()], F.lit(n).cast("long").alias("n"))
    return value(newest, 1).unionByName(value(old, -1)).groupBy(*values).agg(F.sum("n").alias("n")).where("n <> 0")
