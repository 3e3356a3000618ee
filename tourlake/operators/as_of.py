"""As-of join: attach to every row the version that was in force at its time.

Rows and versions are sorted together by key and time, so the version in force is the
last one passed.  The sort may cut a key that holds a large share of all rows anywhere;
what was in force at a cut is one row for each partition, taken from the partitions
before it.  No row ever meets the other versions of its key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.session import work_dir


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, tie: str, name: str = "version") -> DataFrame:
    """``rows`` with ``name``: the newest of ``versions`` with the same ``key`` whose ``since`` isn't later than ``at``.

    Of versions with equal ``since``, the one greatest by ``tie`` counts.  ``name`` is a
    struct of all columns of ``versions``, null where none was in force yet or where
    ``key`` or ``at`` is null.
    """
    work_dir(rows.sparkSession)
    version = F.struct(*versions.columns)
    events = versions.where(F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_time"), F.lit(False).alias("_is_row"), F.col(tie).alias("_tie"), version.alias("_version")
    ).unionByName(
        rows.select(F.col(key).alias("_key"), F.col(at).alias("_time"), F.lit(True).alias("_is_row"), F.struct(*rows.columns).alias("_row")), allowMissingColumns=True
    )
    order = ["_key", "_time", "_is_row", "_tie"]
    in_order = events.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    lasts = in_order.where("NOT _is_row").groupBy("_part").agg(F.max(F.struct(*order)).alias("o"), F.max_by("_version", F.struct(*order)).alias("_version"))
    # One version for each partition that has any.
    ends = lasts.select("_part", F.col("o._key").alias("_key"), "_version").orderBy("_part").toArrow().combine_chunks()
    parts = ends["_part"].to_numpy()

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            keys, found = batch["_key"], batch["_version"]
            if held is None:
                before = int(np.searchsorted(parts, batch["_part"][0].as_py())) - 1
                held = [ends[c].slice(before, 1).combine_chunks().cast(t) if before >= 0 else pa.nulls(1, t) for c, t in (("_key", keys.type), ("_version", found.type))]
            keys, found = pa.concat_arrays([held[0], keys]), pa.concat_arrays([held[1], found])
            is_row = np.concatenate([[False], batch["_is_row"].to_numpy(zero_copy_only=False)])
            last = np.maximum.accumulate(np.where(is_row, 0, np.arange(len(is_row))))
            held = [keys.slice(last[-1], 1), found.slice(last[-1], 1)]
            own = np.flatnonzero(is_row)
            last = pa.array(last[own])
            timed = pc.is_valid(batch["_time"].take(pa.array(own - 1)))
            same = pc.and_(pc.fill_null(pc.equal(keys.take(last), keys.take(pa.array(own))), False), timed)
            yield pa.record_batch({"_row": batch["_row"].take(pa.array(own - 1)), name: found.take(pc.if_else(same, last, None))})

    schema = in_order.select("_row", F.col("_version").alias(name)).schema
    return in_order.mapInArrow(carry, schema).select("_row.*", name)
