"""Shared plumbing of the streaming jobs: sources, micro-batch logs, running to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tourlake.sources.tables import stream_table


def feed_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching the files of feed ``name`` in a folder of tables.

    The file source watches what the pattern matches, whether the table is one
    Parquet file or a folder of them.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_feed(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed at ``source`` as a stream with its declared schema."""
    return stream_table(spark, source, name, max_files_per_trigger)


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    A replayed batch overwrites its own folder, which makes the sink idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batches written by ``batch_log_writer`` (empty with ``schema`` if none yet)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def run_to_completion(writer: DataStreamWriter, checkpoint: str, once: bool = True):
    """Start a query with its checkpoint; with ``once`` consume what has landed and wait."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
