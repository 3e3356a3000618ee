"""Exchange files: CSV and JSON documents written in parallel and read back as text.

CSV follows the exchange conventions: a header row, UTF-8, quotes escaped by
doubling, surrounding spaces kept, dates as yyyy-MM-dd.  Reading back keeps
every column as text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace folder ``path`` with ``df`` as multi-part CSV, one file per task."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder or file with a header, every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as the one CSV file ``path``, replacing an earlier file.

    A single file has a single writer, so this is for tables that fit one task.
    The upstream plan stays parallel: ``repartition(1)`` only merges its output.
    The file is staged in a folder of its own next to the target, renamed over
    the target (an atomic replace), and the staging folder is removed.
    """
    spark = df.sparkSession
    staging = f"{path}._staging-{uuid.uuid4().hex[:12]}"
    df.repartition(1).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(staging)
    jvm = spark.sparkContext._jvm
    stage_path, fs = _hadoop_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target, _ = _hadoop_path(spark, path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(parts[0], target, overwrite)
    fs.delete(stage_path, True)


def move_to_new(spark: SparkSession, staged: str, path: str) -> bool:
    """Rename folder ``staged`` to ``path`` if nothing is there yet and both lie in one file system; says whether it did."""
    source, fs = _hadoop_path(spark, staged)
    target, target_fs = _hadoop_path(spark, path)
    if fs.getUri() != target_fs.getUri() or fs.exists(target):
        return False
    fs.mkdirs(target.getParent())
    return fs.rename(source, target)


def refuse_overwriting_inputs(df: DataFrame, target: str) -> None:
    """Fail before writing ``df`` to ``target`` when ``df`` reads from ``target``.

    Overwriting a table that the same plan reads deletes the data before it is
    read; the job must write a new location instead.
    """
    spark = df.sparkSession
    root = _qualified(spark, target)
    uri = spark.sparkContext._jvm.java.net.URI
    # Spark reports inputs as encoded URIs; one file stands for all of its folder.
    for name in {f.rpartition("/")[0]: f for f in df.inputFiles()}.values():
        found = _qualified(spark, uri(name))
        if found == root or found.startswith(root + "/"):
            raise ValueError(f"refusing to overwrite {target}: the job reads it")


def _qualified(spark: SparkSession, path) -> str:
    """The full form of a path or URI, the same however it was written: scheme, authority and decoded path."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")
