"""Declared schemas of the raw feeds and stored tables, and their readers.

Every job reads with an explicit schema: no inference pass over the data, and
a column of the wrong type fails the scan instead of silently changing a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOUR_DOCS = T.StructType(
    [
        T.StructField("tour_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("services", T.ArrayType(T.StringType())),
        T.StructField("src_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TOURIST_DOCS = T.StructType(
    [
        T.StructField("tourist_id", T.LongType()),
        T.StructField("tourist_name", T.StringType()),
        T.StructField("tour_date", T.StringType()),
        T.StructField("tour_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("visa_info", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TOURIST_VECTORS = T.StructType(
    [
        T.StructField("tourist_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

GRAPH_NODES = T.StructType(
    [
        T.StructField("node_label", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

BOUGHT_EDGES = T.StructType(
    [
        T.StructField("src_id", T.StringType()),
        T.StructField("dst_id", T.StringType()),
        T.StructField("trip_date", T.StringType()),
    ]
)

DOCUMENT_FILES = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STOP_TERMS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

SCHEMAS = {
    "tour_docs": TOUR_DOCS,
    "tourist_docs": TOURIST_DOCS,
    "tourist_vectors": TOURIST_VECTORS,
    "graph_nodes": GRAPH_NODES,
    "bought_edges": BOUGHT_EDGES,
    "document_files": DOCUMENT_FILES,
    "stop_terms": STOP_TERMS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the agency's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or file) of one raw feed as a stream of new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def create_collection(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create (or recreate) an empty collection table with ``schema`` at ``path``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
