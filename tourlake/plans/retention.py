"""Forgetting tourists whose last trip lies too far back, in every store at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.functions.validity import iso_date
from tourlake.operators import graph as G
from tourlake.session import scratch_path, stored
from tourlake.sources.files import refuse_overwriting_inputs
from tourlake.sources.tables import read_table, table_path


def expire_tourist_data(spark: SparkSession, tables_dir: str, before: str = "2021-01-01", out_dir: str | None = None) -> DataFrame:
    """Tourists all of whose documents and purchases are of trips before ``before``, and what was removed of each.

    Writes ``tourist_docs``, ``tourist_vectors``, ``graph_nodes`` and ``bought_edges`` without
    them under ``out_dir``; the tables they come from stay as they are, so running the job again after
    a failure writes all four anew.  A record without a readable date keeps its tourist.
    """
    out = (out_dir or scratch_path(spark, "kept-tourists")).rstrip("/")
    docs, vectors, nodes, edges = (read_table(spark, tables_dir, t) for t in ("tourist_docs", "tourist_vectors", "graph_nodes", "bought_edges"))
    person = F.col("tourist_id").cast("string").alias("person")
    records = docs.select(person, iso_date("tour_date").alias("trip"), "src_file", F.lit(0).alias("edge")).distinct().unionByName(
        edges.select(F.col("src_id").alias("person"), iso_date("trip_date").alias("trip"), F.lit(None).cast("string").alias("src_file"), F.lit(1).alias("edge"))
    )
    past = F.coalesce(F.col("trip") < F.lit(before).cast("date"), F.lit(False))
    history = records.groupBy("person").agg(
        F.max("trip").alias("last_trip"), F.count_distinct("src_file").alias("documents"), F.sum("edge").alias("edges"), F.every(past).alias("expired")
    )
    known = lambda rows, name: rows.distinct().withColumn(name, F.lit(True))
    gone = history.where("expired").drop("expired")
    gone = gone.join(known(vectors.select(person), "had_vector"), "person", "left").join(known(G.nodes_of(nodes, G.TOURIST).select(F.col("node_id").alias("person")), "had_node"), "person", "left")
    gone = stored(gone.na.fill(False, ["had_vector", "had_node"]), "expired-tourists")
    ids = gone.select(F.col("person").alias("_person"))
    without = lambda rows, own: rows.join(ids, own == F.col("_person"), "left_anti")
    kept = {
        "tourist_docs": without(docs, F.col("tourist_id").cast("string")), "tourist_vectors": without(vectors, F.col("tourist_id").cast("string")),
        "graph_nodes": without(nodes, F.when(F.col("node_label") == G.TOURIST, F.col("node_id"))), "bought_edges": without(edges, F.col("src_id")),
    }
    for name, rows in kept.items():
        refuse_overwriting_inputs(rows, table_path(out, name))
        rows.write.mode("overwrite").parquet(table_path(out, name))
    return gone.select(F.col("person").alias("tourist_id"), "last_trip", "documents", "edges", "had_vector", "had_node")


EXPIRE_TOURIST_DATA_SQL = r"""
WITH records AS (
  SELECT CAST(tourist_id AS VARCHAR) AS tourist_id, src_file, 0 AS edge,
         CASE WHEN regexp_full_match(tour_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(tour_date, '%Y-%m-%d') AS DATE) END AS trip
  FROM tourist_docs
  UNION ALL
  SELECT src_id, NULL, 1, CASE WHEN regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trip_date, '%Y-%m-%d') AS DATE) END
  FROM bought_edges
)
SELECT tourist_id, max(trip) AS last_trip, count(DISTINCT src_file) AS documents, CAST(sum(edge) AS BIGINT) AS edges,
       tourist_id IN (SELECT CAST(tourist_id AS VARCHAR) FROM tourist_vectors) AS had_vector,
       tourist_id IN (SELECT node_id FROM graph_nodes WHERE node_label = 'Tourist') AS had_node
FROM records GROUP BY tourist_id HAVING bool_and(coalesce(trip < DATE '2021-01-01', false))
"""
