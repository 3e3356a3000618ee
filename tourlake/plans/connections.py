"""What purchases say about people and tours: chains between tourists, groups of tours, orders of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.operators import graph as G
from tourlake.operators.communities import find_communities
from tourlake.operators.paths import shortest_path
from tourlake.operators.sequences import typical_sequences
from tourlake.session import work_dir
from tourlake.sources.tables import read_table


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The nodes of the stored graph, and its edges from a Tourist to a Tour."""
    nodes = read_table(spark, tables_dir, "graph_nodes")
    return nodes, G.matched_edges(nodes, read_table(spark, tables_dir, "bought_edges"))


def tourist_connection(spark: SparkSession, tables_dir: str, from_id: str | None = None, to_id: str | None = None) -> DataFrame:
    """The shortest chain of shared tours between two tourists: ``step, node_label, node_id, name``.

    By default between the first and the last buyer by id.  No rows if nothing connects them
    or one of them isn't in the graph.
    """
    work_dir(spark)
    nodes, edges = _graph(spark, tables_dir)
    if from_id is None or to_id is None:
        first, last = edges.agg(F.min("src_id"), F.max("src_id")).first()
        from_id, to_id = first if from_id is None else from_id, last if to_id is None else to_id
    known = G.nodes_of(nodes, G.TOURIST).where(F.col("node_id").isin(from_id, to_id)).select("node_id").distinct().count()
    path = shortest_path(edges, from_id, to_id) if known == len({from_id, to_id}) and from_id is not None else []
    steps = spark.createDataFrame([(i, *node) for i, node in enumerate(path)], "step int, node_label string, node_id string")
    # A path has a handful of nodes, so only theirs are read.
    named = nodes.where(F.col("node_id").isin([v for _, v in path])).select("node_label", "node_id", "name").distinct()
    return steps.join(named, ["node_label", "node_id"]).select("step", "node_label", "node_id", "name")


def tour_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of tours that share a public, with their buyers: ``node_label, node_id, name, community, modularity``.

    Every purchase links a tourist and a tour once.
    """
    work_dir(spark)
    nodes, edges = _graph(spark, tables_dir)
    key = lambda label, v: F.concat(F.lit(f"{label}:"), v)
    links = edges.groupBy(key(G.TOURIST, F.col("src_id")).alias("a"), key(G.TOUR, F.col("dst_id")).alias("b")).agg(F.count(F.lit(1)).alias("w"))
    found, modularity = find_communities(links)
    named = nodes.select("node_label", "node_id", "name", F.concat_ws(":", "node_label", "node_id").alias("v")).distinct()
    return named.join(found, "v").select("node_label", "node_id", "name", F.col("c").alias("community"), F.lit(modularity).alias("modularity"))


def trip_sequences(spark: SparkSession, tables_dir: str, least_share: float = 1 / 200) -> DataFrame:
    """The orders in which tourists typically visit countries, and how many followed each: ``sequence, tourists``."""
    nodes, edges = _graph(spark, tables_dir)
    countries = G.nodes_of(nodes, G.TOUR).where("country IS NOT NULL").select(F.col("node_id").alias("dst_id"), "country").distinct()
    trips = edges.join(countries, "dst_id").select("src_id", "trip_date", "country")
    return typical_sequences(trips, "src_id", "trip_date", "country", least_share).withColumnRenamed("followers", "tourists")
