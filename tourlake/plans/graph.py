"""Graph jobs: import the collections into the tourist-tour graph, and query the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.operators import graph as G
from tourlake.operators.ranking import top_k
from tourlake.operators.recommendations import recommend_tours
from tourlake.plans import inputs
from tourlake.plans.collections_sql import BOTH_COLLECTIONS_SQL, CURRENT_TOURISTS_SQL, CURRENT_TOURS_SQL
from tourlake.session import scratch_path, work_dir
from tourlake.sources.files import refuse_overwriting_inputs
from tourlake.sources.tables import read_table


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "graph_nodes"), read_table(spark, tables_dir, "bought_edges")


def graph_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tourist, purchase edge and tour of the pattern (Tourist)-[BOUGHT]->(Tour)."""
    return G.triplets(*_graph(spark, tables_dir))


GRAPH_TRIPLETS_SQL = """
SELECT e.src_id, s.name AS tourist_name, e.trip_date, e.dst_id, d.name AS tour_name, d.country AS tour_country,
       d.price AS tour_price, d.rating AS tour_rating
FROM bought_edges e
JOIN graph_nodes s ON s.node_label = 'Tourist' AND s.node_id = e.src_id
JOIN graph_nodes d ON d.node_label = 'Tour' AND d.node_id = e.dst_id
"""


def graph_popular_tours(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` tour names with the most purchase edges in the stored graph."""
    sales = G.in_degree_by_property(*_graph(spark, tables_dir), "name")
    best = top_k(sales, [F.desc("edges"), F.asc_nulls_last("value")], k)
    return best.select("rank", F.col("value").alias("tour"), F.col("edges").alias("sales"))


GRAPH_POPULAR_TOURS_SQL = """
WITH sales AS (
  SELECT d.name AS tour, count(*) AS sales
  FROM bought_edges e
  JOIN graph_nodes s ON s.node_label = 'Tourist' AND s.node_id = e.src_id
  JOIN graph_nodes d ON d.node_label = 'Tour' AND d.node_id = e.dst_id
  GROUP BY d.name
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, tour ASC NULLS LAST) AS INTEGER) AS rank, tour, sales FROM sales
) WHERE rank <= 5
"""


def graph_tourist_degree(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tourists with the most purchase edges, with their names and distinct tours."""
    nodes, edges = _graph(spark, tables_dir)
    best = top_k(G.out_degrees(nodes, edges), [F.desc("trips"), F.asc("src_id")], k)
    names = G.nodes_of(nodes, G.TOURIST).select(F.col("node_id").alias("src_id"), "name")
    # The k best are a bounded table, so the name lookup broadcasts them.
    return names.join(F.broadcast(best), "src_id").select("rank", "src_id", "name", "trips", "tours")


GRAPH_TOURIST_DEGREE_SQL = """
WITH deg AS (
  SELECT e.src_id, count(*) AS trips, count(DISTINCT e.dst_id) AS tours
  FROM bought_edges e
  JOIN graph_nodes s ON s.node_label = 'Tourist' AND s.node_id = e.src_id
  JOIN graph_nodes d ON d.node_label = 'Tour' AND d.node_id = e.dst_id
  GROUP BY e.src_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, src_id ASC) AS INTEGER) AS rank, * FROM deg
)
SELECT r.rank, r.src_id, s.name, r.trips, r.tours
FROM ranked r JOIN graph_nodes s ON s.node_label = 'Tourist' AND s.node_id = r.src_id
WHERE r.rank <= 10
"""


def _tour_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tours = inputs.tours(spark, tables_dir, ["name", "country", "price"])
    return tours.select(F.col("tour_id").cast("string").alias("node_id"), "name", "country", "price")


def _tourist_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tourists = inputs.tourists(spark, tables_dir, ["tourist_name"])
    return tourists.select(F.col("tourist_id").cast("string").alias("node_id"), F.col("tourist_name").alias("name"))


def _merged_tour_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tour nodes after upserting the current tours (name, country and price overwritten)."""
    old = G.nodes_of(read_table(spark, tables_dir, "graph_nodes"), G.TOUR).drop("node_label")
    return G.merge_nodes(old, _tour_rows(spark, tables_dir), "node_id", ["name", "country", "price"])


def merge_tour_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert Tour nodes from the tours collection; ``rating`` and unmatched nodes are kept."""
    return _merged_tour_nodes(spark, tables_dir).select("node_id", "name", "country", "price", "rating")


def _merged_tourist_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tourist nodes after upserting the current tourists (name overwritten)."""
    old = G.nodes_of(read_table(spark, tables_dir, "graph_nodes"), G.TOURIST).drop("node_label")
    return G.merge_nodes(old, _tourist_rows(spark, tables_dir), "node_id", ["name"])


def merge_tourist_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert Tourist nodes from the tourists collection, setting their names."""
    return _merged_tourist_nodes(spark, tables_dir).select("node_id", "name")


def _purchase_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate edge per current tourist: tourist id, tour id and trip date, as text."""
    tourists = inputs.tourists(spark, tables_dir, ["tour_id", "tour_date"])
    return tourists.where(F.col("tour_id").isNotNull()).select(
        F.col("tourist_id").cast("string").alias("src_id"),
        F.col("tour_id").cast("string").alias("dst_id"),
        F.date_format("tour_date", "yyyy-MM-dd").alias("trip_date"),
    )


def _known_tours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of Tour nodes of the stored graph or of current tours."""
    old = G.nodes_of(read_table(spark, tables_dir, "graph_nodes"), G.TOUR).select(F.col("node_id").alias("dst_id"))
    new = _tour_rows(spark, tables_dir).select(F.col("node_id").alias("dst_id"))
    return old.unionByName(new)


def merge_bought_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add each current purchase as an edge unless it exists or its tour is missing."""
    fresh = _purchase_edges(spark, tables_dir).where(F.col("trip_date").isNotNull())
    kept = fresh.join(_known_tours(spark, tables_dir), "dst_id", "left_semi")
    return G.merge_edges(read_table(spark, tables_dir, "bought_edges"), kept.select("src_id", "dst_id", "trip_date"))


def _merge_edges_sql() -> str:
    return (
        "WITH"
        + BOTH_COLLECTIONS_SQL
        + """,
fresh AS (
  SELECT CAST(tourist_id AS VARCHAR) AS src_id, CAST(tour_id AS VARCHAR) AS dst_id,
         strftime(tour_date, '%Y-%m-%d') AS trip_date
  FROM current_tourists WHERE tour_id IS NOT NULL AND tour_date IS NOT NULL
),
known AS (
  SELECT node_id AS dst_id FROM graph_nodes WHERE node_label = 'Tour'
  UNION SELECT CAST(tour_id AS VARCHAR) FROM current_tours
)
SELECT src_id, dst_id, trip_date FROM bought_edges
UNION
SELECT src_id, dst_id, trip_date FROM fresh WHERE dst_id IN (SELECT dst_id FROM known)
"""
    )


MERGE_BOUGHT_EDGES_SQL = _merge_edges_sql()
GRAPH_IMPORT_SQL = _merge_edges_sql()

MERGE_TOUR_NODES_SQL = (
    "WITH"
    + CURRENT_TOURS_SQL
    + """,
old AS (SELECT * FROM graph_nodes WHERE node_label = 'Tour'),
new AS (SELECT CAST(tour_id AS VARCHAR) AS node_id, name, country, price FROM current_tours)
SELECT coalesce(n.node_id, o.node_id) AS node_id,
       CASE WHEN n.node_id IS NOT NULL THEN n.name ELSE o.name END AS name,
       CASE WHEN n.node_id IS NOT NULL THEN n.country ELSE o.country END AS country,
       CASE WHEN n.node_id IS NOT NULL THEN n.price ELSE o.price END AS price,
       o.rating AS rating
FROM old o FULL OUTER JOIN new n ON o.node_id = n.node_id
"""
)

MERGE_TOURIST_NODES_SQL = (
    "WITH"
    + CURRENT_TOURISTS_SQL
    + """,
old AS (SELECT * FROM graph_nodes WHERE node_label = 'Tourist'),
new AS (SELECT CAST(tourist_id AS VARCHAR) AS node_id, tourist_name AS name FROM current_tourists)
SELECT coalesce(n.node_id, o.node_id) AS node_id,
       CASE WHEN n.node_id IS NOT NULL THEN n.name ELSE o.name END AS name
FROM old o FULL OUTER JOIN new n ON o.node_id = n.node_id
"""
)


def graph_import(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, undated: str = "quarantine"
) -> DataFrame:
    """Import tours, tourists and purchases into the stored graph; rerunning changes nothing.

    Tour nodes are merged first, then Tourist nodes, then edges.  A purchase
    whose Tourist or Tour node is missing is dropped.  A purchase with both ends
    but no trip date cannot become an edge: with ``undated="fail"`` the job
    fails before anything is written; with ``undated="quarantine"`` such
    purchases are written to ``undated_purchases.parquet`` for review instead.
    The merged node and edge tables are written under ``out_dir``; the edge
    table is returned.
    """
    if undated not in ("fail", "quarantine"):
        raise ValueError("undated must be 'fail' or 'quarantine'")
    out_dir = (out_dir or scratch_path(spark, "graph")).rstrip("/")
    targets = {name: f"{out_dir}/{name}.parquet" for name in ("graph_nodes", "bought_edges", "undated_purchases")}
    tour_nodes = _merged_tour_nodes(spark, tables_dir).withColumn("node_label", F.lit(G.TOUR))
    tourist_nodes = _merged_tourist_nodes(spark, tables_dir).withColumn("node_label", F.lit(G.TOURIST))
    columns = ["node_label", "node_id", "name", "country", "price", "rating"]
    nodes = tour_nodes.select(*columns).unionByName(tourist_nodes.select(*columns))
    old_edges = read_table(spark, tables_dir, "bought_edges")
    for target in targets.values():
        refuse_overwriting_inputs(nodes, target)
        refuse_overwriting_inputs(old_edges, target)
    purchases = _purchase_edges(spark, tables_dir)
    if undated == "fail" and not G.matched_edges(nodes, purchases.where(F.col("trip_date").isNull())).isEmpty():
        raise ValueError("a purchase with both graph ends has no trip date; nothing was written")
    # Stage the merged nodes once; the edge checks and the final table read the staged copy.
    staged = scratch_path(spark, "graph-nodes")
    nodes.write.parquet(staged)
    merged = spark.read.schema(nodes.schema).parquet(staged)
    matched = G.matched_edges(merged, purchases)
    missing_date = matched.where(F.col("trip_date").isNull())
    dated = matched.where(F.col("trip_date").isNotNull())
    edges = G.merge_edges(old_edges, dated.select("src_id", "dst_id", "trip_date"))
    merged.write.mode("overwrite").parquet(targets["graph_nodes"])
    edges.write.mode("overwrite").parquet(targets["bought_edges"])
    if undated == "quarantine":
        missing_date.select("src_id", "dst_id").write.mode("overwrite").parquet(targets["undated_purchases"])
    return read_table(spark, out_dir, "bought_edges")


def graph_two_hop_tours(spark: SparkSession, tables_dir: str, k: int = 5, max_partners: int = 1000) -> DataFrame:
    """For each tour, the ``k`` other tours most often bought by the same tourists (tour-tourist-tour)."""
    nodes, edges = _graph(spark, tables_dir)
    pairs = G.matched_edges(nodes, edges).select(F.col("src_id").alias("tourist"), F.col("dst_id").alias("tour"))
    return G.co_purchase_top(pairs, k, max_partners)


GRAPH_TWO_HOP_TOURS_SQL = """
WITH e AS (
  SELECT DISTINCT e.src_id, e.dst_id FROM bought_edges e
  JOIN graph_nodes s ON s.node_label = 'Tourist' AND s.node_id = e.src_id
  JOIN graph_nodes d ON d.node_label = 'Tour' AND d.node_id = e.dst_id
), shared AS (
  SELECT x.dst_id AS tour_id, y.dst_id AS other_id, count(*) AS shared
  FROM e x JOIN e y ON x.src_id = y.src_id AND x.dst_id <> y.dst_id
  GROUP BY 1, 2
)
SELECT tour_id, other_id, shared, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tour_id ORDER BY shared DESC, other_id) AS INTEGER) AS rank FROM shared
) WHERE rank <= 5
"""


def tour_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each tourist, ``k`` tours they haven't bought, judged by what buyers of their tours also bought."""
    work_dir(spark)
    nodes, edges = _graph(spark, tables_dir)
    pairs = G.matched_edges(nodes, edges).select(F.col("src_id").alias("tourist"), F.col("dst_id").alias("tour"))
    names = G.nodes_of(nodes, G.TOUR).select(F.col("node_id").alias("tour"), F.col("name").alias("tour_name"))
    return recommend_tours(pairs, k).join(names, "tour").select(
        F.col("tourist").alias("tourist_id"), "rank", F.col("tour").alias("tour_id"), "tour_name", "score"
    )


TOUR_RECOMMENDATIONS_SQL = """
WITH e AS (
  SELECT DISTINCT e.src_id AS u, e.dst_id AS t FROM bought_edges e
  JOIN graph_nodes s ON s.node_label = 'Tourist' AND s.node_id = e.src_id
  JOIN graph_nodes d ON d.node_label = 'Tour' AND d.node_id = e.dst_id
), scores AS (
  SELECT own.u, more.t, count(*) AS score
  FROM e own JOIN e peer ON peer.t = own.t AND peer.u <> own.u JOIN e more ON more.u = peer.u
  WHERE NOT EXISTS (SELECT 1 FROM e x WHERE x.u = own.u AND x.t = more.t)
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY u ORDER BY score DESC, t) AS INTEGER) AS rank FROM scores
)
SELECT r.u AS tourist_id, r.rank, r.t AS tour_id, d.name AS tour_name, r.score
FROM ranked r JOIN graph_nodes d ON d.node_label = 'Tour' AND d.node_id = r.t
WHERE r.rank <= 5
"""


def _vertex_key(label, node_id):
    """One text key per (label, id) vertex that sorts like the pair: NUL sorts before any character."""
    return F.concat(label, F.lit("\u0000"), node_id)


def _split_key(key: str, label_col: str, id_col: str) -> list:
    parts = F.split(F.col(key), "\u0000", 2)
    return [parts[0].alias(label_col), parts[1].alias(id_col)]


def graph_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected tourist-tour graph, labelled by their least vertex."""
    work_dir(spark)
    nodes, edges = _graph(spark, tables_dir)
    vertices = nodes.select(_vertex_key(F.col("node_label"), F.col("node_id")).alias("v"))
    links = G.matched_edges(nodes, edges).select(
        _vertex_key(F.lit(G.TOURIST), F.col("src_id")).alias("a"),
        _vertex_key(F.lit(G.TOUR), F.col("dst_id")).alias("b"),
    )
    labels = G.undirected_components(vertices, links)
    return labels.select(*_split_key("v", "node_label", "node_id"), *_split_key("component", "component_label", "component_id"))


def tour_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every node of the directed purchase graph (damping 0.85)."""
    work_dir(spark)
    nodes, edges = _graph(spark, tables_dir)
    vertices = nodes.select(_vertex_key(F.col("node_label"), F.col("node_id")).alias("v")).distinct()
    links = G.matched_edges(nodes, edges).select(
        _vertex_key(F.lit(G.TOURIST), F.col("src_id")).alias("src"),
        _vertex_key(F.lit(G.TOUR), F.col("dst_id")).alias("dst"),
    )
    ranks = G.pagerank(vertices, links)
    return ranks.select(*_split_key("v", "node_label", "node_id"), F.col("rank").alias("rank_value"))
