"""A property graph held as a node table and an edge table.

Nodes are ``(node_label, node_id, <properties>)`` rows and ``BOUGHT`` edges are
``(src_id, dst_id, trip_date)`` rows from a Tourist to a Tour.  Pattern matches
are joins, merges are keyed outer joins, and iterative algorithms (connected
components, PageRank) run one DataFrame join per step with the state
checkpointed to the shared work folder, so lineage stays short and a lost
executor only costs the current step.

Edge tables are skewed (a popular tour holds a large share of all edges):
counts are taken per id before any join, and the remaining joins are left to
adaptive execution, which splits skewed partitions and broadcasts a side only
once its measured size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake.operators.ranking import top_k_per_group

TOUR = "Tour"
TOURIST = "Tourist"


def nodes_of(nodes: DataFrame, label: str) -> DataFrame:
    """Nodes with ``label`` (ids are unique within a label)."""
    return nodes.where(F.col("node_label") == F.lit(label))


def matched_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose source is a Tourist node and whose target is a Tour node."""
    tourists = nodes_of(nodes, TOURIST).select(F.col("node_id").alias("src_id"))
    tours = nodes_of(nodes, TOUR).select(F.col("node_id").alias("dst_id"))
    return edges.join(tourists, "src_id", "left_semi").join(tours, "dst_id", "left_semi")


def triplets(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every (tourist, edge, tour) of the one-hop pattern, node properties flattened."""
    tourists = nodes_of(nodes, TOURIST).select(F.col("node_id").alias("src_id"), F.col("name").alias("tourist_name"))
    tours = nodes_of(nodes, TOUR).select(
        F.col("node_id").alias("dst_id"),
        F.col("name").alias("tour_name"),
        F.col("country").alias("tour_country"),
        F.col("price").alias("tour_price"),
        F.col("rating").alias("tour_rating"),
    )
    return edges.join(tourists, "src_id").join(tours, "dst_id").select(
        "src_id", "tourist_name", "trip_date", "dst_id", "tour_name", "tour_country", "tour_price", "tour_rating"
    )


def in_degree_by_property(nodes: DataFrame, edges: DataFrame, prop: str) -> DataFrame:
    """Matched edges counted per value of the target Tour node's ``prop`` (a null value is a group)."""
    per_tour = matched_edges(nodes, edges).groupBy("dst_id").agg(F.count(F.lit(1)).alias("edges"))
    tours = nodes_of(nodes, TOUR).select(F.col("node_id").alias("dst_id"), F.col(prop).alias("value"))
    return per_tour.join(tours, "dst_id").groupBy("value").agg(F.sum("edges").alias("edges"))


def out_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per Tourist with matched edges: ``trips`` (edges) and ``tours`` (distinct targets)."""
    per_pair = matched_edges(nodes, edges).groupBy("src_id", "dst_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("src_id").agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("tours"))


def merge_nodes(old: DataFrame, incoming: DataFrame, key: str, properties: list[str]) -> DataFrame:
    """Upsert nodes by ``key``: listed ``properties`` take the incoming values (nulls included).

    Properties that are not listed keep their old values; a node absent from
    ``incoming`` is unchanged.  ``incoming`` must hold one row per key.
    Merging the same rows again changes nothing.
    """
    kept = [c for c in old.columns if c != key and c not in properties]
    new = incoming.select(key, *properties, F.lit(True).alias("_incoming"))
    joined = old.alias("o").join(new.alias("n"), key, "full")
    hit = F.coalesce(F.col("n._incoming"), F.lit(False))
    cols: list[Column] = [F.col(key)]
    for c in old.columns:
        if c == key:
            continue
        if c in properties:
            cols.append(F.when(hit, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        elif c in kept:
            cols.append(F.col(f"o.{c}").alias(c))
    return joined.select(*cols)


def merge_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct union of two edge tables; re-merging the same edges adds nothing."""
    return old.unionByName(new).distinct()


def undirected_components(vertices: DataFrame, links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components by alternating large-star and small-star rounds.

    ``vertices`` has a column ``v`` (any orderable type); ``links`` has ``a, b``
    pairs.  Returns ``v, component``: the least ``v`` reachable from ``v``.

    Each round rewires every edge towards the least vertex of a neighbourhood
    (large star: a vertex's larger neighbours point to its neighbourhood
    minimum; small star: a vertex and its smaller neighbours point to that
    minimum), which turns each component into a star around its least vertex
    in O(log^2 n) rounds, independent of the component's diameter.  A round is
    a grouped minimum (pre-aggregated per task) and a join; the edge set is
    checkpointed every round, and the loop stops when a round changes nothing.
    """
    edges = _normalized_edges(links.select("a", "b")).checkpoint(eager=True)
    size = edges.count()
    for _ in range(max_rounds):
        rewired = _small_star(_large_star(edges)).checkpoint(eager=True)
        # Both edge sets are distinct, so equal sizes and containment mean nothing changed.
        new_size = rewired.count()
        unchanged = new_size == size and rewired.exceptAll(edges).isEmpty()
        edges, size = rewired, new_size
        if unchanged:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Every component is now a star around its least vertex.
    centre = edges.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
    labels = vertices.select("v").distinct().join(centre, "v", "left")
    return labels.select("v", F.least(F.col("v"), F.coalesce(F.col("m"), F.col("v"))).alias("component"))


def _normalized_edges(links: DataFrame) -> DataFrame:
    """Distinct undirected edges stored once as ``a > b``; self-loops dropped."""
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each vertex's larger neighbours are linked to the minimum of its closed neighbourhood."""
    both = _both_directions(edges)
    # Checkpointed, so that both sides are plain shuffles and the centre of a large component can be split.
    minimum = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
    larger = both.where(F.col("b") > F.col("a")).join(minimum, "a")
    return _normalized_edges(larger.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each vertex and its smaller neighbours are linked to the minimum of that set."""
    minimum = edges.groupBy("a").agg(F.min("b").alias("m"))
    smaller = edges.join(minimum, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = minimum.select("a", F.col("m").alias("b"))
    return _normalized_edges(smaller.unionByName(own))


def pagerank(vertices: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_rounds: int = 500) -> DataFrame:
    """PageRank over ``vertices.v`` and directed ``links`` ``src -> dst``; the ranks add up to 1.

    Parallel links add weight.  The rank of vertices without out-links is spread
    evenly over all vertices, which only scales every rank alike; so it is left out
    of the rounds and the ranks are normalised at the end.  Rounds stop when no rank
    changes by more than ``tolerance`` of its value: on a graph one hop deep after
    two.  The ranks are checkpointed every round.
    """
    weights = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out"))
    share = weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("share")).checkpoint()
    ranks = vertices.select("v", F.lit(1.0).alias("rank")).checkpoint()
    for _ in range(max_rounds):
        flow = share.join(ranks, F.col("src") == F.col("v")).groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        new = ranks.join(flow, F.col("v") == F.col("dst"), "left").select(
            "v", (1 + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"), F.col("rank").alias("_previous")
        ).checkpoint()
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("_previous")) / F.col("rank"))).first()[0]
        ranks = new.drop("_previous")
        if change is None or change <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("v", (F.col("rank") / F.lit(total)).alias("rank"))


def co_purchase_top(pairs: DataFrame, k: int = 5, max_partners: int = 1000) -> DataFrame:
    """For each tour ``a``, the ``k`` other tours ``b`` bought by the most shared tourists.

    ``pairs`` holds ``(tourist, tour)`` rows (repeats allowed).  Returns
    ``tour_id, other_id, shared, rank``, ties by ``other_id`` ascending; pairs
    without a shared tourist are absent.

    Exact, without emitting all pairs of a large group.  A tourist with at most
    ``max_partners`` distinct tours is *light* and contributes its tour pairs
    directly (at most ``max_partners`` pairs per purchase).  The few *heavy*
    tourists above that are summarised per tour as a signature: the sorted set
    of heavy tourists who bought it.  For tours a and b the shared count is the
    light pair count plus the size of the intersection of their signatures.
    Tours with equal signatures are interchangeable apart from their ids, so
    per signature only the ``k + 1`` smallest ids can ever be ranked; a tour
    is matched against those, never against every tour of a heavy tourist.
    """
    distinct = pairs.select(F.col("tourist"), F.col("tour")).distinct()
    degree = distinct.groupBy("tourist").agg(F.count(F.lit(1)).alias("_degree"))
    tagged = distinct.join(degree, "tourist").withColumn("_heavy", F.col("_degree") > max_partners)
    light = tagged.where(~F.col("_heavy")).select("tourist", "tour")
    heavy = tagged.where(F.col("_heavy")).select("tourist", "tour")

    # Light co-purchases: bounded pairs per tourist.
    light_counts = (
        light.alias("x")
        .join(light.alias("y"), "tourist")
        .where(F.col("x.tour") != F.col("y.tour"))
        .groupBy(F.col("x.tour").alias("a"), F.col("y.tour").alias("b"))
        .agg(F.count(F.lit(1)).alias("light"))
    )
    if heavy.isEmpty():
        # Every buyer is light: the light pairs are the whole answer.
        scored = light_counts.select("a", "b", F.col("light").alias("shared"))
    else:
        scored = _with_heavy_buyers(light_counts, heavy, k)
    window = Window.partitionBy("a").orderBy(F.desc("shared"), F.asc("b"))
    ranked = scored.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("a").alias("tour_id"), F.col("b").alias("other_id"), "shared", "rank")


def _with_heavy_buyers(light_counts: DataFrame, heavy: DataFrame, k: int) -> DataFrame:
    """Shared counts once heavy buyers (summarised by tour signatures) are added to the light pairs."""
    signature = heavy.groupBy("tour").agg(F.array_sort(F.collect_set("tourist")).alias("sig"))
    sig_a = signature.select(F.col("tour").alias("a"), F.col("sig").alias("sig_a"))
    sig_b = signature.select(F.col("tour").alias("b"), F.col("sig").alias("sig_b"))
    light_total = (
        light_counts.join(sig_a, "a", "left")
        .join(sig_b, "b", "left")
        .select(
            "a",
            "b",
            (
                F.col("light")
                + F.coalesce(F.size(F.array_intersect(F.col("sig_a"), F.col("sig_b"))), F.lit(0))
            ).alias("shared"),
        )
    )

    # A partner known from heavy buyers alone shares at most all of them, so a tour
    # with k better partners needs no further search.
    best = top_k_per_group(light_total, ["a"], [F.desc("shared"), F.asc("b")], k)
    weakest = best.groupBy("a").agg(F.count(F.lit(1)).alias("found"), F.min("shared").alias("shared"))
    settled = weakest.join(sig_a, "a").where((F.col("found") == k) & (F.col("shared") > F.size("sig_a")))
    searching = heavy.select(F.col("tour").alias("a"), "tourist").join(settled.select("a"), "a", "left_anti")

    # Heavy-only co-purchases: match each tour against the smallest ids of every
    # signature that shares a heavy tourist with it.
    smallest = top_k_by_group(signature, "sig", "tour", k + 1)
    members = signature.select("sig", F.explode("sig").alias("tourist")).distinct()
    per_signature = (
        searching.join(members, "tourist")
        .groupBy("a", "sig")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    heavy_only = (
        per_signature.join(smallest, "sig")
        .select("a", F.col("tour").alias("b"), "shared")
        .where(F.col("a") != F.col("b"))
        .join(light_counts.select("a", "b"), ["a", "b"], "left_anti")
    )
    return light_total.unionByName(heavy_only)


def top_k_by_group(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """Per ``group``, the ``k`` smallest ``value`` rows; each task pre-limits before the shuffle."""
    window = Window.partitionBy(group).orderBy(F.asc(value))
    return df.withColumn("_n", F.row_number().over(window)).where(F.col("_n") <= k).select(group, value)
