"""Communities of a weighted graph by modularity, as rounds of joins.

Modularity compares the edges inside communities with what chance would put there.
Communities start as stars and merge along edges as long as that raises it; then
single nodes move to the community that suits them better, and merging goes on.

In a round of merging a coin splits the communities: those of one half may each join their
best partner in the other half, so merges never chain.  A partner takes in one
community after another while each still raises modularity, so every round is a gain.

All joins are merge joins.  A broadcast would pass a table through the driver each time,
and over all rounds these add up to many times the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake.operators.ranking import top_k_per_group
from tourlake.session import stored

#: Communities that another takes in at most in one round; the others wait for the next.
TAKEN_IN = 1000
#: A gain that counts, in links; and nodes whose moves are weighed up one after another.
LEAST, LOT = 1e-9, 100_000


def _coin(name: str, number: int) -> Column:
    return F.pmod(F.xxhash64(name, F.lit(number)), F.lit(2)) == 0


def _between(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between communities: ``a, b, w``, inner ones included."""
    named = lambda end: labels.select(F.col("v").alias(end), F.col("c").alias(f"c_{end}"))
    return links.join(named("a").hint("merge"), "a").join(named("b").hint("merge"), "b").groupBy(F.col("c_a").alias("a"), F.col("c_b").alias("b")).agg(F.sum("w").alias("w"))


def modularity(links: DataFrame, labels: DataFrame, total: float) -> float:
    """The modularity of ``labels``; ``links`` hold both directions and weigh ``total`` together."""
    between = _between(links, labels)
    per = between.groupBy("a").agg(F.sum("w").alias("d"), F.sum(F.when(F.col("a") == F.col("b"), F.col("w")).otherwise(0)).alias("e"))
    return per.agg(F.sum(F.col("e") / total - (F.col("d") / total) ** 2)).first()[0] or 0.0


def _merge(links: DataFrame, labels: DataFrame, total: float, least: float, max_rounds: int) -> tuple[DataFrame, bool]:
    """Merge communities until no two would raise modularity by more than ``least``; also whether any did."""
    between = stored(_between(links, labels), "communities")
    for number in range(max_rounds):
        degree = between.groupBy("a").agg(F.sum("w").alias("d"))
        gain = 2 * F.col("w") / total - 2 * F.col("d_a") * F.col("d_b") / total**2
        pairs = stored(
            between.where("a <> b").join(degree.withColumnRenamed("d", "d_a").hint("merge"), "a").join(degree.select(F.col("a").alias("b"), F.col("d").alias("d_b")).hint("merge"), "b")
            .withColumn("gain", gain).where(F.col("gain") > least), "communities"
        )
        if pairs.isEmpty():
            return labels, number > 0
        best = pairs.where(_coin("a", number) & ~_coin("b", number)).groupBy("a").agg(F.max(F.struct("gain", "b", "w", "d_a", "d_b")).alias("s")).select("a", "s.*")
        takes = top_k_per_group(best, ["b"], [F.desc("gain"), F.asc("a")], TAKEN_IN, "place")
        earlier = F.coalesce(F.sum("d_a").over(Window.partitionBy("b").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        raises = F.col("w") * total > F.col("d_a") * (F.col("d_b") + F.col("earlier"))
        joined = stored(takes.withColumn("earlier", earlier).where(raises).select(F.col("a").alias("c"), F.col("b").alias("into")), "communities")
        into = lambda c: F.coalesce("into", c).alias(c)
        labels = stored(labels.join(joined.hint("merge"), "c", "left").select("v", "first", into("c")), "communities")
        between = stored(
            between.join(joined.withColumnRenamed("c", "a").hint("merge"), "a", "left").select(into("a"), "b", "w")
            .join(joined.withColumnRenamed("c", "b").hint("merge"), "b", "left").select("a", into("b"), "w")
            .groupBy("a", "b").agg(F.sum("w").alias("w")), "communities"
        )
    raise RuntimeError(f"communities did not settle in {max_rounds} rounds")


def _move(links: DataFrame, labels: DataFrame, total: float) -> tuple[DataFrame, float]:
    """Let nodes go where modularity gains; also the share of all nodes that would gain.

    Only the kind of which more would gain moves, so the two ends of a link never move together.
    """
    degree = links.groupBy(F.col("a").alias("v")).agg(F.sum("w").alias("k"))
    nodes = stored(labels.withColumnRenamed("c", "own").join(degree.hint("merge"), "v"), "communities")
    size = nodes.groupBy(F.col("own").alias("c")).agg(F.sum("k").alias("d"))
    near = links.join(labels.select(F.col("v").alias("b"), "c").hint("merge"), "b").groupBy(F.col("a").alias("v"), "c").agg(F.sum("w").alias("w"))
    # A node's own community counts too, even where none of its neighbours is left there.
    offers = near.unionByName(nodes.select("v", F.col("own").alias("c"), F.lit(0.0).alias("w"))).groupBy("v", "c").agg(F.sum("w").alias("w"))
    others = F.col("d") - F.when(F.col("c") == F.col("own"), F.col("k")).otherwise(0)
    scored = offers.join(nodes.hint("merge"), "v").join(size.hint("merge"), "c").select("v", "first", "own", "c", (F.col("w") - F.col("k") * others / total).alias("worth"))
    best = scored.groupBy("v", "first", "own").agg(F.max(F.struct("worth", "c")).alias("best"), F.max(F.when(F.col("c") == F.col("own"), F.col("worth"))).alias("stay"))
    judged = stored(best.select("v", "first", "own", "best.c", (F.col("best.worth") - F.col("stay")).alias("gain")).join(degree.hint("merge"), "v"), "communities")
    gains = F.col("gain") > LEAST
    nodes, gaining, of_first = judged.agg(F.count("v"), F.count_if(gains), F.count_if(gains & F.col("first"))).first()
    # Whoever moves changes what the move is worth to the next: a node moves if it gains even after those before it.
    # Many movers are split into equal lots, each of which may change its share of that.
    lots = 1 + gaining // LOT
    may = judged.where(gains & (F.col("first") == (2 * of_first >= gaining))).withColumn("lot", F.pmod(F.xxhash64("v"), F.lit(lots)))
    before = lambda end: F.coalesce(F.sum("k").over(Window.partitionBy(end, "lot").orderBy(F.desc("gain"), "v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    moving = may.withColumns({"into": before("c"), "out": before("own")}).where(F.col("gain") > F.col("k") * (F.col("into") + F.col("out")) * lots / total)
    moved = labels.join(moving.select("v", F.col("c").alias("new")).hint("merge"), "v", "left").select("v", "first", F.coalesce("new", "c").alias("c"))
    return stored(moved, "communities"), gaining / nodes


def find_communities(links: DataFrame, least: float = 5e-4, unsettled: float = 0.01, max_rounds: int = 60) -> tuple[DataFrame, float]:
    """``v, c`` for every node of ``links`` (a, b, w), and the modularity reached.

    Every link is given once and leads from one kind of node to another, whose names must
    differ.  At the end no two communities gain more than ``least`` by merging, and at
    most a share of ``unsettled`` of all nodes gains by moving alone.  Nodes without a path
    between them never share a community.  ``c`` is the name of one of its first nodes.
    """
    weighed = links.select("a", "b", F.col("w").cast("double").alias("w"))
    both = stored(weighed.unionByName(weighed.select(F.col("b").alias("a"), F.col("a").alias("b"), "w")), "communities")
    total = both.agg(F.sum("w")).first()[0]
    kinds = links.select(F.col("a").alias("v"), F.lit(True).alias("first")).unionByName(links.select(F.col("b").alias("v"), F.lit(False).alias("first")))
    # To begin with, a node of the first kind joins its neighbour with the fewest other links.
    degree = both.groupBy("a").agg(F.sum("w").alias("d"))
    nearest = weighed.join(degree.withColumnRenamed("a", "b").hint("merge"), "b").groupBy(F.col("a").alias("v")).agg(F.max_by("b", F.struct(F.col("w") / F.col("d"), "b")).alias("c"))
    labels = stored(kinds.distinct().join(nearest.hint("merge"), "v", "left").withColumn("c", F.coalesce("c", "v")), "communities")
    if not total:
        return labels.select("v", "c"), 0.0
    for attempt in range(max_rounds):
        labels, merged = _merge(both, labels, total, least if attempt else 0.0, max_rounds)
        if attempt and not merged:
            return labels.select("v", "c"), modularity(both, labels, total)
        for _ in range(max_rounds):
            moved, share = _move(both, labels, total)
            if share <= unsettled:
                break
            labels = moved
    raise RuntimeError(f"communities did not settle in {max_rounds} rounds")
