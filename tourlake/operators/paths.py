"""Shortest paths in the purchase graph, searched from both ends at once.

Each step widens the smaller of two frontiers by one edge; they meet halfway, long before
either has seen most of the graph.  Frontiers stay tables; only the path itself, one node
for each step, is known to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.operators.graph import TOUR, TOURIST


def _neighbours(edges: DataFrame, nodes: DataFrame, label: str) -> DataFrame:
    """The nodes one edge away from ``nodes`` (v), which all have ``label``."""
    own, other = ("src_id", "dst_id") if label == TOURIST else ("dst_id", "src_id")
    return edges.join(nodes.withColumnRenamed("v", own), own, "left_semi").select(F.col(other).alias("v")).distinct()


def _label(step: int) -> str:
    return TOUR if step % 2 else TOURIST


def shortest_path(edges: DataFrame, from_id: str, to_id: str) -> list[tuple[str, str]]:
    """The nodes (label, id) of the shortest path between two tourists, empty if there is none.

    ``edges`` (src_id, dst_id) lead from tourists to tours and are walked both ways.  Of
    several shortest paths, the one whose ids come first, compared from the start, is taken.
    """
    spark = edges.sparkSession
    if from_id == to_id:
        return [(TOURIST, from_id)]
    edges = edges.select("src_id", "dst_id").distinct().checkpoint()
    start = lambda v: spark.range(1).select(F.lit(v).alias("v"))
    # Levels by their distance from either end, with the number of nodes in the last one.
    sides = [[start(from_id)], [start(to_id)]]
    sizes = [1, 1]
    while True:
        side = 0 if sizes[0] <= sizes[1] else 1
        levels = sides[side]
        reached = _neighbours(edges, levels[-1], _label(len(levels) - 1))
        # A neighbour has the other label, so only every second level can hold it already.
        for earlier in levels[-2::-2]:
            reached = reached.join(earlier, "v", "left_anti")
        levels.append(reached.checkpoint())
        sizes[side] = levels[-1].count()
        if not sizes[side]:
            return []
        if (len(sides[0]) + len(sides[1])) % 2 == 0:
            middle = sides[0][-1].join(sides[1][-1], "v", "left_semi").checkpoint()
            if not middle.isEmpty():
                break
    # Only what leads to the middle lies on a shortest path.
    before = [middle]
    for step in range(len(sides[0]) - 1, 0, -1):
        before.append(sides[0][step - 1].join(_neighbours(edges, before[-1], _label(step)), "v", "left_semi").checkpoint())
    on_path = [*before[::-1], *sides[1][-2::-1]]
    path = [from_id]
    for step, level in enumerate(on_path[1:], 1):
        path.append(_neighbours(edges, start(path[-1]), _label(step - 1)).join(level, "v", "left_semi").agg(F.min("v")).first()[0])
    return [(_label(step), v) for step, v in enumerate(path)]
