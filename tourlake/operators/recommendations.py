"""Recommendations from what buyers of the same tours also bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.operators.ranking import top_k_per_group


def recommend_tours(pairs: DataFrame, k: int = 5) -> DataFrame:
    """For each tourist the ``k`` tours with the highest score that they haven't bought.

    ``pairs`` holds ``(tourist, tour)`` rows, repeats allowed.  The score of a tour
    counts its buyers once for every tour that they share with the tourist.  Returns
    ``tourist, rank, tour, score``; ties by ``tour`` ascending, and no score is 0.

    Nearly every tour shares a buyer with a very popular one, so a tourist's most
    connected tour isn't expanded to all its partners.  Beyond its best ``k`` partners
    that the tourist lacks, a tour can only win with points from the tourist's other
    tours.  Those are expanded, so work grows with their partners.
    """
    bought = pairs.select("tourist", "tour").distinct().checkpoint()
    others = bought.withColumnRenamed("tour", "other")
    shared = bought.join(others, "tourist").where("tour <> other").groupBy("tour", "other").agg(F.count(F.lit(1)).alias("buyers")).checkpoint()

    partners = shared.groupBy("tour").agg(F.count(F.lit(1)).alias("partners")).checkpoint()
    own = bought.join(partners, "tour").groupBy("tourist").agg(
        F.max(F.struct("partners", "tour"))["tour"].alias("lead"), F.count(F.lit(1)).alias("n_tours")
    )
    # A tour without partners has one buyer, or buyers without other tours, and recommends nothing.
    longest = own.agg(F.max("n_tours")).first()[0] or 0
    best = top_k_per_group(shared, ["tour"], [F.desc("buyers"), F.asc("other")], k + longest, "place").checkpoint()
    own = own.checkpoint()

    from_lead = own.join(best, F.col("lead") == F.col("tour")).where(F.col("place") <= k + F.col("n_tours"))
    rest = bought.join(own, "tourist").where("tour <> lead").join(shared, "tour")
    rest = rest.groupBy("tourist", "lead", "other").agg(F.sum("buyers").alias("points"))
    with_lead = shared.select(F.col("tour").alias("lead"), "other", "buyers")
    from_rest = rest.join(with_lead, ["lead", "other"], "left").withColumn("score", F.col("points") + F.coalesce("buyers", F.lit(0)))

    # A tour found both ways has its full score in the second set, which is never the lower one.
    scores = from_lead.select("tourist", "other", F.col("buyers").alias("score")).unionByName(from_rest.select("tourist", "other", "score"))
    new = scores.groupBy("tourist", "other").agg(F.max("score").alias("score")).join(others, ["tourist", "other"], "left_anti")
    ranked = top_k_per_group(new, ["tourist"], [F.desc("score"), F.asc("other")], k)
    return ranked.select("tourist", "rank", F.col("other").alias("tour"), "score")
