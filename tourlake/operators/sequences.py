"""Typical orders of events: sequences that many followed, found by PrefixSpan."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.session import stored


def typical_sequences(events: DataFrame, who: str, when: str, what: str, least_share: float, least: int = 2) -> DataFrame:
    """Sequences of two or more values of ``what`` that enough of ``who`` had in that order: ``sequence, followers``.

    Each event must be later than the one before it by ``when``; others may lie in
    between.  Enough are at least ``least`` and at least ``least_share`` of all.  Every part of a
    sequence has as many followers or more.
    """
    moments = events.groupBy(who, when).agg(F.collect_set(what).alias("_values"))
    histories = stored(moments.groupBy(who).agg(F.array_sort(F.collect_list(F.struct(when, "_values"))).alias("_h")).select(F.col("_h._values").alias("sequence")), "histories")
    people, longest = histories.agg(F.count(F.lit(1)), F.max(F.size(F.flatten("sequence")))).first()
    if not people:
        return histories.select(F.flatten("sequence").alias("sequence"), F.lit(0).cast("long").alias("followers"))
    enough = max(least, -(-people * least_share // 1))
    # Half a follower less, so that rounding the share never asks for one more.
    found = PrefixSpan(minSupport=min(1.0, (enough - 0.5) / people), maxPatternLength=longest).findFrequentSequentialPatterns(histories)
    in_turn = (F.size("sequence") >= 2) & F.forall("sequence", lambda values: F.size(values) == 1)
    return found.where(in_turn & (F.col("freq") >= enough)).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("followers"))
