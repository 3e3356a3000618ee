"""People entered twice: match weights fitted to the table itself.

Agreement on a field speaks for one person as far as it is commoner among duplicates
than among any two people.  The second rate follows from how often each value occurs.  The
first, and how common duplicates are, aren't known; expectation maximization fits
them to the patterns of agreement found among people with similar names.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.operators.graph import undirected_components
from tourlake.operators.spelling import one_edit_apart
from tourlake.session import stored, work_dir


def plain_name(name: Column) -> Column:
    """``name`` without the differences that typing makes: case, marks over letters, order of words, white space."""
    letters = F.regexp_replace(F.translate(F.lower(name), "ёй", "еи"), r"\p{M}", "")
    return F.nullif(F.array_join(F.array_sort(F.array_remove(F.split(letters, r"[^\p{L}\p{N}]+"), "")), " "), F.lit(""))


def fit_match_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, all_pairs: float, rounds: int = 200) -> np.ndarray:
    """The probability that a pair with each of ``patterns`` is one person.

    A pattern has 1 for a field that agrees, 0 for one that differs and -1 for one that
    isn't known.  ``chance`` is how often any two people agree on each field.  Pairs that were
    never compared, out of ``all_pairs``, are taken for different people.
    """
    agrees, known = patterns == 1, patterns >= 0
    likely, share = np.full(patterns.shape[1], 0.9), counts.sum() / 2 / all_pairs
    for _ in range(rounds):
        same = share * np.where(known, np.where(agrees, likely, 1 - likely), 1).prod(1)
        other = (1 - share) * np.where(known, np.where(agrees, chance, 1 - chance), 1).prod(1)
        probability = same / (same + other)
        weight = (probability * counts)[:, None]
        likely = np.clip((weight * agrees).sum(0) / np.maximum((weight * known).sum(0), 1e-12), 0.05, 0.99)
        share = max(weight.sum(), 1e-3) / all_pairs
    return probability


def find_duplicates(people: DataFrame, key: str, name: str, fields: Sequence[str], blocks: Sequence[Sequence[str]], least: float = 0.9) -> DataFrame:
    """``key, person, probability`` for everyone who is probably entered more than once.

    ``person`` is the smallest ``key`` of an entry of the same person.  Two entries are compared
    if their names begin alike and they agree on all ``fields`` of one of ``blocks``; a pair is linked
    from a probability of ``least`` on.  People without a name are left out.  Entries that agree on everything
    are compared once for all of them.
    """
    work_dir(people.sparkSession)
    plain = people.select(key, plain_name(F.col(name)).alias("_name"), *fields).where("_name IS NOT NULL")
    plain = plain.withColumn("_entry", F.unhex(F.sha2(F.to_json(F.struct("_name", *fields)), 256)))
    entries = stored(plain.groupBy("_entry", "_name", *fields).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n")), "entries")
    total = entries.agg(F.sum("_n")).first()[0] or 0
    if total < 2:
        return people.select(key, F.col(key).alias("person"), F.lit(1.0).alias("probability")).limit(0)
    begins = F.array_join(F.transform(F.split("_name", " "), lambda word: F.substring(word, 1, 2)), " ")
    compared = ["_name", *fields]
    chance = [
        entries.where(F.col(c).isNotNull()).groupBy(begins if c == "_name" else F.col(c)).agg(F.sum("_n").alias("n")).agg(F.sum(F.pow(F.col("n") / total, 2))).first()[0] or 0.0
        for c in compared
    ]
    # Both sides of a comparison hold the same columns, each once, so they are shuffled once for both.
    side = lambda s: entries.select(*[F.col(c).alias(f"{s}{c}") for c in ("_first", *compared)], begins.alias(f"{s}_begins"))

    def pattern(other: str) -> Column:
        def agreement(c: str) -> Column:
            a, b = F.col(f"x{c}"), F.col(f"{other}{c}")
            return F.coalesce(((a == b) | one_edit_apart(a, b) if c == "_name" else a == b).cast("int"), F.lit(-1))

        return F.array(*map(agreement, compared)).alias("pattern")

    # How many entries are the same counts only for those compared with themselves.
    pairs = entries.where("_n > 1").select("_n", *[F.col(c).alias(f"x{c}") for c in ("_first", *compared)]).select(
        F.col("x_first").alias("a"), F.col("x_first").alias("b"), F.col("_n").alias("n"), pattern("x")
    )
    for block in blocks:
        met = side("x").join(side("y"), [F.col(f"x{c}") == F.col(f"y{c}") for c in ("_begins", *block)]).where("x_first < y_first")
        pairs = pairs.unionByName(met.select(F.col("x_first").alias("a"), F.col("y_first").alias("b"), F.lit(1).cast("long").alias("n"), pattern("y")))
    judged = stored(pairs.distinct(), "pairs")
    # At most three outcomes for each field, so few patterns.
    found = judged.groupBy("pattern").agg(F.sum(F.when(F.col("a") == F.col("b"), F.col("n") - 1).otherwise(1)).alias("n")).orderBy("pattern").collect()
    if not found:
        return people.select(key, F.col(key).alias("person"), F.lit(1.0).alias("probability")).limit(0)
    probability = fit_match_weights(np.array([r.pattern for r in found]), np.array([r.n for r in found], float), np.clip(chance, 1e-9, 1 - 1e-9), total * (total - 1) / 2)
    weights = people.sparkSession.createDataFrame([(r.pattern, float(p)) for r, p in zip(found, probability) if p >= least], "pattern array<int>, probability double")
    links = stored(judged.join(F.broadcast(weights), "pattern"), "links")
    # Entries that agree on everything and still may be different people say nothing about others.
    unclear = judged.where("a = b").join(links.where("a = b"), "a", "left_anti").select("a")
    clear = links.where("a <> b").join(unclear, "a", "left_anti").join(unclear.withColumnRenamed("a", "b"), "b", "left_anti").unionByName(links.where("a = b"), allowMissingColumns=True)
    ends = stored(clear.select(F.col("a").alias("v"), "probability").unionByName(clear.select(F.col("b").alias("v"), "probability")).groupBy("v").agg(F.max("probability").alias("probability")), "ends")
    persons = undirected_components(ends, clear.select("a", "b")).join(ends, "v")
    named = entries.select("_entry", F.col("_first").alias("v")).join(persons, "v").select("_entry", F.col("component").alias("person"), "probability")
    return plain.join(named, "_entry").select(key, "person", "probability")
