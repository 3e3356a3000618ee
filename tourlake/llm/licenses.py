"""License scan: find license texts and phrases in documents by diagonal voting.

Every pair of neighbouring words of a document is joined to the same pair in the
license templates.  A match at document word ``d`` and template word ``t`` votes
for the diagonal ``d - t``, the place where that template would begin.  Votes are
counted per diagonal.  A diagonal whose votes cover enough of the template is a place
of its own, however close the next one lies.  Neighbouring diagonals without enough are
merged, because an inserted or missing word moves the rest of a license text by one;
such a span counts when its votes cover enough of the template within about its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tourlake.llm.words import SEPARATORS, literal_rows, lower_for_ascii, read_rows, split_words

#: Phrases that must stand word for word, with their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

#: Characteristic sentences of common licenses, with their labels; these may differ by a few words.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("released under the mit license", "mit"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("licensed under a creative commons attribution share alike license", "cc-by-sa"),
    # Names that occur in many wordings; so short, they must stand word for word.
    ("mit license", "mit"),
    ("apache license 2 0", "apache-2.0"),
    ("apache license version 2 0", "apache-2.0"),
    ("attribution sharealike", "cc-by-sa"),
    ("attribution share alike", "cc-by-sa"),
]


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    slack: int = 3,
    coverage: float = 0.8,
) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with the licenses its whole text names.

    Columns: ``doc_id``; ``n_words``; ``n_base``, the places where one of
    ``phrases`` stands word for word, with the smallest and largest start in
    ``first_word`` and ``last_word`` (words counted from 0, null without a place);
    ``base_labels`` and ``labels`` (phrases alone, phrases and notices), distinct,
    sorted, joined by commas; ``score``, the best share of a template found.

    A notice is found where one diagonal, or merged diagonals at most ``slack`` words
    apart, hold at least ``coverage`` of its word pairs.  Null and empty texts have no words, no
    labels and score 0.  Rows that share a doc_id, null included, are scanned each
    on its own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    templates = literal_rows(
        spark,
        [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases, *notices])],
        ["template", "words", "label", "exact"],
    ).withColumn("words", F.split("words", " "))
    pairs = (
        templates.select(
            "template", "label", "exact",
            (F.size("words") - 1).alias("n_pairs"),
            F.posexplode(F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, size(words))").alias("b"))).alias("at", "pair"),
        )
        .where("pair.b IS NOT NULL")
        .select("template", "label", "exact", "n_pairs", "at", F.col("pair.a").alias("ta"), F.col("pair.b").alias("tb"),
                F.xxhash64("pair.a", "pair.b").alias("hash"))
    )
    words = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), split_words(lower_for_ascii(F.col("text")), SEPARATORS).alias("words")
    )
    shingles = words.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, size(words))").alias("b"))).alias("pos", "pair"),
    ).select("row", "doc_id", "n_words", "pos", "pair.a", "pair.b", F.xxhash64("pair.a", "pair.b").alias("hash"))
    # The templates are a constant of this module or of the caller's code, so their table is small.
    hits = (
        shingles.join(F.broadcast(pairs), "hash", "left")
        .withColumn("hit", F.coalesce((F.col("a") == F.col("ta")) & (F.col("b") == F.col("tb")), F.lit(False)))
        # The first word's row stays without a match too, so that every document keeps a row.
        .where(F.col("hit") | F.coalesce(F.col("pos") == 0, F.lit(True)))
        .select("row", "doc_id", "n_words", "pos", *[F.when(F.col("hit"), F.col(c)).alias(c) for c in ("template", "label", "exact", "n_pairs", "at")])
        .repartition("row")
    )
    diagonals = hits.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "n_pairs", (F.col("pos") - F.col("at")).alias("start")).agg(
        F.count("at").alias("votes"), F.max("pos").alias("last")
    )
    along = W.partitionBy("row", "template").orderBy("start")
    complete = F.col("votes") >= coverage * F.col("n_pairs")
    apart = F.col("exact") | F.col("complete") | F.lag("complete").over(along) | (F.col("start") - F.lag("start").over(along) > slack)
    spans = (
        diagonals.withColumn("complete", complete).withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "n_pairs", "span")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("last").alias("last"))
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("n_pairs")))
        .withColumn("fits", F.col("last") - F.col("start") <= F.col("n_pairs") + slack)
    )
    base = F.col("exact") & (F.col("votes") == F.col("n_pairs"))
    found = base | (~F.col("exact") & F.col("fits") & (F.col("share") >= coverage))
    joined = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named in every document of the corpus, for sorting out what may be trained on."""
    return scan_licenses(read_rows(spark, tables_dir, "documents"))
