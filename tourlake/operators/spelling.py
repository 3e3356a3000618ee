"""Terms that differ by one typing error, found through spellings with a letter left out.

Two terms one edit apart always share such a spelling, so a join finds them without
comparing every term with every other; a direct comparison then settles each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spellings(term: Column) -> Column:
    """``term`` and what is left of it without any one of its characters."""
    without = lambda i: F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term)))
    return F.array_distinct(F.concat(F.array(term), F.when(F.length(term) > 0, F.transform(F.sequence(F.lit(1), F.length(term)), without)).otherwise(F.array())))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether inserting, deleting or replacing one character, or swapping two neighbours, turns ``a`` into ``b``."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))
    swap = F.when(F.length(a) > 1, F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swapped(i) == b)).otherwise(False)
    return (F.levenshtein(a, b) == 1) | swap


def similar_terms(terms: DataFrame, wanted: DataFrame, exact_up_to: int = 2) -> DataFrame:
    """``term, wanted``: each of ``terms`` (term) that equals one of ``wanted`` (wanted) or is one edit away.

    Wanted terms of at most ``exact_up_to`` characters must be equal.  They come from a
    query, so they are few and are broadcast.
    """
    index = terms.select("term", F.explode(spellings(F.col("term"))).alias("spelling"))
    asked = wanted.select("wanted", F.explode(spellings(F.col("wanted"))).alias("spelling"))
    met = index.join(F.broadcast(asked), "spelling").select("term", "wanted").distinct()
    return met.where((F.col("term") == F.col("wanted")) | ((F.length("wanted") > exact_up_to) & one_edit_apart(F.col("term"), F.col("wanted"))))
