"""Column expressions shared by the corpus jobs: word splitting and let-style bindings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Everything but ASCII digits, lower-case ASCII letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def read_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, separators: str) -> Column:
    """The words of ``text`` between runs of ``separators``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_for_ascii(text: Column) -> Column:
    """Lower-case ``text`` so that ASCII words compare as if only A-Z had been lowered.

    ``lower`` also changes other alphabets, which no ASCII word can equal, except
    for the Kelvin sign, whose lower case is ``k``; it is replaced beforehand.
    """
    return F.lower(F.replace(text, F.lit("K"), F.lit("Å")))


def literal_rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small constant table built inside the plan, one row for each tuple."""
    return spark.range(1).select(
        F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row, strict=True)]) for row in rows]))
    )
