"""Keyed document collections: validation, quarantine and last-writer-wins upserts.

A collection holds one document per key.  Raw feeds deliver many rows per key
(new versions, re-sent files, duplicate deliveries); the stored document is the
valid row with the greatest ``(loaded_at, src_file)``, replacing the earlier one
whole, nulls included.

"Latest per key" is a ``groupBy(key).agg(max(struct(...)))``: the struct puts
the ordering columns first, so ``max`` picks the newest version.  Unlike a
``row_number`` window it aggregates partially before the shuffle, so a key that
holds a large share of all rows still sends one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.functions.validity import (
    is_iso_date_or_null,
    is_plain_decimal_or_null,
    iso_date,
    plain_decimal,
)

ARRIVAL_ORDER = ("loaded_at", "src_file")

TOURIST_COLUMNS = ("tourist_id", "tourist_name", "tour_date", "tour_id", "country", "visa_info", "review")
TOUR_COLUMNS = ("tour_id", "name", "country", "description", "price", "services")


def latest_per_key(df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``key``: the values of ``columns`` from the row greatest by ``order``.

    Rows equal in ``order`` are assumed to be copies; among them the greatest
    remaining values win, so the result never depends on row order.
    """
    carried = [c for c in columns if c != key and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in (*order, *carried)])).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col("_latest")[c].alias(c) for c in columns if c != key])


def valid_tourist_rows(docs: DataFrame) -> DataFrame:
    """Tourist documents the mapping accepts: ``tour_date`` null or a real yyyy-MM-dd date."""
    return docs.where(is_iso_date_or_null("tour_date"))


def valid_tour_rows(docs: DataFrame) -> DataFrame:
    """Tour documents the mapping accepts: ``price`` null or plain decimal text."""
    return docs.where(is_plain_decimal_or_null("price"))


def current_tourists(docs: DataFrame, columns: Sequence[str] = TOURIST_COLUMNS) -> DataFrame:
    """The tourists collection: the latest valid document per ``tourist_id``.

    ``tour_date`` comes out as a date.  Ask only for the ``columns`` a job needs:
    every carried column rides through the shuffle.
    """
    columns = list(dict.fromkeys(["tourist_id", *columns]))
    latest = latest_per_key(valid_tourist_rows(docs), "tourist_id", columns)
    if "tour_date" in columns:
        latest = latest.withColumn("tour_date", iso_date("tour_date"))
    return latest.select(*columns)


def current_tours(docs: DataFrame, columns: Sequence[str] = TOUR_COLUMNS) -> DataFrame:
    """The tours collection: the latest valid document per ``tour_id``, price as a double."""
    columns = list(dict.fromkeys(["tour_id", *columns]))
    latest = latest_per_key(valid_tour_rows(docs), "tour_id", columns)
    if "price" in columns:
        latest = latest.withColumn("price", plain_decimal("price"))
    return latest.select(*columns)


def _quarantine(rows: DataFrame, key: str, field: str, bad: Column) -> DataFrame:
    """One row per distinct rejected file with the offending field and raw value."""
    rejected = rows.where(bad).select(
        "src_file",
        key,
        F.lit(field).alias("field"),
        F.col(field).alias("raw_value"),
        "loaded_at",
    )
    # Rows equal in src_file are copies, so any one of them stands for the file.
    return latest_per_key(rejected, "src_file", [key, "field", "raw_value", "loaded_at"], order=()).select(
        "src_file", key, "field", "raw_value", "loaded_at"
    )


def tourist_rejects(docs: DataFrame) -> DataFrame:
    """Quarantine of the tourist ingest: documents whose ``tour_date`` is not a real date."""
    return _quarantine(docs, "tourist_id", "tour_date", ~is_iso_date_or_null("tour_date"))


def tour_rejects(docs: DataFrame) -> DataFrame:
    """Quarantine of the tour ingest: documents whose ``price`` is not plain decimal text."""
    return _quarantine(docs, "tour_id", "price", ~is_plain_decimal_or_null("price"))


def as_of(docs: DataFrame, moment: str | Column) -> DataFrame:
    """The raw feed restricted to rows loaded at or before ``moment`` (a timestamp)."""
    moment = F.lit(moment).cast("timestamp") if isinstance(moment, str) else moment
    return docs.where(F.col("loaded_at") <= moment)


def upsert(old: DataFrame, new: DataFrame, key: str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Merge ``new`` rows into collection ``old``: per key the row greatest by ``order`` wins, whole.

    Both sides must carry the ``order`` columns.  Merging the same rows again
    changes nothing, and the result does not depend on batch boundaries.
    """
    columns = [c for c in old.columns]
    return latest_per_key(old.unionByName(new.select(*columns)), key, columns, order)
