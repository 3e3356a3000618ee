"""Validation and coercion of document fields, as the collection mappings declare.

All checks are plain column expressions, so they run in generated code and
never raise on bad input: a failed check yields false or null, and the ingest
jobs route such rows to a quarantine instead of the collection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date field must be exactly yyyy-MM-dd: ten characters, nothing else.
# \z anchors at the true end, so a trailing newline does not slip through.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A mapped price is plain decimal text: optional minus, digits, optional fraction.
PLAIN_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# What a lenient string-to-float conversion accepts once surrounding white space
# is trimmed: optional sign, digits with an optional fraction, optional exponent.
LOOSE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """The date written in ``c`` when it is a real yyyy-MM-dd calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date_or_null(c: Column | str) -> Column:
    """True when ``c`` is null or a real calendar date written exactly yyyy-MM-dd."""
    c = _col(c)
    return c.isNull() | iso_date(c).isNotNull()


def is_plain_decimal_or_null(c: Column | str) -> Column:
    """True when ``c`` is null or plain decimal text."""
    c = _col(c)
    return c.isNull() | c.rlike(PLAIN_DECIMAL_TEXT)


def plain_decimal(c: Column | str) -> Column:
    """The double value of plain decimal text, null for anything else."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_TEXT), c.try_cast("double"))


def loose_number(c: Column | str) -> Column:
    """Lenient text-to-float: trims white space, accepts an exponent, never raises."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+\z", "")
    return F.when(trimmed.rlike(LOOSE_NUMBER_TEXT), trimmed.try_cast("double"))


def in_decimal(column: str, total: Callable[[Column], Column]) -> Column:
    """``total`` of a double column, computed in decimal: the same answer in any order of rows.

    A group with a value too large for that is computed in double instead.
    """
    value, limit = F.col(column), F.lit(1e15)
    exact = total(F.when(F.abs(value) < limit, value.cast("decimal(38,10)")))
    return F.when(F.max(F.abs(value)) < limit, exact.cast("double")).otherwise(total(value))
