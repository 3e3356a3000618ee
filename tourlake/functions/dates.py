"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("day", "month", "year")


def bucket_start(c: Column, unit: str) -> Column:
    """First day of the calendar ``unit`` (day, month or year) containing date ``c``."""
    if unit == "day":
        return c
    if unit in ("month", "year"):
        return F.trunc(c, unit)
    raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")


def interval(unit: str) -> Column:
    """One calendar ``unit`` as an interval, the step of a bucket spine."""
    return F.expr({"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH", "year": "INTERVAL 1 YEAR"}[unit])


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
