"""Seasonal forecasts for many groups at once, each from its own monthly counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Events that a month must have before its season counts as much as the average; fewer say little about a season.
DOUBT = 30.0


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def next_year(history: Column, months: Column) -> Column:
    """The expected counts of the twelve months after ``history``, an array with ``months`` monthly counts.

    The level is the mean of the last twelve months (all, if there are fewer).  A month's
    season is its share of all complete years, drawn towards the average where counts
    are small; without a complete year there is none.
    """
    last = F.least(months, F.lit(12))
    level = F.when(months > 0, _sum(F.slice(history, F.greatest(months - last + 1, F.lit(1)), last)) / last).otherwise(0.0)
    years = F.floor(months / 12).cast("int")
    whole = _sum(F.slice(history, F.greatest(months - 12 * years + 1, F.lit(1)), 12 * years)) / 12
    same_month = lambda m: F.when(years > 0, _sum(F.transform(F.sequence(F.lit(1), F.greatest(years, F.lit(1))), lambda y: F.coalesce(F.get(history, months - 12 * y + m), F.lit(0.0))))).otherwise(0.0)
    return F.transform(F.sequence(F.lit(0), F.lit(11)), lambda m: level * (same_month(m) + DOUBT) / (whole + DOUBT))


def forecast_next_year(events: DataFrame, group: str, day: str) -> DataFrame:
    """Expected events of each ``group`` in the twelve months after the history: one row for each month.

    The history runs from the month of the first event of all to the last complete one,
    the month before that of the latest event.  Columns: ``group``, ``month``, ``expected``,
    ``last_year`` (the count a year earlier), and, the same for a whole group, the mean
    errors over the last twelve months of history: ``model_error`` of a forecast that
    knew only what came before, ``naive_error`` of repeating the year before.
    """
    number = lambda c: F.year(c) * 12 + F.month(c)
    dated = events.where(F.col(group).isNotNull() & F.col(day).isNotNull())
    counts = dated.groupBy(group, number(F.col(day)).alias("m")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    bounds = counts.agg(F.min("m").alias("first"), F.max("m").alias("end"))
    # A map of months for each group: its size is bounded by the calendar.
    by_month = counts.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("by_month"))
    known = by_month.withColumns({"first": bounds.select("first").scalar(), "end": bounds.select("end").scalar()})
    at = lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0))
    series = lambda first, end: F.when(end > first, F.transform(F.sequence(first, F.greatest(end - 1, first)), at)).otherwise(F.array().cast("array<double>"))
    first, end, months = F.col("first"), F.col("end"), F.col("end") - F.col("first")
    year_before = F.greatest(months - 12, F.lit(0))
    error = lambda a, b: _sum(F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: F.abs(p["a"] - p["b"]))) / 12
    judged = (
        known.withColumn("actual", series(end - 12, end)).withColumn("previous", series(end - 24, end - 12))
        .withColumn("expected", next_year(series(first, end), months))
        .withColumn("tried", next_year(series(first, F.greatest(end - 12, first)), year_before))
        .withColumns({"model_error": error(F.col("tried"), F.col("actual")), "naive_error": error(F.col("previous"), F.col("actual"))})
    )
    rows = judged.select(group, "end", "model_error", "naive_error", F.posexplode(F.arrays_zip("expected", "actual")).alias("i", "v"))
    month = F.col("end") + F.col("i") - 1
    return rows.select(
        group, F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("month"), F.col("v.expected").alias("expected"),
        F.col("v.actual").cast("long").alias("last_year"), "model_error", "naive_error",
    )
