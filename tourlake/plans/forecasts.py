"""What to expect next: purchases by country and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourlake.operators.forecasts import forecast_next_year
from tourlake.plans import inputs


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected purchases of the next twelve months for each tourist country, with the errors of the forecast and of last year's numbers."""
    return forecast_next_year(inputs.tourists(spark, tables_dir, ["tour_date", "country"]), "country", "tour_date")
