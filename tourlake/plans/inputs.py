"""The collections every report starts from, read from a folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tourlake.operators.collections import TOUR_COLUMNS, TOURIST_COLUMNS, current_tourists, current_tours
from tourlake.sources.tables import read_table


def tourists(spark: SparkSession, tables_dir: str, columns: Sequence[str] = TOURIST_COLUMNS) -> DataFrame:
    """The tourists collection (latest valid document per tourist) with ``columns``."""
    return current_tourists(read_table(spark, tables_dir, "tourist_docs"), columns)


def tours(spark: SparkSession, tables_dir: str, columns: Sequence[str] = TOUR_COLUMNS) -> DataFrame:
    """The tours collection (latest valid document per tour) with ``columns``."""
    return current_tours(read_table(spark, tables_dir, "tour_docs"), columns)
