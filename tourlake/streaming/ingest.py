"""Streaming ingest of the raw feeds into the keyed collections.

Two queries share the feed.  Rejected rows go to a quarantine through the
exactly-once file sink.  Valid rows are added, micro-batch by micro-batch, to the
stored collection, where the document greatest by ``(loaded_at, src_file)`` counts.
Reports can be kept current on the way: each micro-batch then looks up the documents it
replaces, takes them off the counts and adds its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions.validity import is_iso_date_or_null, is_plain_decimal_or_null, iso_date, plain_decimal
from tourlake.operators.collections import ARRIVAL_ORDER, TOUR_COLUMNS, TOURIST_COLUMNS, latest_per_key
from tourlake.sources.tables import SCHEMAS
from tourlake.streaming.common import read_feed, run_to_completion
from tourlake.streaming.tables import RunTable, newest_rows, row_counts, signed_changes


@dataclass(frozen=True)
class Collection:
    """How one feed becomes a collection: key, mapped field, and coercion."""

    feed: str
    key: str
    columns: tuple[str, ...]
    field: str

    def valid(self) -> Column:
        if self.field == "tour_date":
            return is_iso_date_or_null(self.field)
        return is_plain_decimal_or_null(self.field)

    def coerce(self) -> Column:
        if self.field == "tour_date":
            return iso_date(self.field)
        return plain_decimal(self.field)


TOURISTS = Collection("tourist_docs", "tourist_id", TOURIST_COLUMNS, "tour_date")
TOURS = Collection("tour_docs", "tour_id", TOUR_COLUMNS, "price")


def _stored(spec: Collection, state_dir: str) -> RunTable:
    """The stored columns as the feed has them, with the order of arrival."""
    return newest_rows(f"{state_dir}/collection", spec.key, SCHEMAS[spec.feed], spec.columns)


@dataclass(frozen=True)
class Counted:
    """What a report counts: documents for each combination of ``values``, whose names and types are ``fields``."""

    fields: str
    values: tuple[Column, ...]

    def table(self, state_dir: str) -> RunTable:
        return row_counts(f"{state_dir}/counts", T.StructType.fromDDL(self.fields))


def ingest_stream(
    spark: SparkSession,
    source: str,
    spec: Collection,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    counted: Counted | None = None,
) -> None:
    """Run the quarantine and upsert queries of ``spec`` over the feed at ``source``.

    With ``counted``, its counts are kept current too; a job must pass the same whenever it resumes.
    """
    feed = read_feed(spark, source, spec.feed, max_files_per_trigger)
    rejected = feed.where(~spec.valid()).select(
        "src_file",
        spec.key,
        F.lit(spec.field).alias("field"),
        F.col(spec.field).alias("raw_value"),
        "loaded_at",
    )
    run_to_completion(
        rejected.writeStream.format("parquet").option("path", f"{state_dir}/quarantine"),
        f"{state_dir}/checkpoints/quarantine",
        once,
    )
    stored, counts = _stored(spec, state_dir), counted and counted.table(state_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = stored.combine(batch).persist()
        if counts:
            old = stored.find(new.select(spec.key), batch_id).persist()
            counts.add(signed_changes(old, new, spec.key, dict(zip(counts.sort_by, counted.values))), batch_id)
            old.unpersist()
        stored.add(new, batch_id)
        new.unpersist()

    run_to_completion(
        feed.where(spec.valid()).writeStream.foreachBatch(add),
        f"{state_dir}/checkpoints/collection",
        once,
    )


def collection(spark: SparkSession, spec: Collection, state_dir: str) -> DataFrame:
    """The stored collection as of the last complete micro-batch."""
    return _stored(spec, state_dir).read(spark).withColumn(spec.field, spec.coerce()).select(*spec.columns)


def quarantine(spark: SparkSession, spec: Collection, state_dir: str) -> DataFrame:
    """Rejected documents, one row per file."""
    fields = {f.name: f.dataType.simpleString() for f in SCHEMAS[spec.feed].fields}
    schema = f"src_file string, {spec.key} bigint, field string, raw_value {fields[spec.field]}, loaded_at timestamp"
    rows = spark.read.schema(schema).parquet(f"{state_dir}/quarantine")
    return latest_per_key(rows, "src_file", [spec.key, "field", "raw_value", "loaded_at"], order=())
