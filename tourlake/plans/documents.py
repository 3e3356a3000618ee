"""Document collections: ingest with quarantine, audits, lookups and exports.

The ingest jobs turn raw feeds into the two collections: rows are validated by
the collection mapping, rejects go to a quarantine table with the offending
field and value, and per key the latest valid document replaces the earlier
one whole.  The other jobs here inspect the feeds and the collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions.validity import in_decimal, is_plain_decimal_or_null, iso_date, loose_number, plain_decimal
from tourlake.operators.collections import (
    as_of,
    current_tourists,
    current_tours,
    latest_per_key,
    tour_rejects,
    tourist_rejects,
    valid_tour_rows,
    valid_tourist_rows,
)
from tourlake.operators.duplicates import find_duplicates
from tourlake.operators.ranking import global_row_number
from tourlake.plans import inputs
from tourlake.plans.collections_sql import (
    BOTH_COLLECTIONS_SQL,
    CURRENT_TOURISTS_SQL,
    CURRENT_TOURS_SQL,
    current_tourists_sql,
)
from tourlake.session import scratch_path, stored
from tourlake.sources.files import refuse_overwriting_inputs
from tourlake.sources.tables import read_table


def store_collection(collection: DataFrame, rejects: DataFrame, collection_path: str, quarantine_path: str) -> DataFrame:
    """Replace the stored collection and its quarantine, then read the collection back."""
    refuse_overwriting_inputs(collection, collection_path)
    refuse_overwriting_inputs(rejects, quarantine_path)
    rejects.write.mode("overwrite").parquet(quarantine_path)
    collection.write.mode("overwrite").parquet(collection_path)
    return collection.sparkSession.read.parquet(collection_path)


def ingest_tourists(
    spark: SparkSession, tables_dir: str, collection_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Load tourist documents into the tourists collection, quarantining bad dates."""
    docs = read_table(spark, tables_dir, "tourist_docs")
    return store_collection(
        current_tourists(docs),
        tourist_rejects(docs),
        collection_path or scratch_path(spark, "tourists"),
        quarantine_path or scratch_path(spark, "tourists-quarantine"),
    )


INGEST_TOURISTS_SQL = "WITH" + CURRENT_TOURISTS_SQL + "\nSELECT * FROM current_tourists"


def ingest_tours(
    spark: SparkSession, tables_dir: str, collection_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Load tour documents into the tours collection, quarantining unreadable prices."""
    docs = read_table(spark, tables_dir, "tour_docs")
    return store_collection(
        current_tours(docs),
        tour_rejects(docs),
        collection_path or scratch_path(spark, "tours"),
        quarantine_path or scratch_path(spark, "tours-quarantine"),
    )


INGEST_TOURS_SQL = "WITH" + CURRENT_TOURS_SQL + "\nSELECT * FROM current_tours"


def tourist_document_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tourist ingest's quarantine: one row per rejected file, field and raw value."""
    return tourist_rejects(read_table(spark, tables_dir, "tourist_docs"))


TOURIST_DOCUMENT_REJECTS_SQL = r"""
SELECT DISTINCT src_file, tourist_id, 'tour_date' AS field, tour_date AS raw_value, loaded_at
FROM tourist_docs
WHERE tour_date IS NOT NULL
  AND NOT (regexp_full_match(tour_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(tour_date, '%Y-%m-%d') IS NOT NULL)
"""


def tour_document_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tour ingest's quarantine: one row per rejected file, field and raw value."""
    return tour_rejects(read_table(spark, tables_dir, "tour_docs"))


TOUR_DOCUMENT_REJECTS_SQL = r"""
SELECT DISTINCT src_file, tour_id, 'price' AS field, price AS raw_value, loaded_at
FROM tour_docs
WHERE price IS NOT NULL AND NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
"""


def tour_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded version of every tour, numbered, with its validity and the current one marked.

    No window is partitioned by tour, so a tour with a huge number of versions
    is no hot spot: files are numbered in one balanced global order of
    (tour, arrival), a version is its position minus the tour's first position,
    and the current version is the newest valid one, found by an aggregation
    that pre-combines in every task.
    """
    docs = read_table(spark, tables_dir, "tour_docs")
    files = latest_per_key(docs, "src_file", ["tour_id", "loaded_at", "price"], order=())
    files = files.withColumn("valid", is_plain_decimal_or_null("price"))
    numbered = global_row_number(files, [F.asc("tour_id"), F.asc("loaded_at"), F.asc("src_file")], "_pos")
    per_tour = numbered.groupBy("tour_id").agg(
        F.min("_pos").alias("_first"),
        F.max(F.when(F.col("valid"), F.struct("loaded_at", "src_file"))).alias("_newest_valid"),
    ).checkpoint()  # so that both sides are plain shuffles and a tour with very many versions can be split
    arrival = F.struct("loaded_at", "src_file")
    return numbered.join(per_tour, "tour_id").select(
        "tour_id",
        "src_file",
        "loaded_at",
        (F.col("_pos") - F.col("_first") + 1).cast("int").alias("version"),
        "price",
        "valid",
        F.coalesce(F.col("_newest_valid") == arrival, F.lit(False)).alias("current"),
    )


TOUR_VERSION_HISTORY_SQL = r"""
WITH files AS (
  SELECT DISTINCT tour_id, src_file, loaded_at, price,
         (price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')) AS valid
  FROM tour_docs
), numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tour_id ORDER BY loaded_at, src_file) AS INTEGER) AS version,
         row_number() OVER (PARTITION BY tour_id, valid ORDER BY loaded_at DESC, src_file DESC) AS newest
  FROM files
)
SELECT tour_id, src_file, loaded_at, version, price, valid, (valid AND newest = 1) AS current FROM numbered
"""


def collection_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents each collection holds after ingest (distinct keys with a valid row)."""
    tours = valid_tour_rows(read_table(spark, tables_dir, "tour_docs")).agg(
        F.lit("tours").alias("collection"), F.count_distinct("tour_id").alias("doc_count")
    )
    tourists = valid_tourist_rows(read_table(spark, tables_dir, "tourist_docs")).agg(
        F.lit("tourists").alias("collection"), F.count_distinct("tourist_id").alias("doc_count")
    )
    return tours.unionByName(tourists)


COLLECTION_DOC_COUNTS_SQL = (
    "WITH"
    + BOTH_COLLECTIONS_SQL
    + """
SELECT 'tours' AS collection, count(*) AS doc_count FROM current_tours
UNION ALL
SELECT 'tourists' AS collection, count(*) AS doc_count FROM current_tourists
"""
)


def tourist_lookup(spark: SparkSession, tables_dir: str, tourist_id: int = 1) -> DataFrame:
    """One tourist's current document; the key filter is pushed into the scan."""
    docs = read_table(spark, tables_dir, "tourist_docs").where(F.col("tourist_id") == F.lit(tourist_id))
    return current_tourists(docs)


TOURIST_LOOKUP_SQL = "WITH" + CURRENT_TOURISTS_SQL + "\nSELECT * FROM current_tourists WHERE tourist_id = 1"


def fetch_sample_documents(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` current tourists with the smallest ids, for inspection.

    The ids are chosen first, so that only their documents are gathered whole.
    """
    docs = valid_tourist_rows(read_table(spark, tables_dir, "tourist_docs"))
    first = docs.select("tourist_id").distinct().orderBy("tourist_id").limit(n)
    return current_tourists(docs.join(F.broadcast(first), "tourist_id", "left_semi")).orderBy("tourist_id")


FETCH_SAMPLE_DOCUMENTS_SQL = (
    "WITH" + CURRENT_TOURISTS_SQL + "\nSELECT * FROM current_tourists ORDER BY tourist_id LIMIT 1000"
)


def tourists_as_of(spark: SparkSession, tables_dir: str, moment: str = "2022-11-15 00:00:00") -> DataFrame:
    """The tourists collection as it stood at load time ``moment`` (UTC)."""
    docs = read_table(spark, tables_dir, "tourist_docs")
    # An explicit offset makes the cutoff the same instant whatever the session time zone.
    cutoff = F.lit(f"{moment}+00:00").cast("timestamp")
    return current_tourists(as_of(docs, cutoff))


TOURISTS_AS_OF_SQL = "WITH" + current_tourists_sql("2022-11-15 00:00:00") + "\nSELECT * FROM current_tourists"


def namesake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current tourists share each exact name (null and empty are groups too)."""
    tourists = inputs.tourists(spark, tables_dir, ["tourist_name"])
    return tourists.groupBy("tourist_name").agg(F.count(F.lit(1)).alias("tourists"))


NAMESAKE_COUNTS_SQL = (
    "WITH" + CURRENT_TOURISTS_SQL + "\nSELECT tourist_name, count(*) AS tourists FROM current_tourists GROUP BY 1"
)


def duplicate_document_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tourist with several loaded rows: rows, files, distinct versions, first and last load."""
    docs = read_table(spark, tables_dir, "tourist_docs")
    content = ["tourist_name", "tour_date", "tour_id", "country", "visa_info", "review"]
    per_file = docs.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("tourist_id", "loaded_at", *content)).alias("doc"),
    )
    return (
        per_file.groupBy(F.col("doc.tourist_id").alias("tourist_id"))
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("files"),
            F.count_distinct(F.struct(*[F.col("doc")[c].alias(c) for c in content])).alias("versions"),
            F.min("doc.loaded_at").alias("first_loaded"),
            F.max("doc.loaded_at").alias("last_loaded"),
        )
        .where(F.col("rows") > 1)
    )


DUPLICATE_DOCUMENT_REPORT_SQL = r"""
SELECT tourist_id, count(*) AS rows, count(DISTINCT src_file) AS files,
       count(DISTINCT (tourist_name, tour_date, tour_id, country, visa_info, review)) AS versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM tourist_docs GROUP BY tourist_id HAVING count(*) > 1
"""


def parse_tour_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tour file's price text read leniently as a number; unreadable text gives null."""
    docs = read_table(spark, tables_dir, "tour_docs")
    files = latest_per_key(docs, "src_file", ["tour_id", "price"], order=())
    return files.select("src_file", "tour_id", F.col("price").alias("raw"), loose_number("price").alias("price"))


PARSE_TOUR_PRICES_SQL = r"""
SELECT DISTINCT src_file, tour_id, price AS raw,
  CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
FROM tour_docs
"""


def price_stats_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tours, priced tours, and min, max and mean price per destination country."""
    tours = inputs.tours(spark, tables_dir, ["country", "price"])
    return tours.groupBy("country").agg(
        F.count(F.lit(1)).alias("tours"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        in_decimal("price", F.avg).alias("avg_price"),
    )


PRICE_STATS_BY_COUNTRY_SQL = (
    "WITH"
    + CURRENT_TOURS_SQL
    + """
SELECT country, count(*) AS tours, count(price) AS priced, min(price) AS min_price,
       max(price) AS max_price, CAST(avg(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS avg_price
FROM current_tours GROUP BY country
"""
)


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of current tour prices per country.

    ``percentile_approx`` keeps a bounded quantile sketch per country and merges
    the sketches across tasks; its rank error is at most 1/``accuracy`` of the
    group size, and every answer is a price that occurs in the group.
    """
    tours = inputs.tours(spark, tables_dir, ["country", "price"]).where(F.col("price").isNotNull())
    quantiles = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        tours.groupBy("country")
        .agg(F.count(F.lit(1)).alias("priced"), quantiles.alias("_q"))
        .select("country", "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def export_json_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tourists collection as UTF-8 JSON lines with the original Cyrillic field names.

    Returns ``tourist_id, document`` read back from the written folder.
    """
    out_dir = out_dir or scratch_path(spark, "tourists-json")
    tourists = inputs.tourists(spark, tables_dir)
    document = F.to_json(
        F.struct(
            F.col("tourist_id").alias("id_туриста"),
            F.col("tourist_name").alias("персональные_данные"),
            F.date_format("tour_date", "yyyy-MM-dd").alias("дата_тура"),
            F.col("tour_id").alias("id_тура"),
            F.col("country").alias("страна"),
            F.col("visa_info").alias("сведения_о_визе"),
            F.col("review").alias("отзыв"),
        ),
        {"ignoreNullFields": "true"},
    )
    tourists.select(document.alias("value")).write.mode("overwrite").option("encoding", "UTF-8").text(out_dir)
    written = spark.read.option("encoding", "UTF-8").text(out_dir)
    key = F.from_json("value", T.StructType([T.StructField("id_туриста", T.LongType())]))
    return written.select(key["id_туриста"].alias("tourist_id"), F.col("value").alias("document"))


def tour_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid tour version whose price differs from the tour's previous valid version.

    Rows: ``tour_id, src_file, loaded_at, previous_price, price, change`` (a null
    price counts as a value, so setting or clearing a price is a change; the
    first valid version of a tour has nothing to compare with and is not
    listed).  Valid versions are numbered in one balanced global order of
    (tour, arrival) and each is joined to the position before it, so no window
    gathers all versions of a tour in one task.
    """
    docs = valid_tour_rows(read_table(spark, tables_dir, "tour_docs"))
    files = latest_per_key(docs, "src_file", ["tour_id", "loaded_at", "price"], order=())
    files = files.withColumn("price", plain_decimal("price"))
    numbered = global_row_number(files, [F.asc("tour_id"), F.asc("loaded_at"), F.asc("src_file")], "_pos")
    previous = numbered.select(
        F.col("tour_id").alias("_prev_tour"), (F.col("_pos") + 1).alias("_pos"), F.col("price").alias("previous_price")
    )
    paired = numbered.join(previous, "_pos").where(F.col("_prev_tour") == F.col("tour_id"))
    return paired.where(~F.col("price").eqNullSafe(F.col("previous_price"))).select(
        "tour_id",
        "src_file",
        "loaded_at",
        "previous_price",
        "price",
        (F.col("price") - F.col("previous_price")).alias("change"),
    )


TOUR_PRICE_CHANGES_SQL = r"""
WITH files AS (
  SELECT DISTINCT tour_id, src_file, loaded_at, CAST(price AS DOUBLE) AS price
  FROM tour_docs WHERE price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
), ordered AS (
  SELECT *, lag(price) OVER (PARTITION BY tour_id ORDER BY loaded_at, src_file) AS previous_price,
         row_number() OVER (PARTITION BY tour_id ORDER BY loaded_at, src_file) AS n
  FROM files
)
SELECT tour_id, src_file, loaded_at, previous_price, price, price - previous_price AS change
FROM ordered WHERE n > 1 AND price IS DISTINCT FROM previous_price
"""


def tourist_trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct purchase (tour, trip date) each tourist's valid documents ever named.

    The collection keeps only a tourist's latest document; this keeps all of
    them.  Rows: ``tourist_id, tour_id, tour_date, files`` (distinct files that
    named the purchase), ``first_loaded`` and ``last_loaded``.  One grouped
    pass, pre-aggregated per task, so repeated deliveries cost nothing extra.
    """
    docs = valid_tourist_rows(read_table(spark, tables_dir, "tourist_docs"))
    purchases = docs.where(F.col("tour_id").isNotNull() & F.col("tour_date").isNotNull())
    return purchases.groupBy("tourist_id", "tour_id", iso_date("tour_date").alias("tour_date")).agg(
        F.count_distinct("src_file").alias("files"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


TOURIST_TRIP_HISTORY_SQL = r"""
SELECT tourist_id, tour_id, CAST(tour_date AS DATE) AS tour_date, count(DISTINCT src_file) AS files,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM tourist_docs
WHERE tour_id IS NOT NULL AND tour_date IS NOT NULL
  AND regexp_full_match(tour_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(tour_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2, 3
"""


def duplicate_tourists(spark: SparkSession, tables_dir: str, least: float = 0.9) -> DataFrame:
    """Tourists who were probably entered twice, under different ids and spellings: ``tourist_id, person, probability, tourist_name``.

    ``person`` is the smallest tourist_id of the same person.  Entries are compared if their names begin alike and they share
    the trip, or its date and the review.
    """
    fields = ["country", "visa_info", "tour_id", "tour_date", "review"]
    people = stored(inputs.tourists(spark, tables_dir, ["tourist_name", *fields]), "people")
    found = find_duplicates(people, "tourist_id", "tourist_name", fields, [["tour_id", "tour_date"], ["tour_date", "review"]], least)
    return found.join(people.select("tourist_id", "tourist_name"), "tourist_id")
