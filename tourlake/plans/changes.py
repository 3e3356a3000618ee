"""Jobs that follow changes: incremental exports, prices at booking time, repairs, and graph upkeep."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.functions.validity import is_iso_date_or_null, is_plain_decimal_or_null, iso_date, plain_decimal
from tourlake.operators import graph as G
from tourlake.operators.as_of import join_as_of
from tourlake.operators.collections import (
    ARRIVAL_ORDER,
    TOUR_COLUMNS,
    TOURIST_COLUMNS,
    current_tourists,
    current_tours,
    latest_per_key,
    valid_tour_rows,
    valid_tourist_rows,
)
from tourlake.plans import inputs
from tourlake.plans.collections_sql import BOTH_COLLECTIONS_SQL, current_tourists_sql
from tourlake.session import scratch_path, work_dir
from tourlake.sources.files import refuse_overwriting_inputs
from tourlake.sources.tables import read_table

SINCE, UNTIL = "2022-11-15 00:00:00", "2022-12-01 00:00:00"


def export_tourist_changes(spark: SparkSession, tables_dir: str, since: str = SINCE, until: str = UNTIL, out_dir: str | None = None) -> DataFrame:
    """The tourists added or replaced between two load times (UTC), with the names of the changed fields.

    Both states come from one grouping, since each is a greatest document per tourist.
    The period has a table of its own under ``out_dir``, which a rerun replaces.
    """
    moment = lambda text: F.lit(f"{text}+00:00").cast("timestamp")
    fields = [c for c in TOURIST_COLUMNS if c != "tourist_id"]
    docs = valid_tourist_rows(read_table(spark, tables_dir, "tourist_docs")).where(F.col("loaded_at") <= moment(until))
    document = F.struct(*ARRIVAL_ORDER, *fields)
    states = docs.groupBy("tourist_id").agg(F.max(document).alias("new"), F.max(F.when(F.col("loaded_at") <= moment(since), document)).alias("old"))
    differs = lambda c: ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(fields)]))
    rows = states.select("tourist_id", F.when(F.col("old").isNull(), "added").otherwise("replaced").alias("change"), changed.alias("changed_fields"), *[f"new.{c}" for c in fields])
    path = f"{(out_dir or scratch_path(spark, 'tourist-changes')).rstrip('/')}/{re.sub('[^0-9]', '', since)}-{re.sub('[^0-9]', '', until)}.parquet"
    result = rows.where((F.col("change") == "added") | (F.size("changed_fields") > 0)).withColumn("tour_date", iso_date("tour_date"))
    refuse_overwriting_inputs(result, path)
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


EXPORT_TOURIST_CHANGES_SQL = (
    "WITH" + current_tourists_sql(SINCE).replace("current_tourists", "old") + "," + current_tourists_sql(UNTIL).replace("current_tourists", "new")
    + """,
compared AS (
  SELECT n.*, CASE WHEN o.tourist_id IS NULL THEN 'added' ELSE 'replaced' END AS change,
         list_filter([CASE WHEN n.country IS DISTINCT FROM o.country THEN 'country' END,
                      CASE WHEN n.review IS DISTINCT FROM o.review THEN 'review' END,
                      CASE WHEN n.tour_date IS DISTINCT FROM o.tour_date THEN 'tour_date' END,
                      CASE WHEN n.tour_id IS DISTINCT FROM o.tour_id THEN 'tour_id' END,
                      CASE WHEN n.tourist_name IS DISTINCT FROM o.tourist_name THEN 'tourist_name' END,
                      CASE WHEN n.visa_info IS DISTINCT FROM o.visa_info THEN 'visa_info' END], lambda x: x IS NOT NULL) AS changed_fields
  FROM new n LEFT JOIN old o USING (tourist_id)
)
SELECT tourist_id, change, changed_fields, tourist_name, tour_date, tour_id, country, visa_info, review
FROM compared WHERE change = 'added' OR len(changed_fields) > 0
"""
)


def purchases_at_booking_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the tour price in force when it was booked, and the current one.

    A purchase was booked when its first document with the same tour and date was sent,
    so sending it again doesn't move the booking.
    """
    work_dir(spark)
    sent = valid_tourist_rows(read_table(spark, tables_dir, "tourist_docs")).groupBy("tourist_id", "tour_id", "tour_date").agg(
        F.min("sent_at").alias("booked_at"), F.max(F.struct(*ARRIVAL_ORDER)).alias("newest")
    )
    current = sent.groupBy("tourist_id").agg(F.max_by(F.struct("tour_id", "booked_at"), "newest").alias("p")).select("tourist_id", "p.*")
    versions = valid_tour_rows(read_table(spark, tables_dir, "tour_docs")).select("tour_id", "loaded_at", "src_file", "price")
    booked = join_as_of(current, versions, "tour_id", "booked_at", "loaded_at", "src_file")
    # Both stored first: a join of plain shuffles can be split where one tour is very common.
    newest = latest_per_key(versions, "tour_id", ["price"]).checkpoint()
    return booked.checkpoint().join(newest, "tour_id").select(
        "tourist_id", "tour_id", "booked_at", F.col("version.src_file").alias("tour_file"),
        plain_decimal("version.price").alias("booked_price"), plain_decimal("price").alias("current_price"),
    )


PURCHASES_AT_BOOKING_PRICE_SQL = (
    "WITH" + BOTH_COLLECTIONS_SQL
    + r""",
valid AS (SELECT DISTINCT * EXCLUDE (services) FROM tour_docs WHERE price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')),
bookings AS (
  SELECT t.tourist_id, t.tour_id, min(d.sent_at) AS booked_at
  FROM current_tourists t JOIN tourist_docs d ON d.tourist_id = t.tourist_id AND d.tour_id IS NOT DISTINCT FROM t.tour_id
    AND d.tour_date IS NOT DISTINCT FROM CAST(t.tour_date AS VARCHAR)
  WHERE t.tour_id IN (SELECT tour_id FROM valid) GROUP BY 1, 2
)
SELECT b.tourist_id, b.tour_id, b.booked_at, v.src_file AS tour_file, CAST(v.price AS DOUBLE) AS booked_price, c.price AS current_price
FROM bookings b JOIN current_tours c USING (tour_id)
LEFT JOIN valid v ON v.tour_id = b.tour_id AND v.loaded_at <= b.booked_at
QUALIFY row_number() OVER (PARTITION BY b.tourist_id ORDER BY v.loaded_at DESC NULLS LAST, v.src_file DESC) = 1
"""
)


def _replayed(docs: DataFrame, key: str, field: str, valid: Column, repaired: Column) -> tuple[DataFrame, DataFrame]:
    """The feed with repaired values in place, and each rejected file with its repair and outcome."""
    marked = docs.withColumns({"_raw": F.when(~valid, F.col(field)), "_fixed": F.when(~valid, repaired)})
    usable = marked.where(F.col("_raw").isNull() | F.col("_fixed").isNotNull()).withColumn(field, F.coalesce("_fixed", field))
    rejected = latest_per_key(marked.where(F.col("_raw").isNotNull()), "src_file", [key, "loaded_at", "_raw", "_fixed"], order=())
    newest = usable.groupBy(key).agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("_newest"))
    outcome = F.when(F.col("_fixed").isNull(), "rejected").when(F.col("_newest") == F.struct(*ARRIVAL_ORDER), "stored").otherwise("outdated")
    report = rejected.join(newest, key, "left").select(
        "src_file", F.col(key).alias("doc_id"), F.col("_raw").alias("raw_value"), F.col("_fixed").alias("repaired_value"), outcome.alias("outcome")
    )
    return usable, report


def replay_quarantined_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair rejected documents whose date or price is only written differently, and store both collections with them.

    Writes ``tourists``, ``tours`` and ``quarantine`` (what stays rejected) under
    ``out_dir`` and returns each rejected file with its repair and what became of it.
    """
    out = (out_dir or scratch_path(spark, "replayed")).rstrip("/")
    dotted = F.regexp_replace("tour_date", r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    date = F.regexp_replace(dotted, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z", "$1")
    price = F.replace(F.regexp_replace("price", r"(?U)\s", ""), F.lit(","), F.lit("."))
    tourist_docs, tour_docs = read_table(spark, tables_dir, "tourist_docs"), read_table(spark, tables_dir, "tour_docs")
    tourists, late = _replayed(tourist_docs, "tourist_id", "tour_date", is_iso_date_or_null("tour_date"), F.when(iso_date(date).isNotNull(), date))
    tours, odd = _replayed(tour_docs, "tour_id", "price", is_plain_decimal_or_null("price"), F.when(plain_decimal(price).isNotNull(), price))
    report = late.select(F.lit("tourists").alias("collection"), "*").unionByName(odd.select(F.lit("tours").alias("collection"), "*"))
    stored = {"tourists": current_tourists(tourists, TOURIST_COLUMNS), "tours": current_tours(tours, TOUR_COLUMNS), "quarantine": report.where("outcome = 'rejected'")}
    for name, table in stored.items():
        refuse_overwriting_inputs(table, f"{out}/{name}.parquet")
        table.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return report


REPLAY_QUARANTINED_DOCUMENTS_SQL = r"""
WITH raw AS (
  SELECT DISTINCT 'tourists' AS collection, src_file, tourist_id AS doc_id, loaded_at, tour_date AS value,
    tour_date IS NULL OR (regexp_full_match(tour_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(tour_date, '%Y-%m-%d') IS NOT NULL) AS valid,
    CASE WHEN regexp_full_match(tour_date, '\d{2}\.\d{2}\.\d{4}') THEN strftime(try_strptime(tour_date, '%d.%m.%Y'), '%Y-%m-%d')
         WHEN regexp_full_match(tour_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN strftime(try_strptime(tour_date, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%d') END AS fixed
  FROM tourist_docs
  UNION ALL
  SELECT DISTINCT 'tours', src_file, tour_id, loaded_at, price, price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'),
    CASE WHEN regexp_full_match(replace(regexp_replace(price, '[\s\p{Z}]', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
         THEN replace(regexp_replace(price, '[\s\p{Z}]', '', 'g'), ',', '.') END
  FROM tour_docs
), newest AS (
  SELECT collection, doc_id, max((loaded_at, src_file)) AS top FROM raw WHERE valid OR fixed IS NOT NULL GROUP BY 1, 2
)
SELECT collection, src_file, doc_id, value AS raw_value, fixed AS repaired_value,
       CASE WHEN fixed IS NULL THEN 'rejected' WHEN top = (loaded_at, src_file) THEN 'stored' ELSE 'outdated' END AS outcome
FROM raw LEFT JOIN newest USING (collection, doc_id) WHERE NOT valid
"""


def graph_resync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every difference between the stored graph and the one that the current collections imply.

    Writes the graph in line with the collections under ``out_dir`` as new tables, so
    the old graph stays as it is; nodes of other labels and the ratings of nodes that
    stay are kept.  Resyncing the new graph finds no difference.
    """
    work_dir(spark)
    out = (out_dir or scratch_path(spark, "resynced-graph")).rstrip("/")
    tours = inputs.tours(spark, tables_dir, ["name", "country", "price"]).select(F.lit(G.TOUR).alias("node_label"), F.col("tour_id").cast("string").alias("node_id"), "name", "country", "price")
    people = inputs.tourists(spark, tables_dir, ["tourist_name", "tour_id", "tour_date"]).checkpoint()
    tourists = people.select(F.lit(G.TOURIST).alias("node_label"), F.col("tourist_id").cast("string").alias("node_id"), F.col("tourist_name").alias("name"))
    implied = tours.unionByName(tourists, allowMissingColumns=True).withColumn("_new", F.lit(True))
    stored = read_table(spark, tables_dir, "graph_nodes").distinct()
    ours = F.col("node_label").isin(G.TOUR, G.TOURIST)
    both = stored.where(ours).withColumn("_old", F.lit(True)).alias("o").join(implied.alias("n"), ["node_label", "node_id"], "full")
    same = lambda c: F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    equal = same("name") & ((F.col("node_label") == G.TOURIST) | (same("country") & same("price")))
    change = F.when(F.col("_old").isNull(), "add").when(F.col("_new").isNull(), "remove").when(~equal, "update")
    # A Tourist node has no other property of its own, so what is stored there stays.
    own = lambda c: F.when(F.col("node_label") == G.TOUR, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
    nodes = both.select("node_label", "node_id", F.col("n.name").alias("name"), own("country"), own("price"), "o.rating", "_new", change.alias("change")).checkpoint()

    known = tours.select(F.col("node_id").alias("dst_id")).checkpoint()
    edges = people.where("tour_date IS NOT NULL").select(F.col("tourist_id").cast("string").alias("src_id"), F.col("tour_id").cast("string").alias("dst_id"), F.date_format("tour_date", "yyyy-MM-dd").alias("trip_date")).join(known, "dst_id", "left_semi").select("src_id", "dst_id", "trip_date")
    old_edges = read_table(spark, tables_dir, "bought_edges").distinct()
    moved = edges.withColumn("n", F.lit(1)).unionByName(old_edges.withColumn("n", F.lit(-1))).groupBy("src_id", "dst_id", "trip_date").agg(F.sum("n").alias("n")).where("n <> 0")

    columns = ["node_label", "node_id", "name", "country", "price", "rating"]
    nodes.where("_new").select(*columns).unionByName(stored.where(~ours).select(*columns)).write.mode("errorifexists").parquet(f"{out}/graph_nodes.parquet")
    edges.write.mode("errorifexists").parquet(f"{out}/bought_edges.parquet")
    none = F.lit(None).cast("string")
    return nodes.where("change IS NOT NULL").select(F.col("node_label").alias("element"), F.col("node_id").alias("id"), none.alias("dst_id"), none.alias("trip_date"), "change").unionByName(
        moved.select(F.lit("BOUGHT").alias("element"), F.col("src_id").alias("id"), "dst_id", "trip_date", F.when(F.col("n") > 0, "add").otherwise("remove").alias("change"))
    )


GRAPH_RESYNC_SQL = (
    "WITH" + BOTH_COLLECTIONS_SQL
    + """,
implied AS (
  SELECT 'Tour' AS element, CAST(tour_id AS VARCHAR) AS id, name, country, price FROM current_tours
  UNION ALL SELECT 'Tourist', CAST(tourist_id AS VARCHAR), tourist_name, NULL, NULL FROM current_tourists
), stored AS (
  SELECT DISTINCT node_label AS element, node_id AS id, name, country, price FROM graph_nodes WHERE node_label IN ('Tour', 'Tourist')
), edges AS (
  SELECT CAST(tourist_id AS VARCHAR) AS id, CAST(tour_id AS VARCHAR) AS dst_id, CAST(tour_date AS VARCHAR) AS trip_date
  FROM current_tourists WHERE tour_date IS NOT NULL AND tour_id IN (SELECT tour_id FROM current_tours)
)
SELECT element, id, NULL AS dst_id, NULL AS trip_date, 'add' AS change FROM implied ANTI JOIN stored USING (element, id)
UNION ALL SELECT element, id, NULL, NULL, 'remove' FROM stored ANTI JOIN implied USING (element, id)
UNION ALL SELECT element, id, NULL, NULL, 'update' FROM implied i JOIN stored s USING (element, id)
  WHERE i.name IS DISTINCT FROM s.name OR (element = 'Tour' AND (i.country IS DISTINCT FROM s.country OR i.price IS DISTINCT FROM s.price))
UNION ALL SELECT 'BOUGHT', *, 'add' FROM (SELECT * FROM edges EXCEPT SELECT src_id, dst_id, trip_date FROM bought_edges)
UNION ALL SELECT 'BOUGHT', *, 'remove' FROM (SELECT src_id, dst_id, trip_date FROM bought_edges EXCEPT SELECT * FROM edges)
"""
)
