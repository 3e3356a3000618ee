"""The streaming jobs, each ``job(spark, tables_dir, state_dir=None, ...)``.

``tables_dir`` holds the feeds; the job watches ``<feed>.parquet`` there.
``state_dir`` holds checkpoints and outputs: pass the same folder again to
resume a stopped job.  Without one, a new folder under the shared work folder
is used.  Each job consumes what has landed, then returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.functions.dates import utc_day
from tourlake.functions.validity import is_iso_date_or_null, iso_date
from tourlake.operators import graph as G
from tourlake.operators.collections import latest_per_key
from tourlake.operators.facets import histogram_terms, top_terms
from tourlake.operators.ranking import top_k
from tourlake.operators.relational import named_sales
from tourlake.plans import inputs
from tourlake.session import scratch_path
from tourlake.sources.tables import SCHEMAS, read_table
from tourlake.streaming import ingest as I
from tourlake.streaming.common import batch_log_writer, feed_glob, read_feed, read_log, run_to_completion
from tourlake.streaming.tables import newest_rows


def _state(spark: SparkSession, state_dir: str | None, job: str) -> str:
    return (state_dir or scratch_path(spark, job)).rstrip("/")


def stream_ingest_tourists(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest tourist documents as a stream; the result equals the batch ingest on the same input."""
    state = _state(spark, state_dir, "stream-tourists")
    I.ingest_stream(spark, feed_glob(tables_dir, "tourist_docs"), I.TOURISTS, state, max_files_per_trigger)
    return I.collection(spark, I.TOURISTS, state)


def stream_ingest_tours(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest tour documents as a stream; the result equals the batch ingest on the same input."""
    state = _state(spark, state_dir, "stream-tours")
    I.ingest_stream(spark, feed_glob(tables_dir, "tour_docs"), I.TOURS, state, max_files_per_trigger)
    return I.collection(spark, I.TOURS, state)


def _tourist_counts(spark: SparkSession, tables_dir: str, state_dir: str | None, max_files_per_trigger: int | None, counted: I.Counted) -> DataFrame:
    """The counts that the ingest of tourists keeps current; only the counts are read."""
    state = _state(spark, state_dir, "stream-counts")
    I.ingest_stream(spark, feed_glob(tables_dir, "tourist_docs"), I.TOURISTS, state, max_files_per_trigger, counted=counted)
    return counted.table(state).read(spark)


def stream_tourist_country_facet(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The tourist country facet, kept current while documents stream in and replace one another."""
    counted = I.Counted("key string", (F.col("country"),))
    counts = _tourist_counts(spark, tables_dir, state_dir, max_files_per_trigger, counted)
    return top_terms(counts.where("key IS NOT NULL").withColumnRenamed("n", "doc_count"), 20)


def stream_sales_by_year_country(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The yearly purchase histogram with top countries, kept current while purchases stream in and replace one another."""
    counted = I.Counted("bucket date, key string", (F.trunc(iso_date("tour_date"), "year"), F.col("country")))
    counts = _tourist_counts(spark, tables_dir, state_dir, max_files_per_trigger, counted)
    return histogram_terms(counts.where("bucket IS NOT NULL").withColumnRenamed("n", "doc_count"), "year", 20)


def stream_popular_tours(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The five most sold tour names, from purchase counts kept current by the stream and the tours collection."""
    counts = _tourist_counts(spark, tables_dir, state_dir, max_files_per_trigger, I.Counted("tour_id bigint", (F.col("tour_id"),)))
    sales = named_sales(counts.withColumnRenamed("n", "sales_count"), inputs.tours(spark, tables_dir, ["name"]), ["name"])
    return top_k(sales, [F.desc("sales_count"), F.asc_nulls_last("name")], 5).select("rank", "name", "sales_count")


def stream_documents_per_hour(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Documents per one-hour event-time window of ``sent_at``, tolerating one hour of lateness.

    The watermark trails the greatest ``sent_at`` seen by one hour; rows behind
    it are dropped by the state store, which also forgets closed windows.  Each
    micro-batch logs the windows it updated with their running totals; the
    result keeps the newest total per window.
    """
    state = _state(spark, state_dir, "stream-hourly")
    feed = read_feed(spark, feed_glob(tables_dir, "tourist_docs"), "tourist_docs", max_files_per_trigger)
    counts = (
        feed.withWatermark("sent_at", "1 hour")
        .groupBy(F.window("sent_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .select(F.col("window.start").alias("window_start"), "documents")
    )
    run_to_completion(
        counts.writeStream.outputMode("update").foreachBatch(batch_log_writer(f"{state}/windows")),
        f"{state}/checkpoints/windows",
    )
    log = read_log(spark, f"{state}/windows", "window_start timestamp, documents bigint, batch int")
    return latest_per_key(log, "window_start", ["documents"], order=("batch",))


def stream_late_document_quarantine(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Divert documents loaded more than one hour after they were sent to a review table.

    Files may land in any order, so there is no watermark: each late row is kept, and
    copies of a file become one row when the table is read.
    """
    state = _state(spark, state_dir, "stream-late")
    feed = read_feed(spark, feed_glob(tables_dir, "tourist_docs"), "tourist_docs", max_files_per_trigger)
    delay = F.unix_micros("loaded_at") - F.unix_micros("sent_at")
    late = (
        feed.where(delay > F.lit(3600 * 1_000_000))
        .select(
            "src_file",
            "tourist_id",
            "sent_at",
            "loaded_at",
            F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        )
    )
    run_to_completion(
        late.writeStream.format("parquet").option("path", f"{state}/late"), f"{state}/checkpoints/late"
    )
    schema = "src_file string, tourist_id bigint, sent_at timestamp, loaded_at timestamp, delay_seconds bigint"
    rows = spark.read.schema(schema).parquet(f"{state}/late")
    return latest_per_key(rows, "src_file", ["tourist_id", "sent_at", "loaded_at", "delay_seconds"], order=())


def stream_daily_arrivals(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per UTC day of arrival: rows, distinct files, distinct tourists and rejected rows.

    Each micro-batch logs its row counts and its distinct (day, file) and
    (day, tourist) pairs; distinct counts are exact over the whole log.
    """
    state = _state(spark, state_dir, "stream-daily")
    feed = read_feed(spark, feed_glob(tables_dir, "tourist_docs"), "tourist_docs", max_files_per_trigger)
    daily = feed.select(
        utc_day(F.col("loaded_at")).alias("day"),
        "src_file",
        "tourist_id",
        (~is_iso_date_or_null("tour_date")).cast("int").alias("invalid"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.sum("invalid").alias("invalid")).write.mode(
            "overwrite"
        ).parquet(f"{state}/counts/batch={batch_id}")
        batch.select("day", "src_file").distinct().write.mode("overwrite").parquet(f"{state}/files/batch={batch_id}")
        batch.select("day", "tourist_id").distinct().write.mode("overwrite").parquet(
            f"{state}/tourists/batch={batch_id}"
        )
        batch.unpersist()

    run_to_completion(daily.writeStream.foreachBatch(per_batch), f"{state}/checkpoints/daily")
    counts = read_log(spark, f"{state}/counts", "day date, rows bigint, invalid bigint, batch int").groupBy("day").agg(
        F.sum("rows").alias("rows"), F.sum("invalid").cast("long").alias("invalid")
    )
    files = read_log(spark, f"{state}/files", "day date, src_file string, batch int").groupBy("day").agg(
        F.count_distinct("src_file").alias("files")
    )
    tourists = read_log(spark, f"{state}/tourists", "day date, tourist_id bigint, batch int").groupBy("day").agg(
        F.count_distinct("tourist_id").alias("tourists")
    )
    return counts.join(files, "day").join(tourists, "day").select("day", "rows", "files", "tourists", "invalid")


def stream_graph_edges(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge purchase edges into the graph as tourist documents arrive.

    Each micro-batch merges its tourists' newest names into the stored Tourist nodes
    (``streamed_tourist_nodes`` reads them) and appends its new edges (valid date,
    tour end among Tour nodes or current tours).
    Edges accumulate; the result is the stored edges plus all appended ones,
    each distinct edge once, so redelivery and restarts add nothing.
    """
    state = _state(spark, state_dir, "stream-edges")
    feed = read_feed(spark, feed_glob(tables_dir, "tourist_docs"), "tourist_docs", max_files_per_trigger)
    nodes = read_table(spark, tables_dir, "graph_nodes")
    known_tours = (
        G.nodes_of(nodes, G.TOUR)
        .select(F.col("node_id").alias("dst_id"))
        .unionByName(inputs.tours(spark, tables_dir, ["tour_id"]).select(F.col("tour_id").cast("string").alias("dst_id")))
        .distinct()
    )

    names = newest_rows(f"{state}/tourist_nodes", "tourist_id", SCHEMAS["tourist_docs"], ["tourist_name"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(is_iso_date_or_null("tour_date")).persist()
        names.add(valid, batch_id)
        edges = valid.where(F.col("tour_id").isNotNull() & F.col("tour_date").isNotNull()).select(
            F.col("tourist_id").cast("string").alias("src_id"),
            F.col("tour_id").cast("string").alias("dst_id"),
            F.date_format(iso_date("tour_date"), "yyyy-MM-dd").alias("trip_date"),
        )
        kept = edges.join(known_tours, "dst_id", "left_semi").distinct()
        kept.select("src_id", "dst_id", "trip_date").write.mode("overwrite").parquet(f"{state}/edges/batch={batch_id}")
        valid.unpersist()

    run_to_completion(feed.writeStream.foreachBatch(per_batch), f"{state}/checkpoints/edges")
    added = read_log(spark, f"{state}/edges", "src_id string, dst_id string, trip_date string, batch int")
    return G.merge_edges(read_table(spark, tables_dir, "bought_edges"), added.select("src_id", "dst_id", "trip_date"))


def streamed_tourist_nodes(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """The Tourist nodes (node_id, name) with the names that ``stream_graph_edges`` has merged."""
    names = newest_rows(f"{state_dir.rstrip('/')}/tourist_nodes", "tourist_id", SCHEMAS["tourist_docs"], ["tourist_name"]).read(spark)
    fresh = names.select(F.col("tourist_id").cast("string").alias("node_id"), F.col("tourist_name").alias("name"))
    return G.merge_nodes(G.nodes_of(read_table(spark, tables_dir, "graph_nodes"), G.TOURIST), fresh, "node_id", ["name"]).select("node_id", "name")


# With the whole feed in one micro-batch nothing is late, so every row counts.
DOCUMENTS_PER_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start, count(*) AS documents
FROM tourist_docs GROUP BY 1
"""

LATE_DOCUMENT_QUARANTINE_SQL = """
SELECT DISTINCT src_file, tourist_id, sent_at, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM tourist_docs WHERE epoch_us(loaded_at) - epoch_us(sent_at) > 3600000000
"""

DAILY_ARRIVALS_SQL = r"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS rows, count(DISTINCT src_file) AS files,
       count(DISTINCT tourist_id) AS tourists,
       count(*) FILTER (WHERE tour_date IS NOT NULL AND NOT (regexp_full_match(tour_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                            AND try_strptime(tour_date, '%Y-%m-%d') IS NOT NULL))
         AS invalid
FROM tourist_docs GROUP BY 1
"""

GRAPH_EDGES_SQL = r"""
WITH valid AS (
  SELECT * FROM tourist_docs
  WHERE tour_id IS NOT NULL AND regexp_full_match(tour_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(tour_date, '%Y-%m-%d') IS NOT NULL
),
current_tours AS (
  SELECT tour_id FROM tour_docs WHERE price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
),
known AS (
  SELECT node_id AS dst_id FROM graph_nodes WHERE node_label = 'Tour'
  UNION SELECT CAST(tour_id AS VARCHAR) FROM current_tours
)
SELECT src_id, dst_id, trip_date FROM bought_edges
UNION
SELECT CAST(tourist_id AS VARCHAR), CAST(tour_id AS VARCHAR), tour_date FROM valid
WHERE CAST(tour_id AS VARCHAR) IN (SELECT dst_id FROM known)
"""
