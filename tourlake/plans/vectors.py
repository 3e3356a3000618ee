"""Vector jobs over tourist name embeddings: loads, lookups, neighbours, embedding and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.operators import vectors as V
from tourlake.operators.collections import current_tourists
from tourlake.operators.relational import label_with_default
from tourlake.operators.vector_index import build_index, search_index
from tourlake.plans import inputs
from tourlake.plans.collections_sql import CURRENT_TOURISTS_SQL
from tourlake.session import scratch_path
from tourlake.sources.files import move_to_new, refuse_overwriting_inputs
from tourlake.sources.tables import read_table

EMBEDDING_DIM = 312


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tourist_vectors")


def vector_lookup(spark: SparkSession, tables_dir: str, tourist_id: int = 1) -> DataFrame:
    """One stored embedding by tourist id; the key filter is pushed into the scan."""
    return _vectors(spark, tables_dir).where(F.col("tourist_id") == F.lit(tourist_id))


VECTOR_LOOKUP_SQL = "SELECT tourist_id, embedding FROM tourist_vectors WHERE tourist_id = 1"


def distance_to_probe(spark: SparkSession, tables_dir: str, probe_id: int = 1) -> DataFrame:
    """Euclidean distance from every stored vector to the vector of ``probe_id``."""
    return V.distances_to_probe(_vectors(spark, tables_dir), "tourist_id", probe_id)


# Float elements are widened to double before subtracting, as the job does.
DISTANCE_TO_PROBE_SQL = """
WITH probe AS (SELECT embedding AS p FROM tourist_vectors WHERE tourist_id = 1)
SELECT v.tourist_id,
       sqrt(list_sum(list_transform(list_zip(v.embedding, (SELECT p FROM probe)),
                                    lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ** 2))) AS distance
FROM tourist_vectors v
"""


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.tourists(spark, tables_dir, ["tourist_name"])


def _named(spark: SparkSession, tables_dir: str, nearest: DataFrame) -> DataFrame:
    """The few ``nearest`` tourists with their current names; only their documents are gathered."""
    # Both joins need these rows, and finding them reads every vector.
    nearest = spark.createDataFrame(nearest.collect(), nearest.schema)
    docs = read_table(spark, tables_dir, "tourist_docs").join(F.broadcast(nearest.select("tourist_id")), "tourist_id", "left_semi")
    labelled = label_with_default(nearest, current_tourists(docs, ["tourist_name"]), "tourist_id", "tourist_name")
    return labelled.select("rank", "tourist_id", "distance", "tourist_name")


def similar_tourists(spark: SparkSession, tables_dir: str, probe_id: int = 1, k: int = 4) -> DataFrame:
    """The ``k`` tourists nearest ``probe_id`` by name embedding (probe included), with names."""
    return _named(spark, tables_dir, V.nearest_to_probe(_vectors(spark, tables_dir), "tourist_id", probe_id, k))


SIMILAR_TOURISTS_SQL = (
    "WITH"
    + CURRENT_TOURISTS_SQL
    + """,
d AS ("""
    + DISTANCE_TO_PROBE_SQL
    + """),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY distance ASC NULLS LAST, tourist_id) AS INTEGER) AS rank, tourist_id, distance
  FROM d ORDER BY distance ASC NULLS LAST, tourist_id LIMIT 4
)
SELECT t.rank, t.tourist_id, t.distance, coalesce(nullif(c.tourist_name, ''), 'N/A') AS tourist_name
FROM top t LEFT JOIN current_tourists c USING (tourist_id)
"""
)


def tourist_lookup_with_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's tourist id labelled with the current name, or N/A when unknown or unnamed."""
    ids = _vectors(spark, tables_dir).select("tourist_id")
    labelled = label_with_default(ids, _labels(spark, tables_dir), "tourist_id", "tourist_name")
    return labelled.select("tourist_id", F.col("tourist_name").alias("label"))


TOURIST_LOOKUP_WITH_DEFAULT_SQL = (
    "WITH"
    + CURRENT_TOURISTS_SQL
    + """
SELECT v.tourist_id, coalesce(nullif(c.tourist_name, ''), 'N/A') AS label
FROM tourist_vectors v LEFT JOIN current_tourists c USING (tourist_id)
"""
)


def store_vectors(vectors: DataFrame, path: str, key: str = "tourist_id") -> DataFrame:
    """Check a vector table (no nulls, one length, unique ids) and replace the table at ``path``.

    The rows are computed once and staged; when a check fails, the old table stays in place.
    Where there is no old table, the staged one is moved there instead of written again.
    """
    spark = vectors.sparkSession
    refuse_overwriting_inputs(vectors, path)
    staging = scratch_path(spark, "staged-vectors")
    vectors.select(key, "embedding").write.parquet(staging)
    staged = spark.read.parquet(staging)
    V.check_vectors(staged, key)
    if not move_to_new(spark, staging, path):
        staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_tourist_vectors(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Recreate the vector table from the tourist embeddings after validating them."""
    return store_vectors(_vectors(spark, tables_dir), out_path or scratch_path(spark, "tourist-vectors"))


LOAD_TOURIST_VECTORS_SQL = "SELECT tourist_id, embedding FROM tourist_vectors"


def embed_tourist_names(spark: SparkSession, tables_dir: str, encoder_factory=None, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Batch inference: a fixed-length embedding of every current tourist's name.

    ``encoder_factory`` builds the sentence encoder once per task; the default
    is the model-free hashed n-gram encoder.
    """
    factory = encoder_factory or (lambda: V.HashedNgramEncoder(dim))
    names = inputs.tourists(spark, tables_dir, ["tourist_name"])
    return V.embed(names, "tourist_name", "embedding", factory, dim).select("tourist_id", "embedding")


def embed_name_and_review(spark: SparkSession, tables_dir: str, encoder_factory=None, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Batch inference on each current tourist's name followed by the review text."""
    factory = encoder_factory or (lambda: V.HashedNgramEncoder(dim))
    tourists = inputs.tourists(spark, tables_dir, ["tourist_name", "review"])
    text = F.concat_ws(" ", F.col("tourist_name"), F.col("review"))
    return V.embed(tourists.withColumn("_text", text), "_text", "embedding", factory, dim).select("tourist_id", "embedding")


def similar_tourists_from_names(
    spark: SparkSession, tables_dir: str, probe_id: int = 1, k: int = 4, encoder_factory=None, out_path: str | None = None
) -> DataFrame:
    """The whole similarity job: embed current names, store the vectors, find and label the k nearest."""
    embedded = embed_tourist_names(spark, tables_dir, encoder_factory)
    stored = store_vectors(embedded, out_path or scratch_path(spark, "name-vectors"))
    return _named(spark, tables_dir, V.nearest_in_batches(stored, "tourist_id", probe_id, k))


def approx_nearest_tourists(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Approximate ``k`` nearest other tourists of every vector, with exact distances (hashed orderings)."""
    from tourlake.session import work_dir

    work_dir(spark)
    return V.approx_neighbours(_vectors(spark, tables_dir), "tourist_id", k)


def tourist_vector_clusters(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Segments of tourists with similar names: k-means cells of the name embeddings."""
    return V.kmeans_clusters(_vectors(spark, tables_dir), "tourist_id", k)


def stored_vector_search(spark: SparkSession, tables_dir: str, probe_id: int = 1, k: int = 100, index_path: str | None = None) -> DataFrame:
    """The ``k`` tourists nearest to ``probe_id``, found through a stored index: ``rank, tourist_id, distance``.

    The index at ``index_path`` is built anew from the tourist vectors.  To search it
    again without building it, call ``operators.vector_index.search_index``.
    """
    path = (index_path or scratch_path(spark, "vector-index")).rstrip("/")
    if _vectors(spark, tables_dir).isEmpty():
        return spark.createDataFrame([], "rank int, tourist_id bigint, distance double")
    build_index(_vectors(spark, tables_dir), "tourist_id", path)
    return search_index(spark, path, "tourist_id", probe_id, k)[0]
