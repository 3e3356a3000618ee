"""Loading raw JSON files into freshly created tours and tourists collections.

Files come from people and programs that write ids and prices as text now and then,
so each field is read by the type it has in the file.  A file whose key, price, date
or tour cannot be read goes to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions.validity import ISO_DATE_TEXT, PLAIN_DECIMAL_TEXT, iso_date
from tourlake.operators.collections import latest_per_key
from tourlake.session import scratch_path, stored
from tourlake.sources.files import refuse_overwriting_inputs
from tourlake.sources.tables import create_collection, read_table

#: The declared mapping of both collections.
STORED = T.StructType(
    [
        T.StructField("collection", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("services", T.ArrayType(T.StringType())),
        T.StructField("tour_date", T.DateType()),
        T.StructField("tour_id", T.LongType()),
        T.StructField("visa_info", T.StringType()),
    ]
)


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files ``<folder>/<collection>/*.json``, one JSON document each, as rows (src_file, collection, body, loaded_at).

    Spark passes over files without a single byte, so those give no row.
    """
    files = spark.read.text(f"{folder.rstrip('/')}/*/*.json", wholetext=True)
    parts = F.split(F.col("_metadata.file_path"), "/")
    return files.select(
        F.url_decode(F.element_at(parts, -1)).alias("src_file"), F.element_at(parts, -2).alias("collection"),
        F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def _field(name: str, kind: str = "string") -> Column:
    return F.try_variant_get("_doc", f"$['{name}']", kind)


def _kind(name: str) -> Column:
    """The JSON type of a field, 'VOID' if it is null or absent."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get("_doc", f"$['{name}']", "variant")), F.lit("VOID"))


def _key(name: str) -> Column:
    """A key given as an integer or its decimal text; null if it is neither."""
    whole = (_kind(name) == "BIGINT") | ((_kind(name) == "STRING") & _field(name).rlike(r"^-?[0-9]+\z"))
    return F.when(whole, _field(name).try_cast("long"))


def parse_documents(files: DataFrame) -> DataFrame:
    """Each file (src_file, collection, body, loaded_at) with its fields and the ``reason`` for rejecting it, null if accepted."""
    # Text behind the first value would go unnoticed, so the body is read as the only member of a list and of an
    # object; what closes one of them early breaks the other.
    within = lambda before, after: F.try_parse_json(F.concat(F.lit(before), F.col("body"), F.lit(after)))
    parsed = files.withColumn("_list", F.when(within('{"d":', "}").isNotNull(), within("[", "]")))
    single = F.try_variant_get("_list", "$[1]", "variant").isNull() & F.try_variant_get("_list", "$[0]", "variant").isNotNull()
    docs = parsed.withColumn("_doc", F.when(single, F.try_variant_get("_list", "$[0]", "variant")))
    tours, tourists = F.col("collection") == "tours", F.col("collection") == "tourists"
    price_text = (_kind("стоимость") == "STRING") & _field("стоимость").rlike(PLAIN_DECIMAL_TEXT)
    number = _kind("стоимость").rlike("^(BIGINT|DOUBLE|DECIMAL)")
    date_ok = (_kind("дата_тура") == "VOID") | ((_kind("дата_тура") == "STRING") & _field("дата_тура").rlike(ISO_DATE_TEXT) & F.col("tour_date").isNotNull())
    services = F.when(_kind("услуга").startswith("ARRAY"), _field("услуга", "array<string>")).when(_kind("услуга") != "VOID", F.array(_field("услуга")))
    pick = lambda tour, tourist: F.when(tours, _field(tour)).otherwise(_field(tourist))
    fields = docs.withColumns(
        {
            "doc_id": F.when(tours, _key("id_тура")).otherwise(_key("id_туриста")),
            "name": pick("название", "персональные_данные"), "country": _field("страна"), "text": pick("описание", "отзыв"),
            "price": F.when(tours & (number | price_text), _field("стоимость").try_cast("double")),
            "services": F.when(tours, services),
            "_date": _field("дата_тура"), "tour_id": F.when(tourists, _key("id_тура")), "visa_info": F.when(tourists, _field("сведения_о_визе")),
        }
    ).withColumn("tour_date", F.when(tourists, iso_date("_date")))
    reason = (
        F.when(~F.coalesce(tours | tourists, F.lit(False)), "unknown collection")
        .when(~F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False)), "not one JSON object")
        .when(F.col("doc_id").isNull(), "no readable key")
        .when(tours & (_kind("стоимость") != "VOID") & F.col("price").isNull(), "unreadable price")
        .when(tourists & ~date_ok, "unreadable date")
        .when(tourists & (_kind("id_тура") != "VOID") & F.col("tour_id").isNull(), "unreadable tour")
    )
    return fields.select(*STORED.names, "loaded_at", "body", reason.alias("reason"))


def store_documents(files: DataFrame, out_dir: str) -> DataFrame:
    """Create both collections anew under ``out_dir`` from ``files`` and return what they hold.

    Of the accepted files of a key the last one to land is stored whole.  Rejected
    files are written to ``rejected_files.parquet`` with the reason.  Loading the same
    files again gives the same collections.
    """
    spark, paths = files.sparkSession, {name: f"{out_dir.rstrip('/')}/{name}.parquet" for name in ("tours", "tourists", "rejected_files")}
    for path in paths.values():
        refuse_overwriting_inputs(files, path)
    # Kept once parsed: a filter on the reason would be moved below the parsing and repeat it for every field.
    # Only rejected files need their text again.
    parsed = stored(parse_documents(files).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))), "parsed-documents")
    parsed.where("reason IS NOT NULL").select("src_file", "collection", "reason", "body", "loaded_at").write.mode("overwrite").parquet(paths["rejected_files"])
    collections = []
    for name in ("tours", "tourists"):
        create_collection(spark, paths[name], STORED)
        accepted = parsed.where(F.col("reason").isNull() & (F.col("collection") == name))
        latest_per_key(accepted, "doc_id", ["loaded_at", *STORED.names]).select(*STORED.names).write.mode("overwrite").parquet(paths[name])
        collections.append(spark.read.schema(STORED).parquet(paths[name]))
    return collections[0].unionByName(collections[1])


def load_document_folder(spark: SparkSession, tables_dir: str, folder: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load raw JSON files, those listed in the tables or those in ``folder``, into new collections."""
    files = read_document_folder(spark, folder) if folder else read_table(spark, tables_dir, "document_files")
    return store_documents(files, out_dir or scratch_path(spark, "collections"))
