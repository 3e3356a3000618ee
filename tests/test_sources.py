"""Sources and sinks: JSON and CSV round trips with Cyrillic names, empty collections, overwrite guard."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.fixture_tables import write_fixture_tables
from tourlake.operators.collections import upsert
from tourlake.plans import documents, exports
from tourlake.sources.files import read_csv_text, refuse_overwriting_inputs
from tourlake.sources.tables import TOURIST_DOCS, create_collection

JSON_DOCUMENT = T.StructType(
    [
        T.StructField("id_туриста", T.LongType()),
        T.StructField("персональные_данные", T.StringType()),
        T.StructField("дата_тура", T.DateType()),
        T.StructField("id_тура", T.LongType()),
        T.StructField("страна", T.StringType()),
        T.StructField("сведения_о_визе", T.StringType()),
        T.StructField("отзыв", T.StringType()),
    ]
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_fixture_tables(spark, str(tmp_path_factory.mktemp("sources")))


def test_json_export_round_trips(spark, tables, scratch):
    out = f"{scratch}/json"
    exported = documents.export_json_documents(spark, tables, out)
    assert all("\\u" not in r.document for r in exported.collect())
    back = spark.read.schema(JSON_DOCUMENT).option("mode", "FAILFAST").json(out)
    collection = documents.ingest_tourists(spark, tables, f"{scratch}/c", f"{scratch}/q")
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in collection.collect()}


def test_csv_export_round_trips(spark, tables, scratch):
    counts = dict(exports.export_normalized_csv(spark, tables, f"{scratch}/csv").collect())
    assert counts == {"purchases": 6, "tourists": 6, "tours": 5}
    single = read_csv_text(spark, f"{scratch}/csv/tours.csv")
    assert single.columns == ["id_тура", "название", "страна", "стоимость"]
    assert {r["название"] for r in single.collect()} == {"Горный маршрут", "Морской круиз", "Тихая деревня", "Речная прогулка"}
    purchases = read_csv_text(spark, f"{scratch}/csv/purchases")
    assert ("1", "1", "2020-01-01") in {tuple(r) for r in purchases.collect()}
    # A rerun replaces the earlier output.
    exports.export_normalized_csv(spark, tables, f"{scratch}/csv")
    assert read_csv_text(spark, f"{scratch}/csv/tours.csv").count() == 5


def test_empty_collection_and_upsert(spark, scratch):
    empty = create_collection(spark, f"{scratch}/tourists", TOURIST_DOCS)
    assert empty.count() == 0 and empty.schema == TOURIST_DOCS
    batch = spark.createDataFrame(
        [(1, "Ким Юлия", "2022-01-01", 1, None, None, None, "a", dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)),
         (1, "Ким Юлия", "2022-01-01", 2, None, None, None, "b", dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 3))],
        TOURIST_DOCS,
    )
    merged = upsert(spark.read.schema(TOURIST_DOCS).parquet(f"{scratch}/tourists"), batch, "tourist_id")
    assert [r.tour_id for r in merged.collect()] == [2]
    assert [r.tour_id for r in upsert(merged, batch, "tourist_id").collect()] == [2]


def test_refuses_to_overwrite_its_input(spark, tables):
    docs = spark.read.parquet(f"{tables}/tourist_docs.parquet").where(F.col("tourist_id") > 0)
    with pytest.raises(ValueError):
        refuse_overwriting_inputs(docs, f"{tables}/tourist_docs.parquet")
    refuse_overwriting_inputs(docs, f"{tables}/elsewhere.parquet")


def test_csv_keeps_quotes_commas_newlines_and_spaces(spark, scratch):
    from tourlake.sources.files import write_csv, write_single_csv

    # Made-up values that a careless CSV writer would mangle.
    rows = [(1, 'Тур "Звезда", люкс'), (2, "  с пробелами  "), (3, "строка\nвторая"), (4, None), (5, "a\\b")]
    df = spark.createDataFrame(rows, "`id_тура` long, `название` string")
    write_csv(df, f"{scratch}/t")
    write_single_csv(df, f"{scratch}/t.csv")
    for path in (f"{scratch}/t", f"{scratch}/t.csv"):
        back = {(int(r["id_тура"]), r["название"]) for r in read_csv_text(spark, path).collect()}
        assert back == set(rows)
