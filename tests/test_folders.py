"""Loading raw JSON files, against plain Python and from a real folder."""

from __future__ import annotations

import datetime
import json
import re

import pytest

from tourlake.plans import folders

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def key(value):
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return int(value) if isinstance(value, str) and re.fullmatch("-?[0-9]+", value) else None


def parse(collection: str, body: str):
    """The stored row of one file without its name, or None if it is rejected."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or collection not in ("tours", "tourists"):
        return None
    get = doc.get
    if collection == "tours":
        price, services = get("стоимость"), get("услуга")
        if key(get("id_тура")) is None or (isinstance(price, str) and not DECIMAL.fullmatch(price)):
            return None
        services = [services] if isinstance(services, str) else services
        return key(get("id_тура")), get("название"), get("страна"), get("описание"), None if price is None else float(price), services, None, None, None
    date, tour = get("дата_тура"), get("id_тура")
    try:
        day = None if date is None else datetime.date.fromisoformat(date if re.fullmatch(r"\d{4}-\d\d-\d\d", date) else "")
    except ValueError:
        return None
    if key(get("id_туриста")) is None or (tour is not None and key(tour) is None):
        return None
    return key(get("id_туриста")), get("персональные_данные"), get("страна"), get("отзыв"), None, None, day, key(tour), get("сведения_о_визе")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, scratch, scale):
    tables = f"{data_dir}/{scale}"
    latest = {}
    for r in spark.read.parquet(f"{tables}/document_files.parquet").collect():
        if row := parse(r.collection, r.body):
            at = (r.collection, row[0])
            latest[at] = max(latest.get(at, ((datetime.datetime.min, ""), None)), ((r.loaded_at, r.src_file), row), key=lambda x: x[0])
    expected = {at: (file, *row[1:]) for at, ((_, file), row) in latest.items()}
    for _ in range(2):
        got = {(r.collection, r.doc_id): tuple(r)[2:] for r in folders.load_document_folder(spark, tables, out_dir=scratch).collect()}
        assert got == expected
    rejected = spark.read.parquet(f"{scratch}/rejected_files.parquet")
    assert rejected.count() > 0 and rejected.where("reason IS NULL").count() == 0


def test_real_folder(spark, tmp_path):
    # Made-up files: two good ones, and each kind that is turned away.
    bodies = {
        "tours/a b.json": '{"id_тура": "7", "стоимость": "12.5", "услуга": "гид",\n "источник": {"x": 1}}', "tours/two.json": '{"id_тура": 1} {"id_тура": 2}', "tours/pair.json": '{"id_тура": 1}, {"id_тура": 2}',
        "tours/tail.json": '{"id_тура": 5}] tail', "tours/closed.json": '{"id_тура": 5}]', "tours/brace.json": '{"id_тура": 5}} tail', "tours/text.json": '{"id_тура": 5} tail',
        "tours/list.json": '[{"id_тура": 1}]', "tours/price.json": '{"id_тура": 1, "стоимость": "12,5"}', "tours/float.json": '{"id_тура": 1.5}',
        "tourists/good.json": '{"id_туриста": 7, "дата_тура": "2021-02-28", "id_тура": null}', "tourists/date.json": '{"id_туриста": 8, "дата_тура": "2021-02-30"}', "other/x.json": '{"id_тура": 1}',
    }
    for name, body in bodies.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(body, encoding="utf-8")
    got = folders.load_document_folder(spark, "", folder=str(tmp_path / "in"), out_dir=str(tmp_path / "out")).collect()
    assert sorted((r.collection, r.doc_id, r.src_file, r.price, r.services, r.tour_date) for r in got) == [
        ("tourists", 7, "good.json", None, None, datetime.date(2021, 2, 28)), ("tours", 7, "a b.json", 12.5, ["гид"], None)
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "rejected_files.parquet")).count() == len(bodies) - 2


def test_each_file_is_parsed_once(spark, tmp_path, monkeypatch):
    kept, stored = [], folders.stored
    monkeypatch.setattr(folders, "stored", lambda df, purpose: kept.append((df, stored(df, purpose))) or kept[-1][1])
    # Made-up files: an older and a newer one of a key, a copy, one without a key, one without text and one of no collection.
    day = datetime.datetime(2024, 1, 1)
    rows = [
        ("a", "tours", '{"id_тура": 1, "название": "старый"}', day), ("b", "tours", '{"id_тура": 1, "название": null}', day + datetime.timedelta(1)),
        ("b", "tours", '{"id_тура": 1, "название": null}', day + datetime.timedelta(1)), ("c", "tourists", "{}", day), ("d", "tours", None, day), ("e", None, '{"id_тура": 1}', day),
    ]
    files = spark.createDataFrame(rows, "src_file string, collection string, body string, loaded_at timestamp")
    got = folders.store_documents(files, str(tmp_path)).collect()
    assert [(r.collection, r.doc_id, r.src_file, r.name) for r in got] == [("tours", 1, "b", None)]
    rejected = spark.read.parquet(str(tmp_path / "rejected_files.parquet")).collect()
    assert sorted((r.src_file, r.reason, r.body) for r in rejected) == [("c", "no readable key", "{}"), ("d", "not one JSON object", None), ("e", "unknown collection", '{"id_тура": 1}')]
    # Two readings settle whether a file is one document; nothing repeats them, and accepted texts aren't kept.
    (parsed, read), = kept
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("parse_json") <= 2
    assert read.where("reason IS NULL AND body IS NOT NULL").count() == 0
