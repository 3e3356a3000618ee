"""A small Russian fixture of raw feeds with deliberately odd rows, written as a folder of tables.

All names, reviews and dates are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tourlake.sources.tables import SCHEMAS

T0 = datetime(2022, 10, 1, 9, 0, 0)


def at(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


TOUR_ROWS = [
    # tour_id, name, country, description, price, services, src_file, loaded_at
    (1, "Горный маршрут", "Грузия", "Съешь ещё этих мягких французских булок, да выпей чаю", "70000.5", ["гид", "ужин"], "t1_v1", at(1)),
    (2, "Морской круиз", "Греция", "Круиз с Wi-Fi и ужином", "150000.0", ["ужин", "ужин"], "t2_v1", at(2)),
    (2, "Морской круиз", "Греция", "Круиз с Wi-Fi и ужином", "150000.0", ["ужин", "ужин"], "t2_v1", at(2)),
    (3, "Горный маршрут", "Армения", "Горы и озёра", "64000.25", ["гид"], "t3_v1", at(3)),
    (3, "Горный маршрут", "Армения", "Горы и озёра", "по запросу", ["гид"], "t3_v2", at(30)),
    (4, "Старая деревня", "Грузия", None, "40000", [], "t4_v1", at(4)),
    (4, "Тихая деревня", "Грузия", None, "51000.0", [], "t4_v2", at(40)),
    (5, "Речная прогулка", None, "", "55000.0", None, "t5_v1", at(5)),
]

TOURIST_ROWS = [
    # tourist_id, tourist_name, tour_date, tour_id, country, visa_info, review, src_file, sent_at, loaded_at
    (1, "Орлова Вера", "2021-05-05", 3, "Греция", None, "Старый отзыв", "u1_a", at(0), at(10)),
    (1, "Орлова Вера", "2020-01-01", 1, "Греция", "Виза не нужна", "Wi-Fi не работал, но ужин отличный", "u1_b", at(11), at(12)),
    (2, "Белов Пётр", "2020-12-31", 3, "Грузия", None, "Всё понравилось", "u2_a", at(13), at(14)),
    (2, "Белов Пётр", "2021-02-30", 1, "Грузия", None, "Дата с ошибкой", "u2_b", at(15), at(16)),
    (3, "Орлова Вера", "2020-02-29", 2, "Греция", None, "", "u3_a", at(17), at(18)),
    (4, "Ким Юлия", "2022-01-01", 1, None, None, "и в не на", "u4_a", at(19), at(200)),
    (5, "Зуев Глеб", "2022-06-15", 99, "Армения", None, None, "u5_a", at(21), at(22)),
    (6, "Юдин Лев", "2022-09-27", 2, "Грузия", None, "Wi-Fi работал 24/7 🙂", "u6_a", at(23), at(24)),
    (6, "Юдин Лев", "2022-09-27", 2, "Грузия", None, "Wi-Fi работал 24/7 🙂", "u6_a", at(23), at(24)),
]

VECTOR_ROWS = [(1, [0.0, 0.0]), (2, [3.0, 4.0]), (3, [0.0, 0.0]), (4, [1.0, 0.0]), (5, [0.0, 1.0]), (6, [-1.0, 0.0])]

NODE_ROWS = [
    # node_label, node_id, name, country, price, rating
    ("Tour", "1", "Старое имя", "Грузия", 1.0, 4.5),
    ("Tour", "7", "Забытый тур", "Турция", None, None),
    ("Tourist", "1", None, None, None, None),
    ("Tourist", "8", "Гость", None, None, None),
]

EDGE_ROWS = [("8", "7", "2019-05-01"), ("1", "1", "2020-01-01")]

STOP_ROWS = [(w, "ru") for w in ["и", "в", "не", "на", "да", "но", "с", "ещё"]]


def write_fixture_tables(spark: SparkSession, folder: str) -> str:
    """Write the fixture feeds as ``<name>.parquet`` files under ``folder``; returns ``folder``."""
    rows = {
        "tour_docs": TOUR_ROWS,
        "tourist_docs": TOURIST_ROWS,
        "tourist_vectors": VECTOR_ROWS,
        "graph_nodes": NODE_ROWS,
        "bought_edges": EDGE_ROWS,
        "stop_terms": STOP_ROWS,
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
