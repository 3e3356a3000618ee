"""Golden results on the small Russian fixture: merges, ties, nulls, gaps and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixture_tables import write_fixture_tables
from tourlake.plans import documents, facets, graph, popularity, vectors


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_fixture_tables(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_collections_keep_latest_valid_document(spark, tables):
    tourists = {r.tourist_id: r for r in documents.ingest_tourists(spark, tables).collect()}
    assert sorted(tourists) == [1, 2, 3, 4, 5, 6]
    assert tourists[1].tour_id == 1 and tourists[1].tour_date == dt.date(2020, 1, 1)
    # The later document of tourist 2 has an impossible date, so the earlier one stays.
    assert tourists[2].tour_date == dt.date(2020, 12, 31)
    tours = {r.tour_id: r for r in documents.ingest_tours(spark, tables).collect()}
    assert tours[3].price == 64000.25
    assert tours[4].name == "Тихая деревня"
    assert tours[5].services is None and tours[4].services == []


def test_rejects(spark, tables):
    assert rows(documents.tourist_document_rejects(spark, tables).select("src_file", "raw_value")) == [("u2_b", "2021-02-30")]
    assert rows(documents.tour_document_rejects(spark, tables).select("src_file", "raw_value")) == [("t3_v2", "по запросу")]


def test_popular_tours_merges_equal_names_and_drops_unknown_tours(spark, tables):
    assert sorted(rows(popularity.popular_tours(spark, tables))) == [(1, "Горный маршрут", 3), (2, "Морской круиз", 2)]


def test_tours_per_country_breaks_ties_by_key_and_skips_nulls(spark, tables):
    got = sorted(rows(facets.tours_per_country(spark, tables, size=2)))
    assert got == [(1, "Грузия", 2, 1), (2, "Армения", 1, 1)]


def test_services_count_a_repeated_value_once(spark, tables):
    got = sorted(rows(facets.services_facet(spark, tables)))
    assert got == [(1, "гид", 2, 0), (2, "ужин", 2, 0)]


def test_year_histogram_fills_empty_years(spark, tables):
    got = sorted(rows(facets.purchases_by_year(spark, tables)))
    assert got == [(dt.date(2020, 1, 1), 3), (dt.date(2021, 1, 1), 0), (dt.date(2022, 1, 1), 3)]


def test_year_country_histogram_totals_and_remainders(spark, tables):
    got = sorted(rows(facets.sales_by_year_country(spark, tables, size=1)), key=repr)
    assert got == sorted(
        [
            (dt.date(2020, 1, 1), 3, "Греция", 2, 1, 1),
            (dt.date(2021, 1, 1), 0, None, 0, None, 0),
            (dt.date(2022, 1, 1), 3, "Армения", 1, 1, 1),
        ],
        key=repr,
    )


def test_empty_input_gives_no_rows(spark, tables):
    from tourlake.operators.facets import date_histogram, terms

    empty = spark.createDataFrame([], "country string, tour_date date")
    assert terms(empty, "country").count() == 0
    assert date_histogram(empty, "tour_date").count() == 0


def test_similar_tourists_include_probe_and_break_ties_by_id(spark, tables):
    got = rows(vectors.similar_tourists(spark, tables))
    assert [(r[1], r[2]) for r in sorted(got)] == [(1, 0.0), (3, 0.0), (4, 1.0), (5, 1.0)]
    assert dict((r[1], r[3]) for r in got)[4] == "Ким Юлия"


def test_missing_probe_gives_null_distances(spark, tables):
    got = rows(vectors.similar_tourists(spark, tables, probe_id=42))
    assert [r[1] for r in sorted(got)] == [1, 2, 3, 4] and all(r[2] is None for r in got)


def test_graph_edge_merge_is_idempotent_and_drops_dangling(spark, tables, scratch):
    edges = set(rows(graph.merge_bought_edges(spark, tables)))
    # Five purchases have a known tour; tourist 5 bought tour 99, which does not exist.
    assert len(edges) == 2 + 5 - 1  # the edge (1, 1, 2020-01-01) already existed
    assert ("5", "99", "2022-06-15") not in edges
    first = set(rows(graph.graph_import(spark, tables, out_dir=f"{scratch}/g1")))
    assert first == edges


def test_graph_import_can_fail_on_undated_purchases(spark, tmp_path):
    from tests import fixture_tables as F

    folder = str(tmp_path / "undated")
    write_fixture_tables(spark, folder)
    undated = list(F.TOURIST_ROWS) + [(7, "Лис Ян", None, 1, None, None, None, "u7_a", F.at(50), F.at(51))]
    spark.createDataFrame(undated, "tourist_id bigint, tourist_name string, tour_date string, tour_id bigint, "
                          "country string, visa_info string, review string, src_file string, sent_at timestamp, "
                          "loaded_at timestamp").write.mode("overwrite").parquet(f"{folder}/tourist_docs.parquet")
    with pytest.raises(ValueError):
        graph.graph_import(spark, folder, out_dir=str(tmp_path / "out"), undated="fail")
    assert not (tmp_path / "out").exists()
    edges = graph.graph_import(spark, folder, out_dir=str(tmp_path / "out2"))
    assert edges.count() == 6


def test_node_merge_overwrites_listed_properties_only(spark, tables):
    tours = {r.node_id: r for r in graph.merge_tour_nodes(spark, tables).collect()}
    assert tours["1"].name == "Горный маршрут" and tours["1"].rating == 4.5
    assert tours["7"].name == "Забытый тур"
    assert tours["5"].country is None and tours["5"].rating is None
    tourists = {r.node_id: r.name for r in graph.merge_tourist_nodes(spark, tables).collect()}
    assert tourists["1"] == "Орлова Вера" and tourists["8"] == "Гость"


def test_lookup_with_default(spark, tables):
    labels = dict(rows(vectors.tourist_lookup_with_default(spark, tables)))
    assert labels[3] == "Орлова Вера"


def test_reports_over_empty_feeds_have_no_rows_and_stable_columns(spark, tmp_path):
    from tourlake.plans import graph as graph_plans
    from tourlake.sources.tables import SCHEMAS

    folder = str(tmp_path / "empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    cases = {
        popularity.popular_tours: ["rank", "name", "sales_count"],
        facets.tours_per_country: ["rank", "key", "doc_count", "sum_other_doc_count"],
        facets.purchases_by_year: ["bucket", "doc_count"],
        facets.sales_by_year_country: ["bucket", "bucket_doc_count", "key", "doc_count", "rank", "sum_other_doc_count"],
        graph_plans.graph_popular_tours: ["rank", "tour", "sales"],
    }
    for job, columns in cases.items():
        df = job(spark, folder)
        assert df.columns == columns
        assert df.count() == 0


def test_a_newer_document_without_a_price_clears_it(spark):
    from tourlake.operators.collections import current_tours
    from tourlake.sources.tables import TOUR_DOCS

    from tests.fixture_tables import at

    rows = [
        (1, "Горный маршрут", "Грузия", None, "70000.5", ["гид"], "a", at(1)),
        (1, "Горный маршрут", "Грузия", None, None, ["гид"], "b", at(2)),
    ]
    tours = current_tours(spark.createDataFrame(rows, TOUR_DOCS)).collect()
    assert [(r.tour_id, r.price) for r in tours] == [(1, None)]


def test_trip_history_keeps_replaced_purchases_and_skips_rejected_ones(spark, tables):
    rows = {(r.tourist_id, r.tour_id, r.tour_date): r.files for r in documents.tourist_trip_history(spark, tables).collect()}
    # Tourist 1's older document named tour 3; the newer one names tour 1. Both purchases stay.
    assert rows[(1, 3, dt.date(2021, 5, 5))] == 1 and rows[(1, 1, dt.date(2020, 1, 1))] == 1
    # Tourist 2's second document has an impossible date and is not a purchase.
    assert [k for k in rows if k[0] == 2] == [(2, 3, dt.date(2020, 12, 31))]
    # Tourist 6's file was delivered twice but counts once.
    assert rows[(6, 2, dt.date(2022, 9, 27))] == 1
