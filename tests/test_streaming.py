"""Streaming jobs: many micro-batches, a stop and a restart, compared with the batch jobs."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.fixture_tables import at
from tourlake.operators.collections import current_tourists, current_tours, tourist_rejects
from tourlake.plans import facets, graph, popularity
from tourlake.sources.tables import SCHEMAS, read_table
from tourlake.streaming import ingest as I
from tourlake.streaming import jobs as streams
from tourlake.streaming import tables


def _land(spark, rows, folder, parts):
    """Write a feed as ``parts`` files in arrival order, the way a landing folder fills up."""
    ordered = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "src_file")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={p:03d}")


def _set(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_stream_ingest_survives_restart_and_equals_batch(spark, data_dir, tmp_path):
    docs = read_table(spark, f"{data_dir}/sf0.001", "tourist_docs")
    landing = str(tmp_path / "landing")
    _land(spark, docs, landing, 6)
    state = str(tmp_path / "state")
    # First run sees only the first three files, as if the job was stopped there.
    I.ingest_stream(spark, f"{landing}/part=00[123]", I.TOURISTS, state, max_files_per_trigger=1)
    partial = I.collection(spark, I.TOURISTS, state)
    first_half = docs.where(F.col("src_file").isin([r.src_file for r in spark.read.parquet(f"{landing}/part=00[123]").collect()]))
    assert _set(partial) == _set(current_tourists(first_half))
    # The restart resumes from the checkpoint and sees every file.
    I.ingest_stream(spark, f"{landing}/part=*", I.TOURISTS, state, max_files_per_trigger=2)
    assert _set(I.collection(spark, I.TOURISTS, state)) == _set(current_tourists(docs))
    rejected = {r.src_file for r in I.quarantine(spark, I.TOURISTS, state).collect()}
    expected = {r.src_file for r in tourist_rejects(docs).collect()}
    assert rejected == expected


def test_stream_ingest_tours_equals_batch(spark, data_dir, tmp_path):
    docs = read_table(spark, f"{data_dir}/sf0.001", "tour_docs")
    landing = str(tmp_path / "landing")
    _land(spark, docs, landing, 4)
    state = str(tmp_path / "state")
    I.ingest_stream(spark, f"{landing}/part=*", I.TOURS, state, max_files_per_trigger=1)
    assert _set(I.collection(spark, I.TOURS, state)) == _set(current_tours(docs))


def test_hourly_windows_count_every_row_without_late_data(spark, data_dir, tmp_path):
    sf = f"{data_dir}/sf0.001"
    got = {r.window_start: r.documents for r in streams.stream_documents_per_hour(spark, sf, str(tmp_path)).collect()}
    docs = read_table(spark, sf, "tourist_docs")
    expected = {r[0]: r[1] for r in docs.groupBy(F.window("sent_at", "1 hour").start).count().collect()}
    assert got == expected


def test_rerun_with_same_state_adds_nothing(spark, data_dir, tmp_path):
    sf = f"{data_dir}/sf0.001"
    state = str(tmp_path / "edges")
    first = _set(streams.stream_graph_edges(spark, sf, state))
    second = _set(streams.stream_graph_edges(spark, sf, state))
    assert first == second
    assert {tuple(r) for r in read_table(spark, sf, "bought_edges").collect()} <= first


def test_schemas_are_declared():
    assert set(SCHEMAS) >= {"tour_docs", "tourist_docs"}


def test_hourly_windows_stay_within_the_lateness_bounds(spark, data_dir, tmp_path):
    docs = read_table(spark, f"{data_dir}/sf0.001", "tourist_docs")
    tables = str(tmp_path / "tables")
    # The feed lands as eight files in arrival order, so the job sees eight micro-batches.
    ordered = docs.withColumn("_part", F.ntile(8).over(Window.orderBy("loaded_at", "src_file")))
    for p in range(1, 9):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(f"{tables}/tourist_docs.parquet")
    result = streams.stream_documents_per_hour(spark, tables, str(tmp_path / "state"), max_files_per_trigger=1)
    got = {r.window_start: r.documents for r in result.collect()}
    # Brute force: a row surely counts when it is at most one hour behind every row loaded before it.
    rows = sorted(docs.select("sent_at", "loaded_at").collect(), key=lambda r: r.loaded_at)
    hour = timedelta(hours=1)
    upper, lower, newest = {}, {}, None
    for r in rows:
        start = r.sent_at.replace(minute=0, second=0, microsecond=0)
        upper[start] = upper.get(start, 0) + 1
        if newest is None or r.sent_at >= newest - hour:
            lower[start] = lower.get(start, 0) + 1
        newest = r.sent_at if newest is None else max(newest, r.sent_at)
    assert set(got) <= set(upper)
    for start, n in upper.items():
        assert lower.get(start, 0) <= got.get(start, 0) <= n


def test_streamed_reports_equal_batch_reports(spark, data_dir, tmp_path):
    sf = f"{data_dir}/sf0.001"
    rows = lambda df: [tuple(r) for r in df.collect()]
    current = [r for r in current_tourists(read_table(spark, sf, "tourist_docs")).collect()]
    countries = sorted(((c is None, -n, c) for c, n in Counter(r.country for r in current).items() if c is not None))[:20]
    facet = rows(streams.stream_tourist_country_facet(spark, sf, str(tmp_path / "facet")))
    assert {(c, -n) for _, n, c in countries} <= {r[1:3] for r in facet}
    tours = {r.tour_id: r.name for r in current_tours(read_table(spark, sf, "tour_docs")).collect()}
    sales = Counter(tours[r.tour_id] for r in current if r.tour_id in tours)
    best = sorted(sales.items(), key=lambda x: (-x[1], x[0] is None, x[0]))[:5]
    assert rows(streams.stream_popular_tours(spark, sf, str(tmp_path / "popular"))) == [(i, name, n) for i, (name, n) in enumerate(best, 1)]
    years = Counter(r.tour_date.year for r in current if r.tour_date)
    by_year = streams.stream_sales_by_year_country(spark, sf, str(tmp_path / "years"))
    assert set(years.values()) <= {v for r in by_year.collect() for v in tuple(r)}


def test_streamed_tourist_nodes_take_the_newest_name(spark, data_dir, tmp_path):
    sf, state = f"{data_dir}/sf0.001", str(tmp_path / "state")
    streams.stream_graph_edges(spark, sf, state)
    assert _set(streams.streamed_tourist_nodes(spark, sf, state)) == _set(graph.merge_tourist_nodes(spark, sf))


def test_reports_follow_every_micro_batch(spark, data_dir, tmp_path, monkeypatch):
    # Small merges and lookups, so that few micro-batches pass through both ways of each.
    monkeypatch.setattr(tables, "WAYS", 2)
    feeds = str(tmp_path / "feeds")
    read_table(spark, f"{data_dir}/odd", "tour_docs").write.parquet(f"{feeds}/tour_docs.parquet")
    docs = read_table(spark, f"{data_dir}/odd", "tourist_docs")
    _land(spark, docs.where("tourist_id % 7 = 0 OR src_file LIKE '%7%'"), str(tmp_path / "landing"), 4)
    reports = {
        "country": (streams.stream_tourist_country_facet, facets.tourist_country_facet),
        "year": (streams.stream_sales_by_year_country, facets.sales_by_year_country),
        "tours": (streams.stream_popular_tours, lambda *a: popularity.popular_tours(*a).where("rank <= 5").select("rank", "name", "sales_count")),
    }
    # Files come out of order, so older documents follow newer ones.
    for step, part in enumerate((3, 1, 4, 2)):
        monkeypatch.setattr(tables, "LOOKUP_KEYS", 10 if step % 2 else 200)
        spark.read.schema(SCHEMAS["tourist_docs"]).parquet(f"{tmp_path}/landing/part={part:03d}").coalesce(1).write.mode("append").parquet(f"{feeds}/tourist_docs.parquet")
        for name, (streamed, batch) in reports.items():
            assert _set(streamed(spark, feeds, str(tmp_path / name))) == _set(batch(spark, feeds)), (name, step)
    runs = {folder.name for folder in (tmp_path / "country" / "counts").iterdir()}
    assert {"run=0-3", "run=3-3"} <= runs


def test_small_micro_batches_write_little_and_replays_change_nothing(spark, tmp_path):
    fields = SCHEMAS["tourist_docs"]
    rows = lambda ids, moment: spark.createDataFrame([(i, at(moment), f"f{i}-{moment}", f"name {moment}") for i in ids], "tourist_id long, loaded_at timestamp, src_file string, tourist_name string")
    table = tables.newest_rows(str(tmp_path), "tourist_id", fields, ["tourist_name"])
    for number in range(17):
        table.add(rows(range(1000) if number == 0 else [number, 5000 + number], number), number)
    whole = _set(table.read(spark))
    assert len(whole) == 1016 and len(table._runs(spark, 0, None)) == 3
    assert spark.read.parquet(f"{tmp_path}/run=16-16").count() == 2
    resumed = tables.newest_rows(str(tmp_path), "tourist_id", fields, ["tourist_name"])
    resumed.add(rows([16, 5016], 16), 16)
    assert _set(resumed.read(spark)) == whole
    assert {r.tourist_name for r in resumed.find(spark.createDataFrame([(3,), (99999,)], "tourist_id long"), 17).collect()} == {"name 3"}
