"""Expired tourists leave every store, and nothing else does."""

from __future__ import annotations

from collections import Counter

from tourlake.plans import retention
from tourlake.sources.tables import read_table


def test_expired_tourists_leave_every_store(spark, data_dir, tmp_path):
    names = ["tourist_docs", "tourist_vectors", "graph_nodes", "bought_edges", "tour_docs"]
    gone = {r.tourist_id for r in retention.expire_tourist_data(spark, f"{data_dir}/odd", "2021-06-01", str(tmp_path)).collect()}
    read_table(spark, f"{data_dir}/odd", "tour_docs").write.parquet(f"{tmp_path}/tour_docs.parquet")
    person = {"tourist_docs": "CAST(tourist_id AS STRING)", "tourist_vectors": "CAST(tourist_id AS STRING)", "graph_nodes": "IF(node_label = 'Tourist', node_id, '-')", "bought_edges": "src_id"}
    for name in names[:4]:
        old, new = (Counter(r[0] for r in read_table(spark, folder, name).selectExpr(person[name]).collect()) for folder in (f"{data_dir}/odd", str(tmp_path)))
        assert new == {p: n for p, n in old.items() if p not in gone} and gone
    assert retention.expire_tourist_data(spark, str(tmp_path), "2021-06-01", str(tmp_path / "again")).count() == 0
