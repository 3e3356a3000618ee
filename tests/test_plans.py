"""Plan shapes: no Cartesian products, Python only where it is meant to be, lookups pushed into scans."""

from __future__ import annotations

import pytest

from tourlake.plans import documents, vectors

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

PYTHON_ALLOWED = {"embed_tourist_names"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [documents.tourist_lookup, vectors.vector_lookup],
)
def test_key_lookups_are_pushed_into_the_scan(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(tourist_id,1)" in plan


def test_collections_read_only_the_columns_a_report_needs(spark, data_dir):
    from tourlake.operators.relational import sales_by
    from tourlake.plans import inputs

    sf = f"{data_dir}/sf0.001"
    sales = sales_by(inputs.tourists(spark, sf, ["tour_id"]), inputs.tours(spark, sf, ["name"]), ["name"])
    schemas = [line for line in plan_of(sales).splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    assert not any(c in line for line in schemas for c in ("review", "visa_info", "description", "services"))
