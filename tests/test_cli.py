"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

from tests.fixture_tables import write_fixture_tables
from tourlake.cli import main


def test_running_a_job_by_name_writes_parquet(spark, tmp_path):
    tables = write_fixture_tables(spark, str(tmp_path / "tables"))
    out = str(tmp_path / "out")
    main(["popular_tours", tables, "--out", out])
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, "Горный маршрут", 3), (2, "Морской круиз", 2)]
