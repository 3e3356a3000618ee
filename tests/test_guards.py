"""Jobs refuse to overwrite what they read, and late or odd input isn't lost."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tourlake.functions.validity import in_decimal
from tourlake.sources.files import refuse_overwriting_inputs
from tourlake.streaming import jobs


def test_guard_sees_the_same_path_in_any_form(spark, tmp_path, monkeypatch):
    folder = tmp_path / "a table%20 é"
    spark.range(5).write.parquet(str(folder))
    df = spark.read.parquet(str(folder))
    monkeypatch.chdir(tmp_path)
    relative = os.path.relpath(folder, spark.sparkContext._jvm.java.lang.System.getProperty("user.dir"))
    for target in (str(folder), f"file:{folder}", f"file://{folder}/", str(tmp_path), relative):
        with pytest.raises(ValueError, match="refusing"):
            refuse_overwriting_inputs(df, target)
    refuse_overwriting_inputs(df, str(tmp_path / "a table"))
    assert df.count() == 5


def test_late_documents_of_older_files_are_kept(spark, data_dir, tmp_path):
    source = spark.read.parquet(f"{data_dir}/sf0.001/tourist_docs.parquet")
    feed, state = tmp_path / "tourist_docs.parquet", str(tmp_path / "state")
    feed.mkdir()
    delay = F.unix_micros("loaded_at") - F.unix_micros("sent_at") > 3600 * 1_000_000
    expected = {r.src_file for r in source.where(delay).collect()}
    days = [r[0] for r in source.select(F.to_date("loaded_at")).distinct().orderBy(F.desc(F.to_date("loaded_at"))).collect()]
    middle = days[len(days) // 2]
    # Newer rows land first, one file for each micro-batch.
    for n, part in enumerate((source.where(F.to_date("loaded_at") > middle), source.where(F.to_date("loaded_at") <= middle))):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{n}"))
        file = next((tmp_path / f"part{n}").glob("part-*.parquet"))
        shutil.copy(file, feed / f"{n}.parquet")
        got = jobs.stream_late_document_quarantine(spark, str(tmp_path), state, max_files_per_trigger=1)
    assert {r.src_file for r in got.collect()} == expected and got.count() == len(expected)
    again = jobs.stream_late_document_quarantine(spark, str(tmp_path), state)
    assert again.count() == len(expected) > 1


def test_very_long_prices_are_summed(spark):
    rows = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", 1.0), ("c", None)], "k string, price double")
    got = dict(rows.groupBy("k").agg(in_decimal("price", F.sum)).collect())
    assert got == {"a": 0.3, "b": 1e30, "c": None}
