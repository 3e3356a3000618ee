"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes the rows its predecessor kept (doc_id, text, lang, source, n_chars)
and returns those it keeps; the last adds each document's place in the mix.  Stages
are written as Parquet in between, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.decontamination import mark_contaminated
from tourlake.llm.line_dedup import drop_shared_lines
from tourlake.llm.mixing import mix_sources
from tourlake.llm.quality import keep_natural_texts
from tourlake.llm.simhash import group_near_copies
from tourlake.llm.words import read_rows
from tourlake.session import scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or don't look like a language."""
    return keep_natural_texts(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that three or more documents share; every document stays."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows that repeat its doc_id are the same document and stay with it; rows without a doc_id stay.
    """
    copies = group_near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return mark_contaminated(docs, read_rows(spark, tables_dir, "benchmark")).where("n_hit = 0").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in a mix that favours small sources."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = read_rows(spark, tables_dir, "documents")
    path = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
