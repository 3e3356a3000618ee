"""The corpus pipeline on a small made-up corpus with planted copies, leaks and noise, and on an empty one."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string"
NOTICE = "The same made-up notice stands at the end of many pages."


def prose(seed: int) -> str:
    """Invented sentences with the common words that a natural text has."""
    pick = random.Random(seed)
    name = lambda: "".join(pick.choices("abdefgilmnoprstu", k=pick.randint(3, 8)))
    return " ".join(f"The {name()} {name()} of {name()} {name()} {name()} and {name()} {name()} {name()} to {name()} {name()}." for _ in range(20))


def write(spark, folder: str, docs: list[tuple], items: list[tuple]) -> None:
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_planted_documents_go_and_clean_ones_stay(spark, scratch):
    question = " ".join(prose(99).split()[:14])
    texts = {i: prose(i) for i in range(8)}
    texts |= {i: f"{prose(i)}\n{NOTICE}" for i in (10, 11, 12)}
    texts |= {20: texts[3], 21: texts[4] + " Indeed.", 30: f"{prose(30)} {question} {prose(31)}", 40: "%$ 91|7 " * 90, 41: "Too short.", 42: None, 43: "", None: prose(50)}
    docs = [(i, t, None if i == 5 else "en", None if i == 6 else "web", None if i == 7 else len(t or ""), "own") for i, t in texts.items()]
    write(spark, scratch, docs, [(1, question), (2, None), (None, "...")])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {*range(8), 10, 11, 12, None}
    assert all(got[i].text == texts[i] for i in [*range(8), 12])
    assert [got[i].text for i in (10, 11)] == [prose(10), prose(11)]
    assert (got[5].lang, got[6].source, got[10].n_chars) == (None, None, len(prose(10)))
    assert all(r.position is not None for r in got.values())


def test_empty_corpus(spark, scratch):
    write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
