"""The corpus operations against plain Python on small rows, odd ones included."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest

from tests.llm import plain
from tourlake.llm import decontamination, licenses, line_dedup, mixing, quality, simhash

SCHEMA = "doc_id long, text string, source string, n_words long, hits string, block string"


def made_up_texts(seed: int, n: int = 60) -> list[tuple]:
    """Invented documents that share lines, passages and whole texts, with nulls, empty and very long ones."""
    pick = random.Random(seed)
    vocabulary = ["Stone", "river", "the", "ÉTÉ", "İstanbul", "K2", "of", "and", "x", "42", "naïve", "<b>", "snow", "Über", "…"]
    line = lambda: pick.choice(["", "  ", "\t"]) + " ".join(pick.choices(vocabulary, k=pick.randint(0, 25))) + pick.choice(["", " ", "."])
    common = [line() for _ in range(8)]
    texts: list = [None, "", "\n", " \n\t", "one two three", "\n".join(line() for _ in range(400))]
    while len(texts) < n:
        texts.append("\n".join(pick.choice(common) if pick.random() < 0.4 else line() for _ in range(pick.randint(1, 8))))
        if pick.random() < 0.3:
            texts.append(texts[pick.randrange(len(texts))])
    ids = [*range(len(texts))]
    pick.shuffle(ids)
    return [*zip(ids, texts)]


def table(spark, docs: list[tuple]):
    """The rows with further columns, whose names clash with those that operations add."""
    return spark.createDataFrame([(i, t, "s", 7, "own", "own") for i, t in docs], SCHEMA).repartition(3)


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_lines(spark, seed):
    docs = [*made_up_texts(seed), (None, "The same long line of made-up text\nshort")] + [(900 + i, "the same long line of MADE-UP text ") for i in (0, 1, 1)]
    for bits in (17, 20):
        got = line_dedup.drop_shared_lines(table(spark, docs), filter_bits=bits).select("doc_id", "text", "n_lines", "n_dropped").collect()
        assert Counter(map(tuple, got)) == Counter(plain.without_shared_lines(docs))


@pytest.mark.parametrize("blocks", [False, True])
def test_benchmark_passages(spark, monkeypatch, blocks):
    docs = made_up_texts(3)
    long = [t for _, t in docs if len(plain.words(t)) > 15]
    items = [(1, long[0][5:180]), (2, "One, TWO three!"), (3, None), (4, "..."), (2, long[1][:150]), (None, long[2][10:140])]
    if blocks:
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)
        monkeypatch.setattr(decontamination, "PAIRS", 3)
    marked = decontamination.mark_contaminated(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    rows = marked.collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == sorted(plain.leaks(docs, items))
    assert all(sum(h.length for h in r.hits) == r.n_hit for r in rows)
    assert marked.columns[:4] == ["doc_id", "text", "source", "block"]


def test_near_copies(spark):
    docs = made_up_texts(5, 80)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.group_near_copies(table(spark, docs)).collect()}
    prints = {i: plain.fingerprint(t) for i, t in docs}
    names = plain.components(prints)
    assert got == {i: (prints[i], names[i]) for i, _ in docs}


def test_links_between_many_close_fingerprints(spark):
    pick = random.Random(6)
    centre = pick.getrandbits(64)
    flip = lambda value, n: value ^ sum(1 << b for b in pick.sample(range(64), n))
    values = {centre} | {flip(centre, pick.randint(1, 9)) for _ in range(150)} | {pick.getrandbits(64) for _ in range(50)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "f long"), 4).collect()
    ids = {v: i for i, v in enumerate(sorted(values))}
    expected = plain.components({i: v for v, i in ids.items()})
    names = {i: i for i in expected}
    for _ in values:
        for a, b in links:
            a, b = ids[a % (1 << 64)], ids[b % (1 << 64)]
            names[a] = names[b] = min(names[a], names[b])
    assert names == expected


def test_quality_measures(spark):
    docs = made_up_texts(7) + [(700, "# a b c a b c a b c\n# a b c"), (701, "same line\nsame line\n \n \nsame line ")]
    got = quality.judge_quality(table(spark, docs)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: plain.quality(t) for i, t in docs}
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    kept = quality.keep_natural_texts(table(spark, docs))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}


def test_characters_are_counted_by_kind_for_many_texts_at_once(spark):
    # Made up: letters, digits and marks of one to four bytes, NUL inside a word, and lines that repeat.
    texts = ["Ünder ÉTÉ №5 — «да»! 𝔸 😀 12", None, "", "a\0b a b\n\n a b\n a b\n", "Ж\u2003ж ٣ €", "THE the The"]
    rows = quality.measure_texts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("row.doc_id").collect()
    got = {c: [r[c] for r in rows] for c in rows[0].asDict()}
    kinds = [[unicodedata.category(c) for c in t or ""] for t in texts]
    assert got["capitals"] == [k.count("Lu") for k in kinds]
    assert got["marks"] == [sum(c[0] in "PS" for c in k) for k in kinds]
    assert got["digits"] == [2 + 1, 0, 0, 0, 0, 0] and got["n_chars"] == [len(t or "") for t in texts]
    assert [c[quality.COMMON.index("the")] for c in got["common"]] == [0, 0, 0, 0, 0, 3]
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [*zip(*(got[c] for c in measures))] == [plain.quality(t) for t in texts]
    plan = quality.judge_quality(table(spark, [(1, "one text")]))._jdf.queryExecution().executedPlan().toString()
    # Column functions alone: no task starts Python.
    assert "split(" in plan and "MapInArrow" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_quality_tells_prose_from_noise(spark):
    # Both made up: plain sentences, and strings of codes of the same length.
    prose = "It was late in the year and the road to the village lay under snow. The guide said that a bridge of wood is the only way over the river. "
    changed = " ".join(f"{prose} Then {i} people came to the house of {'abcdefgh'[i]}nna for a cup of tea." for i in range(4))
    codes = " ".join(f"{i * 7919 % 99991}|{i:x}|!!" for i in range(200))
    verdict = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge_quality(table(spark, [(1, changed), (2, codes)]), min_words=50).collect()}
    assert verdict[2] == (False, False)
    assert quality.judge_quality(table(spark, [(1, changed)])).first().character_distance < 0.15


def test_clean_texts_in_other_languages_stay(spark):
    # Made-up sentences in Russian, Greek and Italian, and codes that no language explains.
    russian = "Поздней осенью дорога в деревню номер {} лежала под снегом, и проводник сказал, что через реку ведёт только старый мост {}. "
    greek = "Αργά το φθινόπωρο ο δρόμος για το χωριό {} ήταν κάτω από το χιόνι και ο οδηγός είπε ότι υπάρχει μόνο μια γέφυρα {}. "
    italian = "Nel tardo autunno il sentiero per il paese {} era coperto di neve e una guida disse che c'era solo un vecchio ponte {}. "
    names = [a + b for a in "абвгдежзик" for b in "лмнопрст"]
    text = lambda sentence: " ".join(" ".join(w + names[i] for w in sentence.format("", "").split()) for i in range(12))
    codes = " ".join(f"qx{i:x}zk" for i in range(1000, 1200))
    rows = [(1, text(russian), "ru"), (2, text(russian), None), (3, text(greek), "el"), (4, text(italian).translate({ord(c): "aeiou"[i % 5] for i, c in enumerate("абвгдежзиклмнопрст")}), "it"), (5, codes, "en"), (6, codes, None)]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(r.base_failed for r in got.values()) and all(r.word_distance > 0.28 for r in got.values())
    assert [i for i, r in sorted(got.items()) if r.kept] == [1, 2, 3, 4]


def test_licenses(spark):
    docs = [
        (1, "All rights reserved. CC-BY and cc by; ALL RIGHTS  RESERVED"), (2, None), (3, ""), (4, "all rights were reserved"), (5, "general public licensé cc by"),
        (6, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"), (7, "rights reserved all"), (8, "cc by cc by"), (8, "cc by cc by"),
    ]
    got = sorted(tuple(r) for r in licenses.scan_licenses(table(spark, docs)).collect())
    found = {r[0]: (r[2:7]) for r in got}
    assert found[1] == (4, 0, 8, "cc-by,reserved", "cc-by,reserved")
    assert found[2] == found[3] == found[4] == found[7] == (0, None, None, "", "")
    assert found[5] == (1, 3, 3, "cc-by", "cc-by")
    assert found[6] == (0, None, None, "", "mit")
    assert found[8] == (2, 0, 2, "cc-by", "cc-by") and len(got) == len(docs)
    assert all(r[1] == len(plain.words(t)) for r, (_, t) in zip(got, docs)) and all(0 <= r[7] <= 1 for r in got)


def test_mix_follows_weights(spark):
    sizes = {"a": 600, "b": 300, "c": 100, None: 50}
    docs = [(i, "x" * 99, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 0.5), ("c", 0.0)], "source string, weight double")
    rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), weights, block_chars=1000, period=50).collect()
    assert sorted(r.doc_id for r in rows) == [*range(len(docs))]
    assert all((r.position is None) == (r.source == "c") for r in rows)
    order = sorted({(r.position, r.source) for r in rows if r.position is not None}, key=lambda x: x[0])
    assert len({p for p, _ in order}) == len(order)
    share, lasts = {"a": 0.4, "b": 0.4, None: 0.2}, max(p for p, s in order if s is None)
    for slot in range(1, lasts):
        for source, weight in share.items():
            assert abs(sum(s == source and p < slot for p, s in order) - weight * slot) < 1


def test_common_license_wordings(spark):
    wordings = {
        "This code is licensed under the MIT License.": "mit", "Licensed under the Apache License 2.0": "apache-2.0", "See the Apache License, Version 2.0.": "apache-2.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa", "Creative Commons Attribution-Share Alike 3.0": "cc-by-sa",
        "A license for the Apache helicopter, version 2.0": "", "It was released under the old license": "",
    }
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(table(spark, [*enumerate(wordings)])).collect()}
    assert [got[i] for i in range(len(wordings))] == [*wordings.values()]


def test_license_lists_and_long_templates(spark):
    # A made-up list of packages, and a made-up license of 6,000 words that a document quotes with small changes.
    packages = "; ".join(f"package{i} MIT License" for i in range(50)) + ", other " + ", ".join(f"p{i} Apache License 2.0" for i in range(5))
    license_words = [f"clause{i * i % 9973}x{i % 7}" for i in range(6000)]
    quoted = [w for i, w in enumerate(license_words) if i % 900 != 5]
    docs = [(1, packages), (2, "Preface. " + " ".join(quoted)), (3, " ".join(license_words[:1500]))]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, docs), notices=[*licenses.NOTICES, (" ".join(license_words), "long")], slack=3).collect()}
    assert [got[i].labels for i in (1, 2, 3)] == ["apache-2.0,mit", "long", ""]


def test_phrases_equal_a_plain_search(spark):
    pick = random.Random(12)
    docs = [(i, " ".join(pick.choices(["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "x"], k=pick.randint(0, 60)))) for i in range(80)]
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(table(spark, docs)).collect()}
    for doc, text in docs:
        own = plain.words(text)
        places = [(at, label) for phrase, label in licenses.PHRASES for at in range(len(own)) if own[at : at + len(phrase.split())] == phrase.split()]
        at = [p for p, _ in places]
        assert got[doc] == (len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places})))


@pytest.mark.parametrize("weights", [{"a": 0.6495, "b": 0.3, "c": 0.0505}, {"large": 500.0} | {f"small{i}": 1.0 + i % 2 for i in range(1200)}])
def test_long_mixes_and_many_sources_keep_exact_weights(spark, weights):
    total, length = sum(weights.values()), 9000
    docs = [(s, i) for s, w in weights.items() for i in range(int(w / total * length) + 2)]
    table = spark.createDataFrame([(i, "x" * 99, s) for i, (s, _) in enumerate(docs)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(table, spark.createDataFrame([*weights.items()], "source string, weight double"), block_chars=100).collect()
    assert len(rows) == len({r.position for r in rows}) == len(docs)
    seen = Counter()
    for slot, r in enumerate(sorted(rows, key=lambda r: r.position)[:length]):
        assert r.position == slot
        # A source is furthest off its weight just before and just after one of its blocks.
        assert abs(seen[r.source] - weights[r.source] / total * slot) < 1 + 1e-6
        seen[r.source] += 1
        assert abs(seen[r.source] - weights[r.source] / total * (slot + 1)) < 1 + 1e-6
    assert all(abs(seen[s] - w / total * length) < 1 + 1e-6 for s, w in weights.items())
