"""Duplicate people: precision and recall on planted entries, all names made up."""

from __future__ import annotations

import random
import unicodedata

from tourlake.operators import duplicates
from tourlake.operators.duplicates import find_duplicates

SCHEMA = "id long, name string, country string, tour int, day int, review string"


def misspelt(pick: random.Random, name: str) -> str:
    # Entries are only compared if their names begin alike, so the letter left out comes later.
    at = pick.randrange(2, len(name.split()[0]))
    ways = [name.upper(), "  ".join(reversed(name.split())), unicodedata.normalize("NFD", name), name.replace("ё", "е") + " ", name[:at] + name[at + 1 :]]
    return pick.choice(ways)


def test_planted_duplicates_are_found(spark):
    pick = random.Random(11)
    surnames = [a + b for a in ("Сём", "Бай", "Орл", "Зуй", "Кор", "Лап") for b in ("енов", "кин", "ин", "ов", "евич")]
    given = ["Алёна", "Пётр", "Николай", "Вера", "Глеб", "Юлия", "Матвей"]
    people = [(i, f"{pick.choice(surnames)} {pick.choice(given)}", pick.choice("ABCDE"), min(pick.randrange(40), pick.randrange(40)), pick.randrange(300), pick.choice("pqrst") * 9) for i in range(3000)]
    planted = {}
    for i, person in enumerate(pick.sample(people, 150), 5000):
        # The same person again, now and then with another country or without a review.
        _, name, country, tour, day, review = person
        people.append((i, misspelt(pick, name), pick.choice("ABCDE") if pick.random() < 0.1 else country, tour, day, None if pick.random() < 0.2 else review))
        planted[i] = person[0]
    people += [(9000, None, "A", 1, 1, "p"), (9001, None, "A", 1, 1, "p"), (9002, "", "A", 1, 1, "p")]
    found = find_duplicates(spark.createDataFrame(people, SCHEMA), "id", "name", ["country", "tour", "day", "review"], [["tour", "day"], ["day", "review"]]).collect()
    person = {r.id: r.person for r in found}
    assert len(person) == len(found) and all(person[p] == p for p in person.values())
    linked = {(i, p) for i, p in person.items() if i != p}
    right = linked & set(planted.items())
    assert len(right) >= 0.9 * len(planted) and len(right) >= 0.9 * len(linked)


def test_nobody_twice(spark):
    rows = spark.createDataFrame([(i, f"Имя{i} Фамилия", "A", i, i, "r") for i in range(5)], SCHEMA)
    for people in (rows, rows.limit(1), rows.limit(0)):
        assert find_duplicates(people, "id", "name", ["country", "tour", "day", "review"], [["tour", "day"]]).collect() == []


def test_entries_are_shuffled_once_for_both_sides_of_a_comparison(spark, monkeypatch):
    plans = []
    store = duplicates.stored

    def watched(df, purpose):
        if purpose == "pairs":
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return store(df, purpose)

    monkeypatch.setattr(duplicates, "stored", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([(i, "Имя Фамилия", "A", i // 2, 1, "r") for i in range(6)], SCHEMA)
        find_duplicates(rows, "id", "name", ["country", "tour", "day", "review"], [["tour", "day"]])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "ReusedExchange" in plans[0]
