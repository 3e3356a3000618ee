"""Seasonal forecasts on made-up purchases: steady, seasonal, short and growing histories."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tourlake.operators.forecasts import forecast_next_year


def forecasts(spark, counts: dict[str, list[int]]) -> dict[str, list]:
    """The forecast rows of each group, given its counts by month from January 2020 on."""
    rows = [(g, date(2020 + m // 12, m % 12 + 1, 1 + i % 28)) for g, own in counts.items() for m, n in enumerate(own) for i in range(n)]
    found: dict[str, list] = {}
    for r in forecast_next_year(spark.createDataFrame(rows + [(None, date(2029, 1, 1)), ("x", None)], "land string, day date"), "land", "day").orderBy("land", "month").collect():
        found.setdefault(r.land, []).append(r)
    return found


def test_steady_and_seasonal_demand(spark):
    pick = random.Random(4)
    season = [10, 10, 20, 30, 60, 90, 120, 110, 50, 20, 10, 10]
    counts = {"steady": [7] * 32, "seasonal": [round(n * pick.uniform(0.8, 1.2)) for n in season * 2 + season[:8]], "new": [0] * 31 + [5]}
    # The latest month isn't complete and must not count.
    got = forecasts(spark, {g: [*own, 3] for g, own in counts.items()})
    later = forecasts(spark, {g: [*own, 25] for g, own in counts.items()})
    assert set(got) == set(counts) and all(len(rows) == 12 for rows in got.values())
    for land, rows in got.items():
        assert [r.month for r in rows] == [date(2022 + (8 + i) // 12, (8 + i) % 12 + 1, 1) for i in range(12)]
        assert [r.last_year for r in rows] == counts[land][20:32]
        assert [r.expected for r in rows] == [r.expected for r in later[land]]
        naive = sum(abs(a - b) for a, b in zip(counts[land][20:], counts[land][8:20])) / 12
        assert [r.naive_error for r in rows] == pytest.approx([naive] * 12) and len({r.model_error for r in rows}) == 1
    assert all(r.expected == pytest.approx(7) for r in got["steady"]) and got["steady"][0].model_error == pytest.approx(0)
    assert all(r.expected == pytest.approx(season[r.month.month - 1], rel=0.5, abs=12) for r in got["seasonal"])


def test_short_histories(spark):
    assert [r.expected for r in forecasts(spark, {"a": [4, 4, 1]})["a"]] == pytest.approx([4] * 12)
    assert {(r.expected, r.last_year, r.model_error) for r in forecasts(spark, {"a": [4]})["a"]} == {(0, 0, 0)}
    assert forecasts(spark, {}) == {}
