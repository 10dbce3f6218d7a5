"""Rental history, name spellings, trend phases and the cast network against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from almanac.plans.cast_network import network_rank
from almanac.plans.history import extend_rental_history, rentals_as_of
from almanac.plans.ingest import table_tag
from almanac.plans.name_shapes import spelling_variants, split_trend, trend_breaks
from almanac.sources.store import TableStore
from almanac.streaming.jobs import RENTAL_SCHEMA

DAY = dt.datetime(2020, 1, 1)


def test_rentals_as_of_equals_a_search_per_moment(spark, tmp_path):
    rnd = random.Random(1)
    versions = []
    for rental in range(60):
        for hour in rnd.sample(range(200), rnd.randint(1, 4)):
            update = DAY + dt.timedelta(hours=hour)
            versions.append((rental * 40, DAY, rental, rnd.randint(1, 5), rnd.choice([None, update]), 1, update))
    rows = versions + rnd.sample(versions, 20)  # repeated rows
    rnd.shuffle(rows)
    store = TableStore(spark, str(tmp_path))
    for batch in (rows[:70], rows[70:90], rows[60:]):  # in any order, some of them twice
        history = extend_rental_history(store, "history", spark.createDataFrame(batch, RENTAL_SCHEMA), ids_per_part=500)
    assert history.count() == len(versions)
    moments = [DAY + dt.timedelta(hours=h) for h in (-1, 0, 50, 50, 119, 199, 500)]
    want = set()
    for moment, rental in itertools.product(moments, range(60)):
        known = [v for v in versions if v[0] == rental * 40 and v[6] <= moment]
        if known:
            newest = max(known, key=lambda v: v[6])
            later = [v[6] for v in versions if v[0] == newest[0] and v[6] > newest[6]]
            want.add((moment, *newest, min(later, default=None)))
    got = [tuple(r) for r in rentals_as_of(history, moments).collect()]
    assert len(got) == len(want) and set(got) == want
    assert rentals_as_of(history, []).count() == 0


def test_inputs_with_similar_folder_names_stay_apart():
    assert table_tag("/data/x_1") != table_tag("/data/x/1") and table_tag("/data/x/") == table_tag("/data/x")


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_spelling_variants_equal_edit_distance(spark):
    rnd = random.Random(2)
    names = {"".join(rnd.choice("aeén") for _ in range(rnd.randint(1, 5))) for _ in range(150)} | {"anna", "ana", "Anna", "hanna", "aanna"}
    rows = [(name, gender, rnd.randint(1, 4)) for name in names for gender in "FM" if rnd.random() < 0.8]
    births = {}
    for name, gender, n in rows:
        births[gender, name.lower()] = births.get((gender, name.lower()), 0) + n
    want = set()
    for (g, a), (h, b) in itertools.combinations(births, 2):
        if g == h and edits(a, b) == 1:
            first, second = sorted((a, b), key=lambda name: (-births[g, name], name))
            want.add((g, first, second, births[g, first], births[g, second]))
    got = [tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "name string, gender string, count long")).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def cost_of(years: np.ndarray, values: np.ndarray, bounds: tuple[int, ...]) -> float:
    total = 0.0
    for a, b in zip(bounds, bounds[1:]):
        slope, base = np.polyfit(years[a:b] - years[a], values[a:b], 1)
        total += ((values[a:b] - base - slope * (years[a:b] - years[a])) ** 2).sum() + 0.5
    return total


@pytest.mark.parametrize("seed", range(6))
def test_trend_split_equals_exhaustive_search(seed):
    rnd = np.random.default_rng(seed)
    n = int(rnd.integers(5, 21))
    years = np.sort(rnd.choice(np.arange(1900, 1940), n, replace=False)).astype(float)
    values = np.cumsum(rnd.normal(0, 1, n))
    splits = [
        (0, *inner, n) for k in range(n // 5) for inner in itertools.combinations(range(5, n - 4), k)
        if all(b - a >= 5 for a, b in zip((0, *inner), (*inner, n)))
    ]
    found = split_trend(years, values)
    bounds = (0, *[end for _, end, _ in found])
    assert bounds in splits and cost_of(years, values, bounds) == pytest.approx(min(cost_of(years, values, s) for s in splits), abs=1e-9)


def test_trend_breaks_finds_the_turn(spark):
    rows = [("Ida", "F", 1900 + i, round(1000 * 1.2 ** min(i, 40 - i))) for i in range(41)]
    rows += [("Few", "M", year, 9) for year in range(4)] + [("Flat", "M", year, 50) for year in (1, 3, 4, 8, 9)] + [("Flat", "M", 5, 0)]
    got = trend_breaks(spark.createDataFrame(rows, "name string, gender string, year int, count long")).orderBy("name", "phase").collect()
    assert [tuple(r)[:6] for r in got] == [
        ("Flat", "M", 1, 1, 9, 5), ("Ida", "F", 1, 1900, got[1].last_year, got[1].years), ("Ida", "F", 2, got[2].first_year, 1940, got[2].years)
    ]
    assert got[1].last_year in (1919, 1920) and got[1].years + got[2].years == 41
    assert got[0].growth_pct == pytest.approx(0, abs=1e-9) and got[1].growth_pct == pytest.approx(20, abs=0.1)
    assert got[2].growth_pct == pytest.approx(100 / 1.2 - 100, abs=0.1)


def test_network_rank_equals_dense_power_iteration(spark):
    rnd = random.Random(3)
    roles = [(rnd.randint(1, 30), rnd.randint(1, 25)) for _ in range(120)] + [(99, 77), (98, 77), (50, 60)]
    actors = sorted({a for a, _ in roles})
    films = sorted({f for _, f in roles})
    plays = np.zeros((len(actors), len(films)))
    for a, f in roles:
        plays[actors.index(a), films.index(f)] = 1
    matrix = plays @ plays.T + 1 / len(actors)
    score = np.ones(len(actors))
    for _ in range(5000):
        score = matrix @ score
        score /= score.sum()
    names = spark.createDataFrame([(a, "ANN", f"N{a}") for a in actors if a != 50], "actor_id long, first_name string, last_name string")
    got = {r.actor_id: r for r in network_rank(spark.createDataFrame(roles, "actor_id long, film_id long"), names).collect()}
    assert sorted(got) == actors and got[99].actor_name == "ANN N99" and got[50].actor_name is None and got[99].films == 1
    assert all(math.isclose(got[a].score, s, rel_tol=1e-5) for a, s in zip(actors, score))
    empty = spark.createDataFrame([], "actor_id long, film_id long")
    assert network_rank(empty, names).count() == 0
