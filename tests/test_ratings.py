"""Ratings against exact solvers, and drill-down and age reports against their check SQL."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators import benchmarks, ratings
from pitwall.operators.ratings import car_driver_split, driver_strength_ratings
from pitwall.plans import benchmarks as jobs
from tests.compare import assert_same_rows

DAY = dt.datetime(2020, 1, 1)


@pytest.mark.parametrize("name", ["dashboard_cube", "driver_age_benchmarks"])
def test_job_matches_check_sql(spark, mid_root, name):
    assert assert_same_rows(getattr(jobs, f"{name}_job")(spark, mid_root), getattr(jobs, f"{name.upper()}_SQL"), mid_root) > 0


def results(spark, races):
    """Made-up races, each a season and its (driver, team, position)."""
    rows = [("s", season, r, d, t, p, "Finished", DAY, i) for r, (season, race) in enumerate(races) for i, (d, t, p) in enumerate(race)]
    return spark.createDataFrame(rows, "series string, season int, round int, driverId string, constructorId string, position string, status string, load_ts timestamp, raceResultId int")


def test_the_cube_takes_more_tasks_for_more_results(spark, monkeypatch):
    """However many results there are, a task takes a bounded share of them."""
    monkeypatch.setattr(benchmarks, "CUBE_ROWS", 10, raising=False)
    race_result = results(spark, some_races()).withColumn("points", F.lit("1.5"))
    schedule = spark.createDataFrame([], "raceScheduleId int, series string, season int, round int, circuitId string, load_ts timestamp")
    cube = benchmarks.dashboard_cube(race_result, schedule)
    entries = race_result.count()
    assert cube.rdd.getNumPartitions() >= entries / 10
    total = cube.where("grouped_by = ''").first()
    assert (total.entries, total.races, total.drivers, total.points) == (entries, 30, 8, 1.5 * entries)


def some_races():
    """Races of eight drivers; one always wins, one has no position, two tie now and then."""
    rng = np.random.default_rng(5)
    races = []
    for n in range(30):
        order = ["ace", *rng.permutation(["b", "c", "d", "e", "f", "g"])[: rng.integers(1, 7)]]
        race = [(d, f"team{ord(d[-1]) % 3}", str(max(1, i + 1 - (i > 2 and n % 4 == 0)))) for i, d in enumerate(order)]
        races.append((2000 + n // 10, race + [("out", "team0", "N/A")]))
    return races


def exact_strengths(races):
    """Newton's method over every single comparison."""
    won = [(a, b) if int(p) < int(q) else (b, a) for _, race in races for (a, _, p), (b, _, q) in combinations([x for x in race if x[2] != "N/A"], 2) if p != q]
    names = sorted({d for pair in won for d in pair})
    x = np.zeros((len(won), len(names)))
    for i, (a, b) in enumerate(won):
        x[i, names.index(a)], x[i, names.index(b)] = 1, -1
    r = np.zeros(len(names))
    for _ in range(50):
        miss = 1 / (1 + np.exp(x @ r))
        r += np.linalg.solve(x.T @ (x * (miss * (1 - miss))[:, None]) + np.eye(len(r)), x.T @ miss - r)
    return {d: (int((x[:, i] != 0).sum()), int((x[:, i] > 0).sum()), float(np.exp(r[i]))) for i, d in enumerate(names)}


@pytest.mark.parametrize("races", [some_races(), [(2000, [("a", "x", "1"), ("b", "x", "2")])] * 3], ids=["season", "one pair"])
def test_strengths_match_an_exact_solver(spark, races):
    got = {r.driver_id: tuple(r)[1:] for r in driver_strength_ratings(results(spark, races)).collect()}
    want = exact_strengths(races)
    assert got.keys() == want.keys()
    for driver, values in want.items():
        assert got[driver] == pytest.approx(values, rel=0.005)
    assert np.prod([s for _, _, s in got.values()]) == pytest.approx(1, rel=0.01)


def test_each_rating_is_judged_by_its_own_error(spark, monkeypatch):
    """Sixty copies of a season under other names are rated like one, by the same fit."""
    monkeypatch.setattr(ratings, "TOLERANCES", (1e-6,))
    many = [(year, [(f"{d}{i}", t, p) for d, t, p in race]) for i in range(60) for year, race in some_races()]
    got = {r.driver_id: r.strength for r in driver_strength_ratings(results(spark, many), within=5e-5).collect()}
    want = {f"{d}{i}": s for d, (_, _, s) in exact_strengths(some_races()).items() for i in range(60)}
    assert got == pytest.approx(want, rel=1e-4)


def exact_split(races):
    rows = []
    for season, race in races:
        placed = [(d, t, int(p)) for d, t, p in race if p != "N/A"]
        rows += [(("driver", None, None, d), ("car", "s", season, t), sum(q > p for _, _, q in placed) / (len(placed) - 1) - 0.5) for d, t, p in placed if len(placed) > 1]
    names = sorted({s for r in rows for s in r[:2]}, key=str)
    x = np.array([[float(n in r[:2]) for n in names] for r in rows])
    found = np.linalg.solve(x.T @ x + np.eye(len(names)), x.T @ np.array([r[2] for r in rows]))
    return {n: (int(x[:, i].sum()), 0.5 + float(found[i])) for i, n in enumerate(names)}


def test_split_is_solved_in_tables(spark, monkeypatch):
    """No list with a number for every subject passes through the driver program, as the optimiser's does."""

    def gathered(*_):
        raise AssertionError("the optimiser holds all numbers in one place")

    monkeypatch.setattr(ratings, "_fitted", gathered)
    sums = dict(car_driver_split(results(spark, some_races())).groupBy("kind").agg(F.sum(F.col("expected_share") - 0.5)).collect())
    assert sums["driver"] == pytest.approx(sums["car"], abs=1e-9)


@pytest.mark.parametrize("races", [some_races(), [(2000, [("a", "x", "1"), ("b", "x", "1")])]], ids=["season", "one tie"])
def test_split_matches_an_exact_solver(spark, races):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in car_driver_split(results(spark, races)).collect()}
    want = exact_split(races)
    assert got.keys() == want.keys()
    for subject, values in want.items():
        assert got[subject] == pytest.approx(values, rel=0.001)


def test_no_comparison_gives_no_rating(spark):
    alone = results(spark, [(2000, [("a", "x", "1")])])
    assert driver_strength_ratings(alone).count() == 0 and car_driver_split(alone).count() == 0
