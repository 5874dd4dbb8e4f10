"""What was known before a race, and championship chances."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators.forecasts import _chances, race_prediction_features, title_chances
from pitwall.plans import forecasts as jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root

RESULT = ("series string, season int, round int, driverId string, constructorId string, position string, points string, "
          "status string, load_ts timestamp, raceResultId int")


def test_features_match_check_sql(spark, mid_root):
    for root in (mid_root, os.path.join(data_root(), "odd")):
        assert assert_same_rows(jobs.race_prediction_features_job(spark, root), jobs.RACE_PREDICTION_FEATURES_SQL, root) > 0


def test_a_correction_counts_only_once_it_has_landed(spark):
    """Made-up season: round 1's second place is taken away between rounds 2 and 3."""
    day = [dt.datetime(2020, 1, 1, 18) + dt.timedelta(days=7 * i) for i in range(3)]
    rows = [("s", 2020, i + 1, "ann", "x", p, "0", "Finished", day[i], i) for i, p in enumerate(["2", "4", "6"])]
    rows.append(("s", 2020, 1, "ann", "x", "N/A", "0", "Disqualified", dt.datetime(2020, 1, 15, 9, 59), 0))
    schedule = spark.createDataFrame(
        [("s", 2020, i + 1, d.strftime("%Y-%m-%d"), "c", d, i) for i, d in enumerate(day)],
        "series string, season int, round int, raceDate string, circuitId string, load_ts timestamp, raceScheduleId int")
    qualifying = spark.createDataFrame(
        [("s", 2020, 2, "ann", "3", dt.datetime(2020, 1, 8, 10), 1), ("s", 2020, 3, "ann", "5", dt.datetime(2020, 1, 14), 2)],
        "series string, season int, round int, driverId string, position string, load_ts timestamp, qualifyingResultId long")
    got = race_prediction_features(spark.createDataFrame(rows, RESULT), schedule, qualifying).orderBy("round").collect()
    assert [tuple(r)[5:] for r in got] == [
        (None, None, 0, None, None, None), (4, None, 1, 2.0, 2.0, 2.0), (6, 5, 2, 4.0, 4.0, 4.0),
    ]


def test_features_read_each_table_once(spark, mid_root):
    """Without broadcasts, as on large tables: results and qualifying are neither read nor picked repeatedly."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.race_prediction_features_job(spark, mid_root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan parquet") == 3
    assert plan.count("Exchange hashpartitioning") <= 6


def test_chances_match_all_possible_rests_of_a_season(spark):
    """Made-up season of five rounds; ann and bob can end level."""
    points = {"ann": [10, 0, 6, 0, 10], "bob": [0, 10, 4, 10, 0], "cid": [None, 6, 6, 6, None]}
    at = dt.datetime(2020, 1, 1)
    rows = [("s", 2020, i + 1, d, "x", "1", str(p), "Finished", at, i) for d, ps in points.items() for i, p in enumerate(ps) if p is not None]
    got = {(r.round, r.driver_id): r for r in title_chances(spark.createDataFrame(rows, RESULT)).collect()}
    assert len(got) == 14
    for k in range(1, 6):
        drivers = [d for d in points if (k, d) in got]
        wins = dict.fromkeys(drivers, 0.0)
        for rest in itertools.product(range(k), repeat=5 - k):
            final = {d: sum(points[d][i] or 0 for i in [*range(k), *rest]) for d in drivers}
            best = [d for d in drivers if final[d] == max(final.values())]
            for d in best:
                wins[d] += 1 / len(best) / k ** (5 - k)
        for d in drivers:
            assert got[k, d].title_chance == pytest.approx(wins[d], abs=0.03)
            assert got[k, d].total_points == sum(p or 0 for p in points[d][:k])


def test_chances_of_a_round_add_up(spark, mid_root):
    sums = jobs.title_chances_job(spark, mid_root).groupBy("series", "season", "round").agg(F.sum("title_chance").alias("s"))
    assert sums.where("abs(s - 1) > 1e-9").count() == 0 and sums.count() > 0


def test_chances_are_exact_when_all_rests_can_be_listed():
    """Made-up season: two of five rounds are left; the third driver can only draw level if both repeat round 3."""
    points = np.array([[10, 0, 0], [0, 10, 0], [8, 0, 9]], dtype=float)
    want = np.zeros(3)
    for rest in itertools.product(range(3), repeat=2):
        best = (final := points.sum(axis=0) + points[list(rest)].sum(axis=0)) == final.max()
        want += best / best.sum() / 9
    assert _chances(points, 2) == pytest.approx(want, abs=1e-12)
