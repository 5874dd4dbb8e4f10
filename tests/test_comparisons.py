"""Comparisons of team-mates, teams, strategies and result versions."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import comparisons as c
from pitwall.plans import comparisons as jobs
from tests.compare import assert_same_rows

NAMES = ["teammate_head_to_head", "qualifying_gap", "pit_strategy_outcomes", "result_corrections"]
DAY = [dt.datetime(2020, 1, d) for d in range(1, 10)]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_check_sql(spark, mid_root, name):
    assert assert_same_rows(getattr(jobs, f"{name}_job")(spark, mid_root), getattr(jobs, f"{name.upper()}_SQL"), mid_root) > 0


def results(spark, rows):
    """(round, driver, team, grid, position, points, status, load_ts) of one made-up season."""
    rows = [("s", 2020, r, d, t, g, p, pts, st, ts, i) for i, (r, d, t, g, p, pts, st, ts) in enumerate(rows)]
    return spark.createDataFrame(
        rows, "series string, season int, round int, driverId string, constructorId string, grid string, position string, "
        "points string, status string, load_ts timestamp, raceResultId int"
    )


def qualifying(spark, rows):
    rows = [("s", 2020, r, d, p, q1, q2, "N/A", DAY[0], i) for i, (r, d, p, q1, q2) in enumerate(rows)]
    return spark.createDataFrame(
        rows, "series string, season int, round int, driverId string, position string, q1 string, q2 string, q3 string, "
        "load_ts timestamp, qualifyingResultId long"
    )


def test_team_mates_after_a_change_of_team(spark):
    rr = results(spark, [
        (1, "ann", "x", "1", "2", "18", "Finished", DAY[0]), (1, "bob", "x", "2", "1", "25", "Finished", DAY[0]),
        (1, "bob", "x", "2", "N/A", "0", "Disqualified", DAY[1]), (1, "cid", "y", "3", "3", "15", "Finished", DAY[0]),
        (2, "ann", "y", "1", "1", "25", "Finished", DAY[0]), (2, "cid", "y", "2", "2", "N/A", "Finished", DAY[0]), (2, "bob", "x", "3", "3", "15", "Finished", DAY[0]),
    ])
    qr = qualifying(spark, [(1, "ann", "1", "61.0", "N/A"), (1, "bob", "2", "1:02.0", "60.0"), (2, "ann", "N/A", "60", "N/A"), (2, "cid", "1", "60", "N/A")])
    got = {(r.constructor_id, r.driver_a, r.driver_b): tuple(r)[5:] for r in c.teammate_head_to_head(rr, qr).collect()}
    assert got == {("x", "ann", "bob"): (1, 0, 0, 1, 0, 18.0, 0.0), ("y", "ann", "cid"): (1, 1, 0, 0, 0, 25.0, 0.0)}
    gap = {r.constructor_id: tuple(r)[3:] for r in c.qualifying_gap(rr, qr).collect()}
    # Team x: ann 61 s and bob 60 s in round 1; bob's disqualification leaves him without a finish there.
    assert gap["x"] == pytest.approx((3, 2.0, 2.5, -0.5, (61 / 60 - 1) * 50)) and gap["y"][0] == 3


def test_strategies_count_each_stop_once(spark):
    rr = results(spark, [
        (1, "ann", "x", "0", "1", "25", " finished", DAY[0]), (1, "bob", "x", "5", "4", "12", "+1 Lap", DAY[0]),
        (1, "cid", "y", "3", "5", "10", "Engine", DAY[0]), (2, "ann", "x", "1", "1", "25", "Finished", DAY[0]),
    ])
    stops = spark.createDataFrame([("s", 2020, 1, "ann", 1)] * 2 + [("s", 2020, 1, "ann", 2)], "series string, season int, round int, driverId string, stop int")
    races = spark.createDataFrame([("s", 2020, 1, "old", DAY[0], 1), ("s", 2020, 1, "ring", DAY[1], 2)],
                                  "series string, season int, round int, circuitId string, load_ts timestamp, raceScheduleId int")
    got = sorted(map(tuple, c.pit_strategy_outcomes(rr, stops, races).collect()))
    assert got == [("s", "ring", 0, 1, 0, 4.0, 1.0), ("s", "ring", 2, 1, 1, 1.0, None)]


def test_corrections_log_real_changes_only(spark):
    rr = results(spark, [
        (1, "ann", "x", "1", "2", "18", "Finished", DAY[0]), (1, "ann", "x", "1", "2", "18.0", "finished ", DAY[1]),
        (1, "ann", "x", "1", "N/A", "0", "Disqualified", DAY[3]), (1, "ann", "x", "1", "9", "9", "Finished", DAY[3]),
    ])
    fetched = spark.createDataFrame(
        [("s", 2020, 1, "ann", "x", "1", "25", "Finished", DAY[2], 7, 0), ("s", 2020, 1, "ann", "x", "5", "5", "Finished", DAY[3], 1, 0)],
        "series string, season int, round int, driverId string, constructorId string, position string, points string, status string, load_ts timestamp, doc_id long, place int",
    )
    got = sorted((r.changed_at, r.old_position, r.new_position, r.old_points, r.new_points, r.new_status) for r in c.result_corrections(rr, fetched).collect())
    assert got == [(DAY[2], 2, 1, 18.0, 25.0, "Finished"), (DAY[3], 1, None, 25.0, 0.0, "Disqualified")]
