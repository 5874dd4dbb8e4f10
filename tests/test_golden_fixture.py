"""Reports on a small hand-checked championship, in both join readings.

The championship is made up for the test: two seasons, two teams (one
renamed), a rank tie, half points, a retirement, a withdrawal, a pit-lane
start, a driver with no results, a driver on no roster, a stop too long to
parse and a team with no stops. Expected rows were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from pitwall.operators import as_written, warehouse

SERIES = "test_series"
LOADED = dt.datetime(2021, 12, 1)

DRIVERS = {2020: ["ash", "birch", "cedar", "dune"], 2021: ["ash", "bay", "birch", "cedar"]}
TEAMS = {2020: [("apex", "Apex"), ("bolt", "Bolt")], 2021: [("apex", "Apex"), ("bolt", "Bolt Racing")]}
RACES = {(2020, 1): ("Alpha GP", "2020-07-05"), (2020, 2): ("Beta GP", "2020-08-02"),
         (2021, 1): ("Alpha GP", "2021-03-28")}
# season, round, driver, team, grid, position, points, status, stop durations
ENTRIES = [
    (2020, 1, "ash", "apex", "2", "1", "25", "Finished", ["22.500", "23.500"]),
    (2020, 1, "birch", "apex", "1", "2", "18", "Finished", ["21.500"]),
    (2020, 1, "cedar", "bolt", "4", "3", "15", "+1 Lap", ["24.250"]),
    (2020, 1, "dune", "bolt", "3", "4", "0", "Engine", []),
    (2020, 2, "birch", "apex", "1", "1", "25", "Finished", ["22.000"]),
    (2020, 2, "ash", "apex", "3", "2", "18", "Finished", ["16:44.718"]),
    (2020, 2, "cedar", "bolt", "0", "3", "15", "Finished", []),
    (2020, 2, "dune", "bolt", "2", "N/A", "0", "Withdrew", []),
    (2021, 1, "cedar", "apex", "1", "1", "12.5", "Finished", ["20.000"]),
    (2021, 1, "ash", "apex", "2", "2", "9", "Finished", ["21.000"]),
    (2021, 1, "birch", "bolt", "4", "3", "7.5", "Finished", ["20.500"]),
    (2021, 1, "ghost", "bolt", "3", "4", "6", "+2 Laps", []),
]


INT_COLUMNS = {"raceResultId", "pitstopId", "driverKeyId", "constructorKeyId", "season", "round", "stop", "lap"}


def _write(folder: str, name: str, rows: list[dict]) -> None:
    pdf = pd.DataFrame(rows)
    for c in INT_COLUMNS & set(pdf.columns):
        pdf[c] = pdf[c].astype("int32")
    pdf.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False, coerce_timestamps="us")


@pytest.fixture(scope="module")
def fixture_root():
    folder = tempfile.mkdtemp(prefix="pitwall-fixture-")
    dob = {d: dt.date(1990, 1, 1 + i) for i, d in enumerate(["ash", "bay", "birch", "cedar", "dune"])}
    _write(folder, "driver_roster", [
        {"driverKeyId": i + 1, "series": SERIES, "season": s, "driverId": d, "driverName": d,
         "dateOfBirth": dob[d], "nationality": "X", "load_ts": LOADED}
        for s, ds in DRIVERS.items() for i, d in enumerate(ds)
    ])
    _write(folder, "constructor_roster", [
        {"constructorKeyId": i + 1, "series": SERIES, "season": s, "constructorId": c, "constructorName": n,
         "nationality": "Y", "load_ts": LOADED}
        for s, cs in TEAMS.items() for i, (c, n) in enumerate(cs)
    ])
    results, stops, seq, stop_seq = [], [], {}, {}
    for season, rnd, drv, team, grid, pos, pts, status, durations in ENTRIES:
        seq[season] = seq.get(season, 0) + 1
        name, date = RACES[(season, rnd)]
        team_name = dict(TEAMS[season])[team]
        results.append({
            "raceResultId": seq[season], "series": SERIES, "driverId": drv, "season": season, "round": rnd,
            "raceName": name, "date": date, "driverName": drv, "constructorId": team,
            "constructorName": team_name, "grid": grid, "position": pos, "points": pts, "status": status,
            "laps": "50", "time": "N/A", "fastest_rank": "N/A", "fastest_lap": "N/A", "fastest_time": "N/A",
            "fastest_speed": "N/A", "load_ts": LOADED,
        })
        for k, d in enumerate(durations):
            stop_seq[season] = stop_seq.get(season, 0) + 1
            stops.append({
                "pitstopId": stop_seq[season], "series": SERIES, "season": season, "round": rnd, "raceName": name,
                "date": date, "circuitId": "ring", "driverId": drv, "stop": k + 1, "lap": 10 * (k + 1),
                "time": "14:00:00", "duration": d, "load_ts": LOADED,
            })
    _write(folder, "race_result", results)
    _write(folder, "pit_stop", stops)
    return folder


def _tables(spark, root):
    def read(n):
        return spark.read.parquet(os.path.join(root, f"{n}.parquet"))

    return read("race_result"), read("driver_roster"), read("constructor_roster"), read("pit_stop")


def _rows(df, cols):
    return sorted(tuple(None if v is None else (round(v, 3) if isinstance(v, float) else v) for v in r)
                  for r in df.select(*cols).collect())


DRIVER_COLS = ["season", "driver_id", "total_races", "total_points", "wins", "second_places", "third_places",
               "podium_finishes", "win_percentage", "podium_percentage", "avg_points_per_race", "win_rank",
               "points_rank"]
KEYED_DRIVERS = [
    (2020, "ash", 2, 43.0, 1, 1, 0, 2, 50.0, 100.0, 21.5, 1, 1),
    (2020, "birch", 2, 43.0, 1, 1, 0, 2, 50.0, 100.0, 21.5, 1, 1),
    (2020, "cedar", 2, 30.0, 0, 0, 2, 2, 0.0, 100.0, 15.0, 3, 3),
    (2020, "dune", 2, 0.0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 4, 4),
    (2021, "cedar", 1, 12.5, 1, 0, 0, 1, 100.0, 100.0, 12.5, 1, 1),
    (2021, "ash", 1, 9.0, 0, 1, 0, 1, 0.0, 100.0, 9.0, 2, 2),
    (2021, "birch", 1, 7.5, 0, 0, 1, 1, 0.0, 100.0, 7.5, 3, 3),
]
LITERAL_DRIVERS = [
    (2020, "birch", 24, 516.0, 12, 12, 0, 24, 50.0, 100.0, 21.5, 1, 1),
    (2020, "ash", 16, 344.0, 8, 8, 0, 16, 50.0, 100.0, 21.5, 2, 2),
    (2020, "cedar", 16, 240.0, 0, 0, 16, 16, 0.0, 100.0, 15.0, 3, 3),
    (2020, "dune", 2, 0.0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 4, 4),
    (2021, "cedar", 8, 100.0, 8, 0, 0, 8, 100.0, 100.0, 12.5, 1, 1),
    (2021, "birch", 12, 90.0, 0, 0, 12, 12, 0.0, 100.0, 7.5, 2, 2),
    (2021, "ash", 8, 72.0, 0, 8, 0, 8, 0.0, 100.0, 9.0, 3, 3),
]
TEAM_COLS = ["season", "constructor_id", "constructor_name", "total_entries", "total_points", "wins",
             "win_percentage", "avg_points_per_entry", "points_rank"]
KEYED_TEAMS = [
    (2020, "apex", "Apex", 4, 86.0, 2, 50.0, 21.5, 1),
    (2020, "bolt", "Bolt", 4, 30.0, 0, 0.0, 7.5, 2),
    (2021, "apex", "Apex", 2, 21.5, 1, 50.0, 10.75, 1),
    (2021, "bolt", "Bolt Racing", 2, 13.5, 0, 0.0, 6.75, 2),
]
LITERAL_TEAMS = [
    (2020, "apex", "Apex", 40, 860.0, 20, 50.0, 21.5, 1),
    (2020, "bolt", "Bolt", 10, 120.0, 0, 0.0, 12.0, 2),
    (2020, "bolt", "Bolt Racing", 10, 120.0, 0, 0.0, 12.0, 2),
    (2021, "apex", "Apex", 16, 172.0, 8, 50.0, 10.75, 1),
    (2021, "bolt", "Bolt", 7, 51.0, 0, 0.0, 7.29, 2),
    (2021, "bolt", "Bolt Racing", 7, 51.0, 0, 0.0, 7.29, 2),
]
PIT_COLS = ["season", "round", "constructor_name", "driver_count", "avg_grid_position", "avg_finish_position",
            "completed_races", "total_races", "reliability_percentage", "avg_positions_gained", "avg_pit_time",
            "fastest_pit_time", "slowest_pit_time", "pit_efficiency_rank", "race_performance_rank"]
KEYED_PITS = [
    (2020, 1, "Apex", 2, 1.5, 1.5, 2, 2, 100.0, 0.0, 22.5, 21.5, 23.5, 1, 1),
    (2020, 1, "Bolt", 2, 3.5, 3.5, 1, 2, 50.0, 0.0, 24.25, 24.25, 24.25, 2, 2),
    (2020, 2, "Apex", 2, 2.0, 1.5, 2, 2, 100.0, 0.5, 22.0, 22.0, 22.0, 1, 1),
    (2020, 2, "Bolt", 2, 1.0, 3.0, 1, 2, 50.0, -3.0, None, None, None, 2, 2),
    (2021, 1, "Apex", 2, 1.5, 1.5, 2, 2, 100.0, 0.0, 20.5, 20.0, 21.0, 1, 1),
    (2021, 1, "Bolt Racing", 2, 3.5, 3.5, 2, 2, 100.0, 0.0, 20.5, 20.5, 20.5, 1, 1),
]
LITERAL_PITS = [
    (2020, 1, "Apex", 2, 1.4, 1.6, 10, 10, 100.0, -0.2, 21.667, 20.5, 23.5, 1, 2),
    (2020, 1, "Bolt", 2, 3.8, 3.2, 5, 5, 100.0, 0.6, 22.125, 20.0, 24.25, 2, 1),
    (2020, 2, "Apex", 2, 1.8, 1.4, 10, 10, 100.0, 0.4, 21.667, 20.5, 23.5, 1, 1),
    (2020, 2, "Bolt", 2, 0.4, 3.0, 4, 5, 80.0, -3.0, 22.125, 20.0, 24.25, 2, 2),
    (2021, 1, "Apex", 2, 1.5, 1.5, 8, 8, 100.0, 0.0, 22.214, 20.0, 24.25, 2, 2),
    (2021, 1, "Bolt Racing", 2, 3.86, 3.14, 7, 7, 100.0, 0.71, 21.333, 20.5, 22.0, 1, 1),
]


def test_literal_join_reports(spark, fixture_root):
    rr, drivers, teams, stops = _tables(spark, fixture_root)
    fact = as_written.weighted_fact(rr, drivers, teams, stops)
    assert fact.agg({"fact_rows": "sum"}).first()[0] == 45
    assert fact.count() == 12
    assert _rows(as_written.driver_standings_as_written(fact, drivers), DRIVER_COLS) == sorted(LITERAL_DRIVERS)
    assert _rows(as_written.constructor_standings_as_written(fact, teams), TEAM_COLS) == sorted(LITERAL_TEAMS)
    assert _rows(as_written.pitstop_performance_as_written(fact), PIT_COLS) == sorted(LITERAL_PITS)


def test_core_row_counts(spark, fixture_root):
    rr, drivers, teams, stops = _tables(spark, fixture_root)
    results = warehouse.dim_race_result(
        warehouse.typed_current_results(rr), warehouse.dim_driver(drivers), warehouse.dim_constructors(teams)
    )
    assert results.count() == 12
    assert results.filter("driver_sk IS NULL").select("driver_id").collect()[0][0] == "ghost"
    assert warehouse.fct_race_data(results, warehouse.dim_pitstop(stops)).count() == 13
