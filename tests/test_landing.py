"""From fetched bodies to reports: validity, retries, merging and file round trips, with hand-worked rows."""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import urllib.error

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.operators.flatten import RESULT_COLUMNS, flatten_race_results
from pitwall.operators.prediction import entry_features, predict_outcomes
from pitwall.plans.feed import (
    feed_fetch_health,
    ingest_feed_circuits_job,
    ingest_feed_drivers_job,
    ingest_feed_results_job,
    upsert_feed_results_job,
)
from pitwall.plans.lake import lake_race_results_job, partition_manifest_job
from pitwall.plans.marts import driver_standings_job
from pitwall.sources import files
from pitwall.sources.feed import is_json_text
from pitwall.sources.fetch import HttpTransport, fetch_partition
from pitwall.streaming.results_stream import FEED_SCHEMA

BODY = (  # a made-up race with one finisher
    '{"MRData": {"RaceTable": {"Races": [{"raceName": "R", "date": "2024-03-01", "Results": [{"position": "1", "points": "25",'
    ' "Driver": {"driverId": "d1", "familyName": "F"}, "Constructor": {"constructorId": "c", "name": "C"}, "laps": "50", "status": "Finished"}]}]}}}'
)


def document(i: int, body: str | None) -> tuple:
    return i, "s", 2024, 1, "results", 0, "u", dt.datetime(2024, 3, 1 + i), 200, body


@pytest.mark.parametrize("body, valid", [
    (BODY, True), ("null", True), ("[]", True), ("12", True), ('{"MRData": []}', True), (" {} ", True), (None, False), ("", False),
    ("  ", False), (BODY[:-4], False), (BODY + " tail", False), ("{} {}", False), ("{},{}", False), ("1],[2", False), ("{'a': 1}", False),
])
def test_a_body_is_one_json_value(spark, body, valid):
    assert spark.createDataFrame([(body,)], "body string").select(is_json_text(F.col("body"))).first()[0] is valid


@pytest.mark.parametrize("broken", ["", BODY[:-9], BODY + " tail", None])
def test_a_later_broken_body_never_displaces_a_good_one(spark, broken):
    feed = spark.createDataFrame([document(1, BODY), document(2, broken)], FEED_SCHEMA)
    assert [r.driverId for r in flatten_race_results(feed).collect()] == ["d1"]
    assert feed_fetch_health(feed).first().unparsable == 1


def test_merged_results_feed_the_standings(spark, small_root):
    folder = tempfile.mkdtemp(prefix="pitwall-merge-")
    upsert_feed_results_job(spark, small_root, f"{folder}/race_result.parquet")
    for name in ("driver_roster", "constructor_roster"):
        spark.read.parquet(f"{small_root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    merged = spark.read.parquet(f"{folder}/race_result.parquet")
    assert {*RESULT_COLUMNS, "load_ts"} <= set(merged.columns)
    assert driver_standings_job(spark, folder).count() >= driver_standings_job(spark, small_root).count() > 0


def test_merged_results_have_no_folder_per_series(spark, small_root):
    """Series grow in number with the results, and each folder takes time to write."""
    files = upsert_feed_results_job(spark, small_root).inputFiles()
    assert files and all("/season=" in f and "series=" not in f for f in files)


def test_a_rerun_empties_a_season_that_has_no_rows_any_more(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-land-")
    other = (9, "t + é", *document(1, BODY)[2:])
    empty = '{"MRData": {"RaceTable": {"Races": []}}}'
    for name, docs in [("first", [document(1, BODY), other]), ("second", [(8, "t + é", *document(2, empty)[2:])])]:
        spark.createDataFrame(docs, FEED_SCHEMA).write.parquet(f"{folder}/{name}/feed_document.parquet")
        got = ingest_feed_results_job(spark, f"{folder}/{name}", f"{folder}/landed").collect()
    assert [(r.series, r.driverId) for r in got] == [("s", "d1")]


# Made-up season documents: one entry, none, and one without the names that a roster needs.
ROSTER = '{"MRData": {"DriverTable": {"Drivers": [%s]}}}'
ENTRY = '{"driverId": "d1", "givenName": "G", "familyName": "F", "dateOfBirth": "2000-01-01", "nationality": "N"}'
CIRCUITS = '{"MRData": {"CircuitTable": {"Circuits": [%s]}}}'


@pytest.mark.parametrize("job, endpoint, first, second, left", [
    (ingest_feed_drivers_job, "drivers", ROSTER % ENTRY, ROSTER % "", 0),
    (ingest_feed_drivers_job, "drivers", ROSTER % ENTRY, ROSTER % '{"driverId": "d1"}', 1),
    (ingest_feed_circuits_job, "circuits", CIRCUITS % '{"circuitId": "c1"}', CIRCUITS % "", 0),
])
def test_a_season_document_without_entries_empties_its_season(spark, job, endpoint, first, second, left):
    folder = tempfile.mkdtemp(prefix="pitwall-season-")
    for i, body in enumerate([first, second]):
        row = (i, "s", 2024, None, endpoint, 0, "u", dt.datetime(2024, 3, 1 + i), 200, body)
        spark.createDataFrame([row], FEED_SCHEMA).write.parquet(f"{folder}/{i}/feed_document.parquet")
        counts = job(spark, f"{folder}/{i}", f"{folder}/landed").count()
        assert counts == (left if i else 1)


def test_the_lake_stays_in_place_and_is_read_not_rewritten(spark, small_root):
    lake = tempfile.mkdtemp(prefix="pitwall-lake-") + "/race_result"
    rows = lake_race_results_job(spark, small_root, lake).count()
    assert lake_race_results_job(spark, small_root, lake).count() == rows > 0
    assert partition_manifest_job(spark, "/no/landed/tables", lake).agg(F.sum("rows")).first()[0] == rows
    assert spark.read.parquet(f"{lake}/_manifest").agg(F.sum("rows")).first()[0] == rows


def test_http_errors_and_silence_are_retried():
    calls = []

    class Answer(io.BytesIO):
        status = 200

    def opener(url, timeout):
        calls.append(url)
        if len(calls) == 1:
            raise urllib.error.URLError("no route")
        if len(calls) == 2:
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
        return Answer(b"{}")

    request = pd.DataFrame([("s", 2024, None, "drivers", 0, "http://x")], columns=["series", "season", "round", "endpoint", "page_offset", "request_url"])
    out = pd.concat(fetch_partition(HttpTransport(opener=opener))(iter([request])))
    assert list(out.http_status) == [599, 503, 200] and list(out.body) == [None, None, "{}"]


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark):
    folder, schema = tempfile.mkdtemp(prefix="pitwall-csv-"), "id int, name string"
    rows = [(1, "two\nlines"), (2, 'a "quote"\r\nand more'), (3, "back\\slash"), (4, "plain")]
    files.sink_csv(spark.createDataFrame(rows, schema), f"{folder}/csv")
    assert sorted(map(tuple, files.scan_csv_typed(spark, f"{folder}/csv", schema).collect())) == rows


def results(points: str, seasons=(2020, 2021)) -> list[tuple]:
    """Two races a season for two team-mates and a rival; `points` are the first driver's in the last race."""
    out = []
    for season in seasons:
        for rnd in (1, 2):
            for place, (driver, team) in enumerate([("a", "t"), ("b", "t"), ("c", "u")], 1):
                last = (season, rnd, driver) == (seasons[-1], 2, "a")
                out.append((len(out), "s", driver, season, rnd, team, str(place), str(place), points if last else str(10 * place), "Finished", "9", "2020-01-01", dt.datetime(2022, 1, 1)))
    return out


SCHEMA = (
    "raceResultId int, series string, driverId string, season int, round int, constructorId string, grid string, position string, "
    "points string, status string, laps string, date string, load_ts timestamp"
)


def test_a_race_never_informs_its_own_features(spark):
    one, other = (
        {(r.season, r.round, r.driver_id): r for r in entry_features(spark.createDataFrame(results(p), SCHEMA)).drop("position", "label").collect()}
        for p in ("0", "999")
    )
    assert one == other
    assert [one[2020, 1, d].team_avg_points for d in "ab"] == [0, 0] and one[2020, 2, "b"].team_avg_points == 15


def test_one_season_is_ranked_by_grid(spark):
    got = predict_outcomes(spark.createDataFrame(results("1", (2020,)), SCHEMA)).collect()
    assert all(r.podium_probability is None and r.predicted_rank == r.grid for r in got)
