"""Flattening feed documents into landed rows.

Each flattener takes the feed document table (one row per fetch attempt),
keeps the latest valid fetch of each document key, and turns the nested
arrays into one row per element with `flatten(transform(...))` and
`posexplode`: all of it runs inside Spark expressions, with no Python.

Element order inside a document is kept by the explode position and feeds the
sequence ids (`pitwall.operators.sequence`). A missing or empty array yields
no rows. Where an endpoint requires leaves, a document (or, for pit stops, an
element) missing one is rejected rather than failing the job; the same rules
drive `rejected_documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import NOT_SENT, full_name, parse_date, parse_double, parse_int, when_present, with_default
from pitwall.operators.sequence import number_elements
from pitwall.sources import feed as fd

MR = "doc.MRData"


def _empty(dtype: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(dtype))


def _arr(c: Column, dtype: T.DataType) -> Column:
    return F.coalesce(c, _empty(dtype))


def _races() -> Column:
    return _arr(F.col(f"{MR}.RaceTable.Races"), fd.RACE)


# Leaves each endpoint requires; a document missing one cannot be flattened.
def _driver_missing(d: Column) -> Column:
    return (
        d["driverId"].isNull() | d["givenName"].isNull() | d["familyName"].isNull()
        | d["dateOfBirth"].isNull() | d["nationality"].isNull()
    )


def _constructor_missing(c: Column) -> Column:
    return c["constructorId"].isNull() | c["name"].isNull() | c["nationality"].isNull()


def _stop_missing(p: Column) -> Column:
    return (
        p["driverId"].isNull() | p["stop"].isNull() | p["lap"].isNull()
        | p["time"].isNull() | p["duration"].isNull()
    )


def _race_missing(r: Column) -> Column:
    return (
        r["raceName"].isNull() | r["season"].isNull() | r["round"].isNull()
        | r["date"].isNull() | r["Circuit"]["circuitId"].isNull()
    )


def missing_required(endpoint: str) -> Column | None:
    """True when a parsed document lacks a leaf its endpoint requires."""
    if endpoint == "drivers":
        return F.exists(_arr(F.col(f"{MR}.DriverTable.Drivers"), fd.DRIVER), _driver_missing)
    if endpoint == "constructors":
        return F.exists(_arr(F.col(f"{MR}.ConstructorTable.Constructors"), fd.CONSTRUCTOR), _constructor_missing)
    if endpoint == "pitstops":
        return F.exists(
            _races(), lambda r: F.exists(_arr(r["PitStops"], fd.PIT_STOP), _stop_missing)
        )
    if endpoint == "schedule":
        return F.exists(_races(), _race_missing)
    return None


def _result_elements() -> Column:
    """The result entries of a parsed document, each with its race's name and date."""
    return F.flatten(
        F.transform(
            _races(),
            lambda r: F.transform(
                _arr(r["Results"], fd.RESULT),
                lambda x: F.struct(r["raceName"].alias("raceName"), r["date"].alias("date"), x.alias("x")),
            ),
        )
    )


def result_documents(feed: DataFrame) -> DataFrame:
    """The latest valid results fetch of each round, with its result entries in `elems`."""
    docs = fd.latest_valid(feed, "results", fd.ROUND_KEYS)
    return docs.select(*fd.ROUND_KEYS, "fetched_at", "doc_id", _result_elements().alias("elems"))


def every_fetched_result(feed: DataFrame) -> DataFrame:
    """The result entries of every valid results fetch, superseded ones included, with their place in the document."""
    docs = fd.with_parsed(feed.filter(F.col("endpoint") == "results"), "results")
    rows = docs.select(*fd.ROUND_KEYS, "fetched_at", "doc_id", "is_valid", F.posexplode(_result_elements()).alias("place", "_el"))
    x = F.col("_el.x")
    return rows.filter("is_valid").select(
        *fd.ROUND_KEYS, with_default(x["Driver"]["driverId"]).alias("driverId"),
        with_default(x["Constructor"]["constructorId"]).alias("constructorId"),
        *[with_default(x[c]).alias(c) for c in ("position", "points", "status")], F.col("fetched_at").alias("load_ts"), "doc_id", "place",
    )


def result_rows(documents: DataFrame) -> DataFrame:
    """One landed row per entry of `result_documents`; a round without entries has none.

    Season and round come from the fetch row. Missing leaves become "N/A";
    values stay text. raceResultId runs per series-season by round, then
    document order.
    """
    rows = number_elements(documents, "elems", fd.SEASON_KEYS, ["round"], "raceResultId")
    x = F.col("_el.x")
    return rows.select(
        "raceResultId",
        "series",
        with_default(x["Driver"]["driverId"]).alias("driverId"),
        "season",
        "round",
        with_default(F.col("_el.raceName")).alias("raceName"),
        with_default(F.col("_el.date")).alias("date"),
        full_name(x["Driver"]["givenName"], x["Driver"]["familyName"]).alias("driverName"),
        with_default(x["Constructor"]["constructorId"]).alias("constructorId"),
        with_default(x["Constructor"]["name"]).alias("constructorName"),
        with_default(x["grid"]).alias("grid"),
        with_default(x["position"]).alias("position"),
        with_default(x["points"]).alias("points"),
        with_default(x["status"]).alias("status"),
        with_default(x["laps"]).alias("laps"),
        with_default(x["Time"]["time"]).alias("time"),
        with_default(x["FastestLap"]["rank"]).alias("fastest_rank"),
        with_default(x["FastestLap"]["lap"]).alias("fastest_lap"),
        with_default(x["FastestLap"]["Time"]["time"]).alias("fastest_time"),
        with_default(x["FastestLap"]["AverageSpeed"]["speed"]).alias("fastest_speed"),
        F.col("fetched_at").alias("load_ts"),
        "doc_id",
    )


def flatten_race_results(feed: DataFrame) -> DataFrame:
    """One landed row per Races[].Results[] element of the latest results fetch."""
    return result_rows(result_documents(feed))


RESULT_COLUMNS = [
    "raceResultId", "series", "driverId", "season", "round", "raceName", "date", "driverName",
    "constructorId", "constructorName", "grid", "position", "points", "status", "laps", "time",
    "fastest_rank", "fastest_lap", "fastest_time", "fastest_speed",
]


def pit_stop_documents(feed: DataFrame) -> DataFrame:
    """The latest valid fetch of each pit-stop page, with its complete stops in `elems`."""
    docs = fd.latest_valid(feed, "pitstops", fd.PAGE_KEYS)
    elems = F.flatten(
        F.transform(
            _races(),
            lambda r: F.transform(
                F.filter(_arr(r["PitStops"], fd.PIT_STOP), lambda p: ~_stop_missing(p)),
                lambda p: F.struct(
                    r["raceName"].alias("raceName"),
                    r["date"].alias("date"),
                    r["Circuit"]["circuitId"].alias("circuitId"),
                    p.alias("p"),
                ),
            ),
        )
    )
    return docs.select(*fd.PAGE_KEYS, "fetched_at", "doc_id", elems.alias("elems"))


def pit_stop_rows(documents: DataFrame) -> DataFrame:
    """One landed row per stop of `pit_stop_documents`, over all pages.

    Race fields default to "N/A"; a stop missing a required leaf is left out.
    pitstopId runs per series-season by round, page offset, document order.
    """
    rows = number_elements(documents, "elems", fd.SEASON_KEYS, ["round", "page_offset"], "pitstopId")
    p = F.col("_el.p")
    return rows.select(
        "pitstopId",
        "series",
        "season",
        "round",
        with_default(F.col("_el.raceName")).alias("raceName"),
        with_default(F.col("_el.date")).alias("date"),
        with_default(F.col("_el.circuitId")).alias("circuitId"),
        p["driverId"].alias("driverId"),
        parse_int(p["stop"]).alias("stop"),
        parse_int(p["lap"]).alias("lap"),
        p["time"].alias("time"),
        p["duration"].alias("duration"),
        F.col("fetched_at").alias("load_ts"),
    )


def flatten_pit_stops(feed: DataFrame) -> DataFrame:
    """One landed row per stop over all pages of the latest fetch of each page."""
    return pit_stop_rows(pit_stop_documents(feed))


def season_documents(feed: DataFrame, endpoint: str) -> DataFrame:
    """The latest valid fetch of each season for one endpoint, unless it lacks a leaf that the endpoint requires."""
    docs = fd.latest_valid(feed, endpoint, fd.SEASON_KEYS)
    missing = missing_required(endpoint)
    return docs if missing is None else docs.filter(~missing)


def flatten_drivers(feed: DataFrame) -> DataFrame:
    """One roster row per driver of the latest drivers fetch of each season.

    A document missing any required leaf is rejected whole.
    """
    docs = season_documents(feed, "drivers")
    rows = number_elements(
        docs.select(*fd.SEASON_KEYS, "fetched_at", F.col(f"{MR}.DriverTable.Drivers").alias("elems")),
        "elems", fd.SEASON_KEYS, [], "driverKeyId",
    )
    d = F.col("_el")
    return rows.select(
        "driverKeyId",
        "series",
        "season",
        d["driverId"].alias("driverId"),
        F.concat_ws(" ", d["givenName"], d["familyName"]).alias("driverName"),
        parse_date(d["dateOfBirth"]).alias("dateOfBirth"),
        d["nationality"].alias("nationality"),
        F.col("fetched_at").alias("load_ts"),
    )


def flatten_constructors(feed: DataFrame) -> DataFrame:
    """One roster row per team of the latest constructors fetch of each season."""
    docs = season_documents(feed, "constructors")
    rows = number_elements(
        docs.select(*fd.SEASON_KEYS, "fetched_at", F.col(f"{MR}.ConstructorTable.Constructors").alias("elems")),
        "elems", fd.SEASON_KEYS, [], "constructorKeyId",
    )
    c = F.col("_el")
    return rows.select(
        "constructorKeyId",
        "series",
        "season",
        c["constructorId"].alias("constructorId"),
        c["name"].alias("constructorName"),
        c["nationality"].alias("nationality"),
        F.col("fetched_at").alias("load_ts"),
    )


def flatten_driver_standings(feed: DataFrame) -> DataFrame:
    """One row per driver in every published standings list of the season.

    The team is the first listed constructor ("N/A" if none); a missing
    number is 0. `list_index` is the list's position (0 is the latest round).
    """
    docs = season_documents(feed, "driverStandings")
    lists = _arr(F.col(f"{MR}.StandingsTable.StandingsLists"), fd.STANDINGS_LIST)
    elems = F.flatten(
        F.transform(
            lists,
            lambda lst, i: F.transform(
                _arr(lst["DriverStandings"], fd.DRIVER_STANDING),
                lambda s: F.struct(lst["round"].alias("list_round"), i.alias("list_index"), s.alias("s")),
            ),
        )
    )
    rows = number_elements(
        docs.select(*fd.SEASON_KEYS, "fetched_at", elems.alias("elems")),
        "elems", fd.SEASON_KEYS, [], "driverPerfKeyId",
    )
    s = F.col("_el.s")
    team = F.get(s["Constructors"], 0)
    return rows.select(
        "driverPerfKeyId",
        "series",
        "season",
        parse_int(F.col("_el.list_round")).alias("list_round"),
        s["Driver"]["driverId"].alias("driverId"),
        full_name(s["Driver"]["givenName"], s["Driver"]["familyName"]).alias("driverName"),
        with_default(team["constructorId"]).alias("constructorId"),
        with_default(team["name"]).alias("constructorName"),
        F.coalesce(parse_int(s["position"]), F.lit(0)).alias("position"),
        F.coalesce(parse_double(s["points"]), F.lit(0.0)).alias("points"),
        F.coalesce(parse_int(s["wins"]), F.lit(0)).alias("wins"),
        F.col("_el.list_index").alias("list_index"),
    )


def flatten_constructor_standings(feed: DataFrame) -> DataFrame:
    """One row per team of the first published standings list only.

    An element without a constructor id is left out; other missing leaves
    are NULL.
    """
    docs = season_documents(feed, "constructorStandings")
    first = F.get(F.col(f"{MR}.StandingsTable.StandingsLists"), 0)
    elems = F.filter(
        _arr(first["ConstructorStandings"], fd.CONSTRUCTOR_STANDING),
        lambda s: s["Constructor"]["constructorId"].isNotNull(),
    )
    rows = number_elements(
        docs.select(*fd.SEASON_KEYS, elems.alias("elems")),
        "elems", fd.SEASON_KEYS, [], "constructorPerfKeyId",
    )
    s = F.col("_el")
    c = s["Constructor"]
    return rows.select(
        "constructorPerfKeyId",
        "series",
        "season",
        c["constructorId"].alias("constructorId"),
        c["name"].alias("constructorName"),
        parse_int(s["position"]).alias("position"),
        parse_double(s["points"]).alias("points"),
        parse_int(s["wins"]).alias("wins"),
        c["nationality"].alias("nationality"),
        c["url"].alias("url"),
    )


def flatten_circuits(feed: DataFrame) -> DataFrame:
    """One row per circuit of the season, with its location lifted."""
    docs = season_documents(feed, "circuits")
    rows = number_elements(
        docs.select(*fd.SEASON_KEYS, F.col(f"{MR}.CircuitTable.Circuits").alias("elems")),
        "elems", fd.SEASON_KEYS, [], "circuitKeyId",
    )
    c = F.col("_el")
    loc = c["Location"]
    return rows.select(
        "circuitKeyId",
        "series",
        "season",
        with_default(c["circuitId"]).alias("circuitId"),
        with_default(c["circuitName"]).alias("circuitName"),
        with_default(loc["country"]).alias("country"),
        with_default(loc["locality"]).alias("locality"),
        parse_double(loc["lat"]).alias("lat"),
        parse_double(loc["long"]).alias("long"),
    )


def flatten_schedule(feed: DataFrame) -> DataFrame:
    """One row per scheduled round, with optional practice and qualifying.

    A document missing a required leaf is rejected whole. An absent session
    gives NULL date and time; a session without a time gives time "".
    """
    docs = season_documents(feed, "schedule")
    rows = number_elements(
        docs.select(*fd.SEASON_KEYS, F.col(f"{MR}.RaceTable.Races").alias("elems")),
        "elems", fd.SEASON_KEYS, [], "raceScheduleId",
    )
    r = F.col("_el")
    fp, qu = r["FirstPractice"], r["Qualifying"]
    return rows.select(
        "raceScheduleId",
        "series",
        r["raceName"].alias("raceName"),
        parse_int(r["season"]).alias("season"),
        parse_int(r["round"]).alias("round"),
        r["Circuit"]["circuitId"].alias("circuitId"),
        parse_date(r["date"]).alias("raceDate"),
        F.coalesce(r["time"], F.lit("")).alias("time"),
        F.coalesce(r["url"], F.lit("")).alias("url"),
        parse_date(when_present(fp, "date")).alias("firstPractice_date"),
        when_present(fp, "time", "").alias("firstPractice_time"),
        parse_date(when_present(qu, "date")).alias("qualifying_date"),
        when_present(qu, "time", "").alias("qualifying_time"),
    )


REQUIRED_ENDPOINTS = ["drivers", "constructors", "pitstops", "schedule"]


def rejected_documents(feed: DataFrame) -> DataFrame:
    """Every fetch that cannot be flattened, with the first reason that applies.

    "http": the fetch failed; "json": the body is not valid JSON; "required":
    a leaf the endpoint requires is missing.
    """
    parsed = fd.with_parsed(feed)
    required = F.lit(False)
    for ep in REQUIRED_ENDPOINTS:
        required = F.when(F.col("endpoint") == ep, F.coalesce(missing_required(ep), F.lit(False))).otherwise(required)
    reason = (
        F.when(F.col("http_status") != fd.OK_STATUS, F.lit("http"))
        .when(~F.col("is_json"), F.lit("json"))
        .when(required, F.lit("required"))
    )
    out = parsed.select("doc_id", "endpoint", reason.alias("reason"))
    return out.filter(F.col("reason").isNotNull())


__all__ = [
    "NOT_SENT",
    "flatten_circuits",
    "flatten_constructor_standings",
    "flatten_constructors",
    "flatten_driver_standings",
    "flatten_drivers",
    "flatten_pit_stops",
    "flatten_race_results",
    "flatten_schedule",
    "rejected_documents",
    "season_documents",
]
