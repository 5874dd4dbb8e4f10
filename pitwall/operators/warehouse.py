"""Core star schema: driver, team, stop and result dimensions and the race fact.

Every dimension holds one current row per natural key and carries a hashed
surrogate key that includes the series and season, because rosters are
per-season snapshots: a driver id alone repeats across seasons. Joins between
them use the full natural key, so no result is multiplied by a driver's other
seasons or a team's other names.

Results look up their driver and team in the season's rosters, each gathered in
one row whose size the racing calendar bounds. Both joins are then on series and
season alone, so results are shuffled once for the two. Digests of results are
computed after that shuffle, since they do not compress.

Builders take landed rows and pick the current ones; `current=True` says that
the rows hold one per key already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import parse_date, surrogate_key
from pitwall.operators.current import (
    current_constructors,
    current_drivers,
    current_results,
    current_stops,
)
from pitwall.operators.staging import typed_result_columns


def dim_driver(driver_roster: DataFrame, current: bool = False) -> DataFrame:
    """One row per (series, season, driver_id), keyed by driver_sk."""
    d = driver_roster if current else current_drivers(driver_roster, ["driverName", "dateOfBirth", "nationality"])
    return d.select(
        surrogate_key("series", "season", "driverKeyId", "dateOfBirth").alias("driver_sk"),
        "series",
        "season",
        F.col("driverId").alias("driver_id"),
        F.col("driverName").alias("driver_name"),
        F.col("dateOfBirth").alias("date_of_birth"),
        "nationality",
    )


def dim_constructors(constructor_roster: DataFrame, current: bool = False) -> DataFrame:
    """One row per (series, season, constructor_id), keyed by constructor_sk."""
    c = constructor_roster if current else current_constructors(constructor_roster, ["constructorName", "nationality"])
    return c.select(
        surrogate_key("series", "season", "constructorKeyId").alias("constructor_sk"),
        "series",
        "season",
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorName").alias("constructor_name"),
        "nationality",
    )


def dim_pitstop(pit_stop: DataFrame, current: bool = False) -> DataFrame:
    """One typed row per distinct stop, keyed by pitstop_sk."""
    s = pit_stop if current else current_stops(pit_stop, ["raceName", "date", "lap", "time", "duration"])
    return s.select(
        surrogate_key("series", "season", "pitstopId").alias("pitstop_sk"),
        "series",
        "season",
        F.col("pitstopId").alias("pitstop_id"),
        "round",
        F.col("raceName").alias("race_name"),
        parse_date("date").alias("date"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "lap",
        "time",
        "duration",
    )


def typed_current_results(race_result: DataFrame, current: bool = False) -> DataFrame:
    """Current results with the typed columns the core tables use."""
    t = typed_result_columns()
    typed = race_result.withColumns({c: t[c] for c in ["grid", "position", "points", "laps", "race_date"]})
    if not current:
        typed = current_results(
            typed, ["raceName", "driverName", "constructorId", "constructorName", "grid", "position", "points", "laps", "race_date"]
        )
    return typed.select(
        "series",
        "season",
        F.col("raceResultId").alias("race_resultid"),
        "round",
        F.col("raceName").alias("race_name"),
        F.col("driverId").alias("driver_id"),
        F.col("driverName").alias("driver_name"),
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorName").alias("constructor_name"),
        "grid",
        "position",
        "points",
        "status",
        "laps",
        "race_date",
    )


DIM_RACE_RESULT_COLUMNS = [
    "race_result_sk", "driver_sk", "constructor_sk", "series", "season", "race_resultid",
    "round", "race_name", "driver_id", "driver_name", "constructor_id", "constructor_name",
    "grid", "position", "points", "status", "laps", "race_date", "date_of_birth", "nationality",
]


def _season_roster(members: DataFrame, member_id: str, name: str) -> DataFrame:
    """One row per series and season: a map `name` from each member's id to its other columns."""
    values = F.struct(*[c for c in members.columns if c not in ("series", "season", member_id)])
    listed = members.where(F.col(member_id).isNotNull()).groupBy("series", "season").agg(F.collect_list(F.struct(member_id, values)).alias(name))
    return listed.withColumn(name, F.map_from_entries(name))


def with_keys(results: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Rows of results with their own, their driver's and their team's key and the driver's attributes.

    A row whose driver or team is not on the season's roster keeps NULL keys.
    """
    d = drivers.select("series", "season", "driver_id", "driver_sk", "date_of_birth", "nationality")
    c = constructors.select("series", "season", "constructor_id", "constructor_sk")
    found = (
        results.join(_season_roster(c, "constructor_id", "_teams"), ["series", "season"], "left")
        .join(_season_roster(d, "driver_id", "_drivers"), ["series", "season"], "left")
        .withColumns({"_team": F.try_element_at("_teams", "constructor_id"), "_driver": F.try_element_at("_drivers", "driver_id")})
    )
    return found.select(
        *results.columns, "_team.*", "_driver.*",
        surrogate_key("series", "season", "race_resultid", "race_name").alias("race_result_sk"),
    )


def dim_race_result(results: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Current typed results with driver and team keys and driver attributes.

    `results` is `typed_current_results`, `drivers` is `dim_driver` and
    `constructors` is `dim_constructors`, each with one row per id and season.
    """
    return with_keys(results, drivers, constructors).select(*DIM_RACE_RESULT_COLUMNS)


FCT_RACE_DATA_COLUMNS = [*[c for c in DIM_RACE_RESULT_COLUMNS if c != "race_resultid"], "stop", "time", "duration"]


def with_stops(results: DataFrame, stops: DataFrame) -> DataFrame:
    """Each result expanded to its stops; a result without stops stays once.

    The join key is the whole race entry (series, season, round, driver_id), so
    a result meets only the stops of its own race.
    """
    s = stops.select("series", "season", "round", "driver_id", "stop", "time", "duration")
    return results.join(s, ["series", "season", "round", "driver_id"], "left")


def fct_race_data(race_results: DataFrame, stops: DataFrame) -> DataFrame:
    """The race fact from `dim_race_result` and `dim_pitstop`."""
    return with_stops(race_results, stops).select(*FCT_RACE_DATA_COLUMNS)


def fct_race_data_from_landed(race_result: DataFrame, pit_stop: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """The same fact from landed results and stops, where no result dimension is stored.

    Current results are already partitioned by race entry, so they meet their
    stops before the rosters, and the picked stops hold only the fact's columns.
    """
    stops = current_stops(pit_stop, ["time", "duration"]).withColumnRenamed("driverId", "driver_id")
    return with_keys(with_stops(typed_current_results(race_result), stops), drivers, constructors).select(*FCT_RACE_DATA_COLUMNS)
