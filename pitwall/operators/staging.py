"""Staging: landed records under warehouse names and types.

Staging is a projection: it renames by an explicit map (the warehouse names
are not a mechanical snake-case rule), adds the season as text for tools that
key on it, and types the feed text. No row is dropped or merged here; repeats
stay, and de-duplication belongs to the core tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import parse_date, parse_double, parse_int, time_to_seconds


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column] | Iterable[tuple[str, str | Column]]) -> DataFrame:
    """Select in the map's order, renaming `source -> target`.

    A target may also be bound to a Column expression instead of a source name.
    """
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    cols = []
    for target, source in items:
        expr = F.col(source) if isinstance(source, str) else source
        cols.append(expr.alias(target))
    return df.select(*cols)


def project_literal_tag(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column, e.g. the source table's year as text."""
    return df.withColumn(name, F.lit(value))


def project_derived_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns in one projection."""
    return df.withColumns(dict(exprs))


def union_all_seasons(tables: Mapping[str | int, DataFrame], tag: str | None = None) -> DataFrame:
    """Stack per-season tables by column name, keeping duplicates.

    With `tag`, each table's key is added as a text column of that name, as
    staging does with the source table's year.
    """
    frames = [df if tag is None else project_literal_tag(df, tag, str(k)) for k, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A relation from literal rows; a NULL takes the column's declared type."""
    return spark.createDataFrame(rows, schema)


def season_text(col: str = "season") -> Column:
    return F.col(col).cast("string")


def typed_result_columns() -> dict[str, Column]:
    """Typed versions of the result feed's text fields, keyed by landed name."""
    race_date = parse_date("date")
    return {
        "grid": parse_int("grid"),
        "position": parse_int("position"),
        "points": parse_double("points"),
        "laps": parse_int("laps"),
        "fastest_rank": parse_int("fastest_rank"),
        "fastest_lap": parse_int("fastest_lap"),
        "fastest_time": time_to_seconds("fastest_time"),
        "fastest_speed": parse_double("fastest_speed"),
        "race_date": race_date,
        "year": F.year(race_date),
        "month": F.month(race_date),
    }


def stage_race_results(race_result: DataFrame) -> DataFrame:
    """All landed results, typed, under warehouse names; repeats kept."""
    t = typed_result_columns()
    return project_rename(
        race_result,
        [
            ("race_year", season_text()),
            ("race_resultid", "raceResultId"),
            ("driver_id", F.col("driverId").cast("string")),
            ("series", "series"),
            ("season", "season"),
            ("round", "round"),
            ("race_name", "raceName"),
            ("driver_name", "driverName"),
            ("constructor_id", F.col("constructorId").cast("string")),
            ("constructor_name", "constructorName"),
            ("grid", t["grid"]),
            ("position", t["position"]),
            ("points", t["points"]),
            ("status", "status"),
            ("laps", t["laps"]),
            ("fastest_rank", t["fastest_rank"]),
            ("fastest_lap", t["fastest_lap"]),
            ("fastest_time", t["fastest_time"]),
            ("fastest_speed", t["fastest_speed"]),
            ("race_date", t["race_date"]),
            ("year", t["year"]),
            ("month", t["month"]),
        ],
    )


def stage_pit_stops(pit_stop: DataFrame) -> DataFrame:
    """All landed stops under warehouse names, without the circuit column."""
    return project_rename(
        pit_stop,
        [
            ("pitstop_year", season_text()),
            ("pitstop_id", "pitstopId"),
            ("series", "series"),
            ("season", "season"),
            ("round", "round"),
            ("race_name", "raceName"),
            ("date", parse_date("date")),
            ("driver_id", "driverId"),
            ("stop", "stop"),
            ("lap", "lap"),
            ("time", "time"),
            ("duration", "duration"),
        ],
    )


def stage_drivers(driver_roster: DataFrame) -> DataFrame:
    """All landed driver roster rows under warehouse names."""
    return project_rename(
        driver_roster,
        [
            ("driver_year", season_text()),
            ("driver_keyid", "driverKeyId"),
            ("series", "series"),
            ("season", "season"),
            ("driver_id", "driverId"),
            ("driver_name", "driverName"),
            ("date_of_birth", "dateOfBirth"),
            ("nationality", "nationality"),
        ],
    )


def stage_constructors(constructor_roster: DataFrame) -> DataFrame:
    """All landed team roster rows under warehouse names."""
    return project_rename(
        constructor_roster,
        [
            ("constructor_year", season_text()),
            ("constructor_keyid", "constructorKeyId"),
            ("series", "series"),
            ("season", "season"),
            ("constructor_id", "constructorId"),
            ("constructor_name", "constructorName"),
            ("nationality", "nationality"),
        ],
    )


def stage_circuits(circuits: DataFrame) -> DataFrame:
    """Flattened season circuits under warehouse names.

    `constructor_year` is the established (if misleading) name of the season
    text column in this table's published schema.
    """
    return project_rename(
        circuits,
        [
            ("constructor_year", season_text()),
            ("circuit_keyid", "circuitKeyId"),
            ("series", "series"),
            ("season", "season"),
            ("circuit_id", "circuitId"),
            ("circuit_name", "circuitName"),
            ("country", "country"),
            ("locality", "locality"),
            ("lat", "lat"),
            ("long", "long"),
        ],
    )


def stage_driver_standings(standings: DataFrame) -> DataFrame:
    """Flattened published driver standings under warehouse names.

    `circuit_perf_keyid` is the published schema's name for the row id.
    """
    return project_rename(
        standings,
        [
            ("driver_performance_year", season_text()),
            ("circuit_perf_keyid", "driverPerfKeyId"),
            ("series", "series"),
            ("season", "season"),
            ("driver_id", "driverId"),
            ("driver_name", "driverName"),
            ("constructor_id", "constructorId"),
            ("constructor_name", "constructorName"),
            ("position", "position"),
            ("points", "points"),
            ("wins", "wins"),
        ],
    )


def stage_constructor_standings(standings: DataFrame) -> DataFrame:
    """Flattened published team standings under warehouse names."""
    return project_rename(
        standings,
        [
            ("constructor_performance_year", season_text()),
            ("constructor_perf_keyid", "constructorPerfKeyId"),
            ("series", "series"),
            ("season", "season"),
            ("constructor_id", "constructorId"),
            ("constructor_name", "constructorName"),
            ("position", "position"),
            ("points", "points"),
            ("wins", "wins"),
            ("nationality", "nationality"),
            ("url", F.col("url").cast("string")),
        ],
    )
