"""Typed lake tables: landed text typed once, with calendar partition columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import parse_date
from pitwall.operators.staging import typed_result_columns

LAKE_RESULT_COLUMNS = [
    "raceResultId", "series", "driverId", "season", "round", "raceName", "driverName",
    "constructorId", "constructorName", "grid", "position", "points", "status", "laps",
    "fastest_rank", "fastest_lap", "fastest_time", "fastest_speed", "load_ts",
    "race_date", "year", "month",
]


def lake_race_results(race_result: DataFrame) -> DataFrame:
    """Every landed result row typed, with race_date, year and month.

    Repeats are kept: the lake is a faithful typed copy. Rows whose date does
    not parse keep NULL year and month instead of being dropped.
    """
    t = typed_result_columns()
    typed = race_result.withColumns(t)
    return typed.select(*LAKE_RESULT_COLUMNS)


LAKE_SCHEDULE_COLUMNS = [
    "raceScheduleId", "series", "season", "round", "raceName", "circuitId", "race_date",
    "time", "url", "firstPractice_date", "firstPractice_time", "qualifying_date",
    "qualifying_time", "year", "month",
]


def lake_race_schedule(race_schedule: DataFrame) -> DataFrame:
    """Every landed schedule row typed, dated by its race date."""
    race_date = parse_date("raceDate")
    typed = race_schedule.withColumns(
        {
            "race_date": race_date,
            "firstPractice_date": parse_date("firstPractice_date"),
            "qualifying_date": parse_date("qualifying_date"),
            "year": F.year(race_date),
            "month": F.month(race_date),
        }
    )
    return typed.select(*LAKE_SCHEDULE_COLUMNS)
