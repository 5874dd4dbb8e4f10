"""Jobs that build the staging views and the core star schema.

Each job takes a Spark session and the folder holding the landed tables, and
returns a DataFrame. Jobs whose output other jobs build on are materialized:
written once to the warehouse and read back, which also cuts their lineage.
Beside each job is its check SQL (DuckDB dialect over the landed tables),
a second statement of what the job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import surrogate_key
from pitwall.operators import staging, warehouse
from pitwall.operators.current import current_results
from pitwall.plans import sqltext as q
from pitwall.sources.landed import (
    CONSTRUCTOR_ROSTER,
    DRIVER_ROSTER,
    PIT_STOP,
    RACE_RESULT,
    read_landed,
)
from pitwall.sources.sinks import materialize_table, materialize_view


def stage_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """Driver rosters under warehouse names, published as view `stg_driver`."""
    return materialize_view(staging.stage_drivers(read_landed(spark, root, DRIVER_ROSTER)), "stg_driver")


STAGE_DRIVERS_SQL = (
    "SELECT CAST(season AS VARCHAR) AS driver_year, driverKeyId AS driver_keyid, series, season, "
    "driverId AS driver_id, driverName AS driver_name, dateOfBirth AS date_of_birth, nationality FROM driver_roster"
)


def stage_constructors_job(spark: SparkSession, root: str) -> DataFrame:
    """Team rosters under warehouse names, published as view `stg_constructors`."""
    return materialize_view(
        staging.stage_constructors(read_landed(spark, root, CONSTRUCTOR_ROSTER)), "stg_constructors"
    )


STAGE_CONSTRUCTORS_SQL = (
    "SELECT CAST(season AS VARCHAR) AS constructor_year, constructorKeyId AS constructor_keyid, series, season, "
    "constructorId AS constructor_id, constructorName AS constructor_name, nationality FROM constructor_roster"
)


def stage_pit_stops_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed stops under warehouse names, published as view `stg_pitstop`."""
    return materialize_view(staging.stage_pit_stops(read_landed(spark, root, PIT_STOP)), "stg_pitstop")


STAGE_PIT_STOPS_SQL = (
    "SELECT CAST(season AS VARCHAR) AS pitstop_year, pitstopId AS pitstop_id, series, season, round, "
    f"raceName AS race_name, {q.sql_date('date')} AS date, driverId AS driver_id, stop, lap, time, duration "
    "FROM pit_stop"
)

STAGE_RACE_RESULTS_SQL = (
    "SELECT CAST(season AS VARCHAR) AS race_year, raceResultId AS race_resultid, driverId AS driver_id, series, "
    "season, round, raceName AS race_name, driverName AS driver_name, constructorId AS constructor_id, "
    f"constructorName AS constructor_name, {q.sql_int('grid')} AS grid, {q.sql_int('position')} AS position, "
    f"{q.sql_double('points')} AS points, status, {q.sql_int('laps')} AS laps, "
    f"{q.sql_int('fastest_rank')} AS fastest_rank, {q.sql_int('fastest_lap')} AS fastest_lap, "
    f"{q.sql_seconds('fastest_time')} AS fastest_time, {q.sql_double('fastest_speed')} AS fastest_speed, "
    f"{q.sql_date('date')} AS race_date, year({q.sql_date('date')}) AS year, "
    f"month({q.sql_date('date')}) AS month FROM race_result"
)


def dim_driver_job(spark: SparkSession, root: str) -> DataFrame:
    """Driver dimension, materialized as table `dim_driver`."""
    return materialize_table(warehouse.dim_driver(read_landed(spark, root, DRIVER_ROSTER)), "dim_driver")


DIM_DRIVER_SQL = q.DIM_DRIVER


def dim_constructors_job(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension, materialized as table `dim_constructors`."""
    return materialize_table(
        warehouse.dim_constructors(read_landed(spark, root, CONSTRUCTOR_ROSTER)), "dim_constructors"
    )


DIM_CONSTRUCTORS_SQL = q.DIM_CONSTRUCTORS


def dim_pitstop_job(spark: SparkSession, root: str) -> DataFrame:
    """Pit-stop dimension: one keyed, typed row per distinct stop."""
    return materialize_table(warehouse.dim_pitstop(read_landed(spark, root, PIT_STOP)), "dim_pitstop")


DIM_PITSTOP_SQL = q.DIM_PITSTOP


def build_dim_race_result(spark: SparkSession, root: str) -> DataFrame:
    """dim_race_result as a lazy DataFrame (not written)."""
    results = warehouse.typed_current_results(read_landed(spark, root, RACE_RESULT))
    drivers = warehouse.dim_driver(read_landed(spark, root, DRIVER_ROSTER))
    constructors = warehouse.dim_constructors(read_landed(spark, root, CONSTRUCTOR_ROSTER))
    return warehouse.dim_race_result(results, drivers, constructors)


def dim_race_result_job(spark: SparkSession, root: str) -> DataFrame:
    """Result dimension with both foreign keys, materialized as `dim_race_result`."""
    return materialize_table(build_dim_race_result(spark, root), "dim_race_result")


DIM_RACE_RESULT_SQL = q.DIM_RACE_RESULT


def fct_race_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Race fact: current results expanded to their own race's stops."""
    drivers = warehouse.dim_driver(read_landed(spark, root, DRIVER_ROSTER))
    constructors = warehouse.dim_constructors(read_landed(spark, root, CONSTRUCTOR_ROSTER))
    fact = warehouse.fct_race_data_from_landed(
        read_landed(spark, root, RACE_RESULT), read_landed(spark, root, PIT_STOP), drivers, constructors
    )
    return materialize_table(fact, "fct_race_data")


FCT_RACE_DATA_SQL = q.FCT_RACE_DATA


def result_surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The surrogate key of every landed result row, repeats kept."""
    rr = read_landed(spark, root, RACE_RESULT, ["series", "season", "raceResultId", "raceName"])
    return rr.select(
        "series", "season", "raceResultId",
        surrogate_key("series", "season", "raceResultId", "raceName").alias("key"),
    )


RESULT_SURROGATE_KEYS_SQL = (
    f"SELECT series, season, raceResultId, {q.sql_key('series', 'season', 'raceResultId', 'raceName')} AS key "
    "FROM race_result"
)


def current_race_results_job(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every race entry, all columns unchanged."""
    return current_results(read_landed(spark, root, RACE_RESULT))


CURRENT_RACE_RESULTS_SQL = q.CURRENT_RESULTS
