"""Jobs for the reports under id-only join semantics ("as written").

These jobs reproduce the fan-out of joins on the id alone (see
`pitwall.operators.as_written`) with weighted sums, so they run in time linear
in the landed tables. The literal SQL beside them builds the multiplied rows
outright; it states the same numbers and serves as a brute-force check on
small inputs, where the multiplied fact stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import as_written as aw
from pitwall.plans import sqltext as q
from pitwall.sources.landed import CONSTRUCTOR_ROSTER, DRIVER_ROSTER, PIT_STOP, RACE_RESULT, read_landed
from pitwall.sources.sinks import materialize_table


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return aw.weighted_fact(
        read_landed(spark, root, RACE_RESULT),
        read_landed(spark, root, DRIVER_ROSTER),
        read_landed(spark, root, CONSTRUCTOR_ROSTER),
        read_landed(spark, root, PIT_STOP),
    )


def fct_race_data_as_written_job(spark: SparkSession, root: str) -> DataFrame:
    """The id-only-join fact, one row per distinct result with its row fan-out."""
    return materialize_table(aw.fct_race_data_as_written(_fact(spark, root)), "fct_race_data_as_written")


def driver_standings_as_written_job(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings with the id-only joins' multiplied counts and points."""
    fact = _fact(spark, root)
    return materialize_table(
        aw.driver_standings_as_written(fact, read_landed(spark, root, DRIVER_ROSTER)),
        "driver_standings_as_written",
    )


def constructor_standings_as_written_job(spark: SparkSession, root: str) -> DataFrame:
    """Team standings with the id-only joins' multiplied counts and points."""
    fact = _fact(spark, root)
    return materialize_table(
        aw.constructor_standings_as_written(fact, read_landed(spark, root, CONSTRUCTOR_ROSTER)),
        "constructor_standings_as_written",
    )


def pitstop_performance_as_written_job(spark: SparkSession, root: str) -> DataFrame:
    """Pit-stop report over the id-only-join fact."""
    return materialize_table(aw.pitstop_performance_as_written(_fact(spark, root)), "pitstop_performance_as_written")


# The literal fact: results joined on ids alone to every roster row and stop.
LITERAL_FACT_SQL = f"""
WITH stg_rr AS (
  SELECT series, season, round, raceResultId AS race_resultid, raceName AS race_name, driverId AS driver_id,
    driverName AS driver_name, constructorId AS constructor_id, constructorName AS constructor_name,
    {q.sql_int('grid')} AS grid, {q.sql_int('position')} AS position, {q.sql_decimal('points')} AS points_dec,
    status, {q.sql_int('laps')} AS laps, fastest_rank, fastest_lap, fastest_time, fastest_speed,
    {q.sql_date('date')} AS race_date
  FROM race_result
),
dd AS (SELECT {q.sql_key('driverKeyId', 'dateOfBirth')} AS driver_sk, driverId AS driver_id,
              dateOfBirth AS date_of_birth, nationality FROM driver_roster),
dc AS (SELECT {q.sql_key('constructorKeyId')} AS constructor_sk, constructorId AS constructor_id
       FROM constructor_roster),
drr AS (SELECT r.*, c.constructor_sk, d.driver_sk, d.date_of_birth, d.nationality FROM stg_rr r
        LEFT JOIN dc c ON r.constructor_id = c.constructor_id LEFT JOIN dd d ON r.driver_id = d.driver_id),
src AS (SELECT DISTINCT * FROM drr)
SELECT src.*, p.stop, p.time, p.duration, {q.sql_plain_micros('p.duration')} AS pit_micros
FROM src LEFT JOIN pit_stop p ON src.driver_id = p.driverId
"""

FCT_RACE_DATA_AS_WRITTEN_SQL = f"""
SELECT series, season, round, race_resultid, race_name, driver_id, constructor_id, position,
  CAST(points_dec AS DOUBLE) AS points, status, count(*) AS fact_rows
FROM ({LITERAL_FACT_SQL}) GROUP BY ALL
"""

DRIVER_STANDINGS_AS_WRITTEN_SQL = f"""
WITH a AS (
  SELECT f.series, f.season, d.driverId AS driver_id, d.driverName AS driver_name, count(*) AS total_races,
    CAST(sum(f.points_dec) AS DOUBLE) AS total_points,
    sum(CAST(f.points_dec * 1000000 AS BIGINT)) AS points_micro,
    count(*) FILTER (WHERE f.position = 1) AS wins, count(*) FILTER (WHERE f.position = 2) AS second_places,
    count(*) FILTER (WHERE f.position = 3) AS third_places,
    count(*) FILTER (WHERE f.position IN (1, 2, 3)) AS podium_finishes
  FROM ({LITERAL_FACT_SQL}) f JOIN driver_roster d ON f.driver_id = d.driverId
  GROUP BY f.series, f.season, d.driverId, d.driverName
)
SELECT series, season, driver_id, driver_name, total_races, total_points, wins, second_places, third_places,
  podium_finishes,
  {q.sql_round_ratio('wins', 'total_races', 2, 100)} AS win_percentage,
  {q.sql_round_ratio('podium_finishes', 'total_races', 2, 100)} AS podium_percentage,
  {q.sql_round_ratio('points_micro', 'total_races * 1000000', 2)} AS avg_points_per_race,
  CAST(rank() OVER (PARTITION BY series, season ORDER BY wins DESC NULLS LAST, podium_finishes DESC NULLS LAST,
                    total_points DESC NULLS LAST) AS BIGINT) AS win_rank,
  CAST(rank() OVER (PARTITION BY series, season ORDER BY total_points DESC NULLS LAST) AS BIGINT) AS points_rank
FROM a
"""

CONSTRUCTOR_STANDINGS_AS_WRITTEN_SQL = f"""
WITH a AS (
  SELECT f.series, f.season, c.constructorId AS constructor_id, c.constructorName AS constructor_name,
    count(*) AS total_entries, CAST(sum(f.points_dec) AS DOUBLE) AS total_points,
    sum(CAST(f.points_dec * 1000000 AS BIGINT)) AS points_micro, count(*) FILTER (WHERE f.position = 1) AS wins
  FROM ({LITERAL_FACT_SQL}) f JOIN constructor_roster c ON f.constructor_id = c.constructorId
  GROUP BY f.series, f.season, c.constructorId, c.constructorName
)
SELECT series, season, constructor_id, constructor_name, total_entries, total_points, wins,
  {q.sql_round_ratio('wins', 'total_entries', 2, 100)} AS win_percentage,
  {q.sql_round_ratio('points_micro', 'total_entries * 1000000', 2)} AS avg_points_per_entry,
  CAST(rank() OVER (PARTITION BY series, season ORDER BY total_points DESC NULLS LAST) AS BIGINT) AS points_rank
FROM a
"""

PITSTOP_PERFORMANCE_AS_WRITTEN_SQL = f"""
WITH a AS (
  SELECT series, season, round, race_name, constructor_name, count(DISTINCT driver_id) AS driver_count,
    sum(grid) AS grid_sum, count(grid) AS grid_n, sum(position) AS pos_sum, count(position) AS pos_n,
    sum(grid - position) AS gain_sum, count(grid - position) AS gain_n,
    count(*) FILTER (WHERE coalesce(status LIKE '%Finished%' OR position IS NOT NULL, false)) AS completed_races,
    count(*) AS total_races, sum(pit_micros) AS pit_micros, count(pit_micros) AS pit_count,
    min(pit_micros) AS stop_min, max(pit_micros) AS stop_max
  FROM ({LITERAL_FACT_SQL}) GROUP BY series, season, round, race_name, constructor_name
)
SELECT series, season, round, race_name, constructor_name, driver_count,
  {q.sql_round_ratio('grid_sum', 'grid_n', 2)} AS avg_grid_position,
  {q.sql_round_ratio('pos_sum', 'pos_n', 2)} AS avg_finish_position,
  completed_races, total_races,
  {q.sql_round_ratio('completed_races', 'total_races', 2, 100)} AS reliability_percentage,
  {q.sql_round_ratio('gain_sum', 'gain_n', 2)} AS avg_positions_gained,
  {q.sql_round_ratio('pit_micros', 'pit_count * 1000000', 3)} AS avg_pit_time,
  {q.sql_round_ratio('stop_min', '1000000', 3)} AS fastest_pit_time,
  {q.sql_round_ratio('stop_max', '1000000', 3)} AS slowest_pit_time,
  CAST(rank() OVER (PARTITION BY series, season, round
                    ORDER BY {q.sql_ratio('pit_micros', 'pit_count')} ASC NULLS FIRST) AS BIGINT) AS pit_efficiency_rank,
  CAST(rank() OVER (PARTITION BY series, season, round
                    ORDER BY {q.sql_ratio('completed_races', 'total_races')} DESC NULLS LAST,
                             {q.sql_ratio('gain_sum', 'gain_n')} DESC NULLS LAST) AS BIGINT) AS race_performance_rank
FROM a
"""
