"""Jobs for the three published reports: driver and team standings, pit stops.

Each report is materialized as a table of the same name. The check SQL
beside each job states the same report in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import marts, warehouse
from pitwall.plans import sqltext as q
from pitwall.sources.landed import CONSTRUCTOR_ROSTER, DRIVER_ROSTER, PIT_STOP, RACE_RESULT, read_landed
from pitwall.sources.sinks import materialize_table

_RESULT_FACTS = (
    "SELECT series, season, round, raceName AS race_name, driverId AS driver_id, constructorId AS constructor_id, "
    f"constructorName AS constructor_name, {q.sql_int('grid')} AS grid, {q.sql_int('position')} AS position, "
    f"{q.sql_decimal('points')} AS points_dec, CAST({q.sql_decimal('points')} * 1000000 AS BIGINT) AS points_micro, "
    f"status FROM ({q.CURRENT_RESULTS})"
)


def driver_standings_job(spark: SparkSession, root: str, facts: DataFrame | None = None) -> DataFrame:
    """Season standings of rostered drivers, materialized as `driver_standings`."""
    rr = read_landed(spark, root, RACE_RESULT)
    drivers = warehouse.dim_driver(read_landed(spark, root, DRIVER_ROSTER))
    return materialize_table(marts.driver_standings(rr, drivers, facts), "driver_standings")


DRIVER_STANDINGS_SQL = f"""
WITH f AS ({_RESULT_FACTS}),
a AS (
  SELECT series, season, driver_id, count(*) AS total_races, sum(points_dec) AS points_sum,
         sum(points_micro) AS points_micro,
         count(*) FILTER (WHERE position = 1) AS wins,
         count(*) FILTER (WHERE position = 2) AS second_places,
         count(*) FILTER (WHERE position = 3) AS third_places,
         count(*) FILTER (WHERE position IN (1, 2, 3)) AS podium_finishes
  FROM f GROUP BY series, season, driver_id
),
s AS (
  SELECT a.series, a.season, a.driver_id, d.driver_name, a.total_races,
         CAST(a.points_sum AS DOUBLE) AS total_points, a.wins, a.second_places, a.third_places,
         a.podium_finishes,
         {q.sql_round_ratio('a.wins', 'a.total_races', 2, 100)} AS win_percentage,
         {q.sql_round_ratio('a.podium_finishes', 'a.total_races', 2, 100)} AS podium_percentage,
         {q.sql_round_ratio('a.points_micro', 'a.total_races * 1000000', 2)} AS avg_points_per_race
  FROM a JOIN ({q.DIM_DRIVER}) d ON a.series = d.series AND a.season = d.season AND a.driver_id = d.driver_id
)
SELECT *,
  CAST(rank() OVER (PARTITION BY series, season ORDER BY wins DESC NULLS LAST, podium_finishes DESC NULLS LAST,
                    total_points DESC NULLS LAST) AS BIGINT) AS win_rank,
  CAST(rank() OVER (PARTITION BY series, season ORDER BY total_points DESC NULLS LAST) AS BIGINT) AS points_rank
FROM s
"""


def constructor_standings_job(spark: SparkSession, root: str, facts: DataFrame | None = None) -> DataFrame:
    """Season standings of rostered teams, materialized as `constructor_standings`."""
    rr = read_landed(spark, root, RACE_RESULT)
    teams = warehouse.dim_constructors(read_landed(spark, root, CONSTRUCTOR_ROSTER))
    return materialize_table(marts.constructor_standings(rr, teams, facts), "constructor_standings")


CONSTRUCTOR_STANDINGS_SQL = f"""
WITH f AS ({_RESULT_FACTS}),
a AS (
  SELECT series, season, constructor_id, count(*) AS total_entries, sum(points_dec) AS points_sum,
         sum(points_micro) AS points_micro, count(*) FILTER (WHERE position = 1) AS wins
  FROM f GROUP BY series, season, constructor_id
),
s AS (
  SELECT a.series, a.season, a.constructor_id, c.constructor_name, a.total_entries,
         CAST(a.points_sum AS DOUBLE) AS total_points, a.wins,
         {q.sql_round_ratio('a.wins', 'a.total_entries', 2, 100)} AS win_percentage,
         {q.sql_round_ratio('a.points_micro', 'a.total_entries * 1000000', 2)} AS avg_points_per_entry
  FROM a JOIN ({q.DIM_CONSTRUCTORS}) c ON a.series = c.series AND a.season = c.season
       AND a.constructor_id = c.constructor_id
)
SELECT *, CAST(rank() OVER (PARTITION BY series, season ORDER BY total_points DESC NULLS LAST) AS BIGINT) AS points_rank
FROM s
"""


def pitstop_performance_job(spark: SparkSession, root: str, facts: DataFrame | None = None) -> DataFrame:
    """Per race and team pit-stop report, materialized as `pitstop_performance`."""
    rr = read_landed(spark, root, RACE_RESULT)
    ps = read_landed(spark, root, PIT_STOP)
    return materialize_table(marts.pitstop_performance(rr, ps, facts), "pitstop_performance")


PITSTOP_PERFORMANCE_SQL = f"""
WITH f AS ({_RESULT_FACTS}),
st AS (
  SELECT series, season, round, driverId AS driver_id, sum(m) AS stop_micros, count(m) AS stop_count,
         min(m) AS stop_min, max(m) AS stop_max
  FROM (SELECT *, {q.sql_plain_micros('duration')} AS m FROM ({q.CURRENT_STOPS}))
  GROUP BY series, season, round, driverId
),
a AS (
  SELECT f.series, f.season, f.round, f.race_name, f.constructor_name,
         count(DISTINCT f.driver_id) AS driver_count,
         sum(grid) AS grid_sum, count(grid) AS grid_n, sum(position) AS pos_sum, count(position) AS pos_n,
         sum(grid - position) AS gain_sum, count(grid - position) AS gain_n,
         count(*) FILTER (WHERE coalesce(status LIKE '%Finished%' OR regexp_full_match(status, '\\+[0-9]+ Laps?'),
                                         false)) AS completed_races,
         count(*) AS total_races,
         sum(stop_micros) AS stop_micros, sum(stop_count) AS stop_count, min(stop_min) AS stop_min,
         max(stop_max) AS stop_max
  FROM f LEFT JOIN st ON f.series = st.series AND f.season = st.season AND f.round = st.round
       AND f.driver_id = st.driver_id
  GROUP BY f.series, f.season, f.round, f.race_name, f.constructor_name
)
SELECT series, season, round, race_name, constructor_name, driver_count,
  {q.sql_round_ratio('grid_sum', 'grid_n', 2)} AS avg_grid_position,
  {q.sql_round_ratio('pos_sum', 'pos_n', 2)} AS avg_finish_position,
  completed_races, total_races,
  {q.sql_round_ratio('completed_races', 'total_races', 2, 100)} AS reliability_percentage,
  {q.sql_round_ratio('gain_sum', 'gain_n', 2)} AS avg_positions_gained,
  {q.sql_round_ratio('stop_micros', 'stop_count * 1000000', 3)} AS avg_pit_time,
  {q.sql_round_ratio('stop_min', '1000000', 3)} AS fastest_pit_time,
  {q.sql_round_ratio('stop_max', '1000000', 3)} AS slowest_pit_time,
  CAST(rank() OVER (PARTITION BY series, season, round
                    ORDER BY {q.sql_ratio('stop_micros', 'stop_count')} ASC NULLS LAST) AS BIGINT) AS pit_efficiency_rank,
  CAST(rank() OVER (PARTITION BY series, season, round
                    ORDER BY {q.sql_ratio('completed_races', 'total_races')} DESC NULLS LAST,
                             {q.sql_ratio('gain_sum', 'gain_n')} DESC NULLS LAST) AS BIGINT) AS race_performance_rank
FROM a
"""
