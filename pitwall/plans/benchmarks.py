"""Jobs that rate drivers and cars and fill the dashboard's drill-downs, with check SQL where SQL can state the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import benchmarks, ratings
from pitwall.plans import sqltext as q
from pitwall.sources.landed import DRIVER_ROSTER, RACE_RESULT, RACE_SCHEDULE, read_landed


def driver_strength_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """All drivers on one scale, from who beat whom in every race."""
    return ratings.driver_strength_ratings(read_landed(spark, root, RACE_RESULT))


def car_driver_split_job(spark: SparkSession, root: str) -> DataFrame:
    """What drivers and what cars add to race results."""
    return ratings.car_driver_split(read_landed(spark, root, RACE_RESULT))


def dashboard_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Totals for every combination of series, season, circuit and team."""
    return benchmarks.dashboard_cube(read_landed(spark, root, RACE_RESULT), read_landed(spark, root, RACE_SCHEDULE))


DASHBOARD_CUBE_SQL = f"""
WITH c AS (SELECT series, season, round, first(circuitId ORDER BY load_ts DESC, raceScheduleId) AS circuit FROM race_schedule GROUP BY ALL),
r AS (SELECT series, season, round, driverId, constructorId AS constructor_id, coalesce(circuit, 'unknown') AS circuit_id,
        {q.sql_int('position')} AS p, {q.sql_decimal('points')} AS pts
      FROM ({q.CURRENT_RESULTS}) LEFT JOIN c USING (series, season, round))
SELECT concat_ws(',', CASE WHEN grouping(series) = 0 THEN 'series' END, CASE WHEN grouping(season) = 0 THEN 'season' END,
    CASE WHEN grouping(circuit_id) = 0 THEN 'circuit_id' END, CASE WHEN grouping(constructor_id) = 0 THEN 'constructor_id' END) AS grouped_by,
  series, season, circuit_id, constructor_id, count(*) AS entries, count(DISTINCT (s, y, round)) AS races,
  count(DISTINCT driverId) AS drivers, count(*) FILTER (WHERE p = 1) AS wins, count(*) FILTER (WHERE p BETWEEN 1 AND 3) AS podiums,
  CAST(sum(pts) AS DOUBLE) AS points, avg(p) AS avg_finish
FROM (SELECT *, series AS s, season AS y FROM r) GROUP BY CUBE (series, season, circuit_id, constructor_id)
"""


def driver_age_benchmarks_job(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's results at every age beside those of all drivers of that age."""
    return benchmarks.driver_age_benchmarks(read_landed(spark, root, RACE_RESULT), read_landed(spark, root, DRIVER_ROSTER))


DRIVER_AGE_BENCHMARKS_SQL = f"""
WITH r AS (SELECT * FROM (SELECT series, season, round, driverId, {q.sql_date('date')} AS day, {q.sql_int('position')} AS p FROM ({q.CURRENT_RESULTS}))
           WHERE p IS NOT NULL),
s AS (SELECT a.driverId, a.day, a.round, a.series, a.season, count(b.driverId) AS rivals, count(b.driverId) FILTER (WHERE b.p > a.p) AS beaten
      FROM r a LEFT JOIN r b ON a.series = b.series AND a.season = b.season AND a.round = b.round AND a.driverId <> b.driverId GROUP BY ALL),
b AS (SELECT driverId, first(dateOfBirth ORDER BY load_ts DESC, dateOfBirth) AS born FROM driver_roster WHERE dateOfBirth IS NOT NULL GROUP BY ALL),
g AS (SELECT driverId AS driver_id, CAST(year(day) - year(born) - CASE WHEN (month(day), day(day)) < (month(born), day(born)) THEN 1 ELSE 0 END AS INTEGER) AS age,
        count(*) AS races, CAST(sum(rivals) AS BIGINT) AS rivals, CAST(sum(beaten) AS BIGINT) AS beaten
      FROM s JOIN b USING (driverId) WHERE day IS NOT NULL GROUP BY ALL),
f AS (SELECT *, CASE WHEN rivals > 0 THEN beaten / rivals END AS score FROM g)
SELECT x.driver_id, x.age, x.races, x.rivals, x.beaten, x.score,
  CASE WHEN x.score IS NOT NULL AND count(y.score) > 0
       THEN 100.0 * (count(*) FILTER (WHERE y.score < x.score) + count(*) FILTER (WHERE y.score = x.score) / 2) / count(y.score) END AS percentile
FROM f x LEFT JOIN f y ON x.age = y.age AND x.driver_id <> y.driver_id
GROUP BY x.driver_id, x.age, x.races, x.rivals, x.beaten, x.score
"""
