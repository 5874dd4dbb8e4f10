"""Jobs that prepare race predictions and estimate championship chances, with check SQL where SQL can state the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import forecasts
from pitwall.plans import sqltext as q
from pitwall.sources.landed import QUALIFYING_RESULT, RACE_RESULT, RACE_SCHEDULE, read_landed


def race_prediction_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Every race entry with its finish and what was known before the start."""
    return forecasts.race_prediction_features(
        read_landed(spark, root, RACE_RESULT), read_landed(spark, root, RACE_SCHEDULE), read_landed(spark, root, QUALIFYING_RESULT)
    )


RACE_PREDICTION_FEATURES_SQL = f"""
WITH days AS (
  SELECT series, season, round, {q.sql_date('raceDate')} AS day, circuitId AS circuit FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, round ORDER BY load_ts DESC NULLS LAST, raceScheduleId) AS rn FROM race_schedule
  ) WHERE rn = 1 AND day IS NOT NULL
),
e AS (SELECT r.*, day, circuit FROM ({q.CURRENT_RESULTS}) r JOIN days USING (series, season, round)),
dated AS (SELECT r.*, day, circuit FROM race_result r JOIN days USING (series, season, round)),
career AS (
  SELECT t.driverId, t.day AS today, r.series, r.season, r.round, r.day, r.circuit, {q.sql_int('r.position')} AS p
  FROM (SELECT DISTINCT driverId, day FROM e) t JOIN dated r ON r.driverId = t.driverId AND r.day < t.day
    AND r.load_ts < t.day + INTERVAL 10 HOUR
  QUALIFY row_number() OVER (PARTITION BY t.driverId, t.day, r.series, r.season, r.round
                             ORDER BY r.load_ts DESC, r.raceResultId, r.status) = 1
),
starts AS (SELECT driverId, today AS day, count(*) AS starts FROM career GROUP BY ALL),
recent AS (
  SELECT driverId, today AS day, avg(p) AS recent_finish FROM (
    SELECT *, row_number() OVER (PARTITION BY driverId, today ORDER BY day DESC, series DESC, season DESC, round DESC) AS rn
    FROM career WHERE p IS NOT NULL
  ) WHERE rn <= 5 GROUP BY ALL
),
circuits AS (SELECT driverId, today AS day, circuit, avg(p) AS circuit_finish FROM career GROUP BY ALL),
team AS (
  SELECT series, season, constructorId, today AS day, avg(p) AS team_finish FROM (
    SELECT r.series, r.season, t.day AS today, r.constructorId, {q.sql_int('r.position')} AS p
    FROM (SELECT DISTINCT series, season, day FROM e) t JOIN dated r ON r.series = t.series AND r.season = t.season AND r.day < t.day
      AND r.load_ts < t.day + INTERVAL 10 HOUR
    QUALIFY row_number() OVER (PARTITION BY r.series, r.season, t.day, r.round, r.driverId
                               ORDER BY r.load_ts DESC, r.raceResultId, r.status) = 1
  ) GROUP BY ALL
),
quali AS (
  SELECT series, season, round, driverId, {q.sql_int('position')} AS qualifying_position
  FROM qualifying_result JOIN days USING (series, season, round) WHERE load_ts < day + INTERVAL 10 HOUR
  QUALIFY row_number() OVER (PARTITION BY series, season, round, driverId ORDER BY load_ts DESC, qualifyingResultId) = 1
)
SELECT series, season, round, driverId AS driver_id, constructorId AS constructor_id, {q.sql_int('position')} AS finish,
  qualifying_position, coalesce(starts, 0) AS starts, recent_finish, circuit_finish, team_finish
FROM e LEFT JOIN quali USING (series, season, round, driverId) LEFT JOIN starts USING (driverId, day)
  LEFT JOIN recent USING (driverId, day) LEFT JOIN circuits USING (driverId, day, circuit)
  LEFT JOIN team USING (series, season, constructorId, day)
"""


def title_chances_job(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's chance to win the championship, after every round."""
    return forecasts.title_chances(read_landed(spark, root, RACE_RESULT))
