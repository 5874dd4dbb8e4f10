"""Jobs that compare team-mates, teams, strategies and versions of results, each with its check SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import comparisons, flatten
from pitwall.plans import sqltext as q
from pitwall.plans.feed import VALID, _na, _unnest, read_feed
from pitwall.sources.landed import PIT_STOP, QUALIFYING_RESULT, RACE_RESULT, RACE_SCHEDULE, read_landed


def teammate_head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    """Team-mates compared in races, qualifying and points."""
    return comparisons.teammate_head_to_head(read_landed(spark, root, RACE_RESULT), read_landed(spark, root, QUALIFYING_RESULT))


TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH r AS (SELECT series, season, round, driverId, constructorId, {q.sql_int('position')} AS p, coalesce({q.sql_decimal('points')}, 0) AS pts
           FROM ({q.CURRENT_RESULTS})),
g AS (SELECT series, season, round, driverId, {q.sql_int('position')} AS g FROM ({q.CURRENT_QUALIFYING})),
e AS (SELECT r.*, g.g FROM r LEFT JOIN g USING (series, season, round, driverId))
SELECT a.series, a.season, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS races,
  count(*) FILTER (WHERE a.p < b.p) AS a_ahead, count(*) FILTER (WHERE b.p < a.p) AS b_ahead,
  count(*) FILTER (WHERE a.g < b.g) AS a_qualified_ahead, count(*) FILTER (WHERE b.g < a.g) AS b_qualified_ahead,
  CAST(sum(a.pts) AS DOUBLE) AS a_points, CAST(sum(b.pts) AS DOUBLE) AS b_points
FROM e a JOIN e b ON a.series = b.series AND a.season = b.season AND a.round = b.round AND a.constructorId = b.constructorId
  AND a.driverId < b.driverId
GROUP BY ALL
"""


def qualifying_gap_job(spark: SparkSession, root: str) -> DataFrame:
    """Teams' qualifying pace, grid slots and finishes by season."""
    return comparisons.qualifying_gap(read_landed(spark, root, RACE_RESULT), read_landed(spark, root, QUALIFYING_RESULT))


QUALIFYING_GAP_SQL = f"""
WITH r AS (SELECT series, season, round, driverId, constructorId, {q.sql_int('grid')} AS g, {q.sql_int('position')} AS p FROM ({q.CURRENT_RESULTS})),
t AS (SELECT series, season, round, driverId, least({q.sql_seconds('q1')}, {q.sql_seconds('q2')}, {q.sql_seconds('q3')}) AS lap
      FROM ({q.CURRENT_QUALIFYING})),
f AS (SELECT series, season, round, min(lap) AS fastest FROM t GROUP BY ALL)
SELECT r.series, r.season, r.constructorId AS constructor_id, count(*) AS entries,
  avg(g) FILTER (WHERE g > 0 AND p IS NOT NULL) AS avg_grid, avg(p) FILTER (WHERE g > 0 AND p IS NOT NULL) AS avg_finish,
  avg(g - p) FILTER (WHERE g > 0) AS avg_gained, avg((lap / fastest - 1) * 100) AS avg_gap_percent
FROM r LEFT JOIN t USING (series, season, round, driverId) LEFT JOIN f USING (series, season, round)
GROUP BY ALL
"""


def pit_strategy_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Finishers' results by number of pit stops at each circuit."""
    return comparisons.pit_strategy_outcomes(*[read_landed(spark, root, t) for t in (RACE_RESULT, PIT_STOP, RACE_SCHEDULE)])


PIT_STRATEGY_OUTCOMES_SQL = f"""
WITH r AS (SELECT series, season, round, driverId, {q.sql_int('grid')} AS g, {q.sql_int('position')} AS p, lower(trim(status)) AS s
           FROM ({q.CURRENT_RESULTS})),
n AS (SELECT series, season, round, driverId, count(DISTINCT stop) AS stops FROM pit_stop GROUP BY ALL),
c AS (SELECT series, season, round, first(circuitId ORDER BY load_ts DESC, raceScheduleId) AS circuit_id FROM race_schedule GROUP BY ALL)
SELECT series, circuit_id, CAST(coalesce(stops, 0) AS INTEGER) AS stops, count(*) AS entries, count(*) FILTER (WHERE p <= 3) AS podiums,
  avg(p) AS avg_finish, avg(g - p) FILTER (WHERE g > 0) AS avg_gained
FROM r LEFT JOIN n USING (series, season, round, driverId) JOIN c USING (series, season, round)
WHERE p IS NOT NULL AND (s = 'finished' OR regexp_full_match(s, '\\+[0-9]+ laps?'))
GROUP BY ALL
"""


def result_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Every later change to a published race result, landed or fetched."""
    return comparisons.result_corrections(read_landed(spark, root, RACE_RESULT), flatten.every_fetched_result(read_feed(spark, root)))


RESULT_CORRECTIONS_SQL = f"""
WITH d AS (SELECT series, season, round, doc_id, fetched_at, {_unnest('body', '$.MRData.RaceTable.Races', 'race', 'rpos')}
           FROM feed_document WHERE endpoint = 'results' AND {VALID}),
x AS (SELECT * EXCLUDE (race), {_unnest('race', '$.Results', 'x', 'xpos')} FROM d),
v AS (
  SELECT series, season, round, driverId, constructorId, load_ts, position, points, status, 0 AS source, raceResultId AS id, 0 AS rpos, 0 AS xpos
  FROM race_result
  UNION ALL
  SELECT series, season, round, {_na('x', '$.Driver.driverId')}, {_na('x', '$.Constructor.constructorId')}, fetched_at, {_na('x', '$.position')},
    {_na('x', '$.points')}, {_na('x', '$.status')}, 1, doc_id, rpos, xpos FROM x
),
one AS (
  SELECT series, season, round, driverId AS driver_id, constructorId AS constructor_id, load_ts AS changed_at, {q.sql_int('position')} AS position,
    {q.sql_double('points')} AS points, status,
    row_number() OVER (PARTITION BY series, season, round, driverId, constructorId, load_ts ORDER BY source, id, rpos, xpos, position, points, status) AS rn
  FROM v
),
c AS (
  SELECT *, lag(position) OVER w AS old_position, lag(points) OVER w AS old_points, lag(status) OVER w AS old_status, row_number() OVER w AS nth
  FROM one WHERE rn = 1 WINDOW w AS (PARTITION BY series, season, round, driver_id, constructor_id ORDER BY changed_at)
)
SELECT series, season, round, driver_id, constructor_id, changed_at, old_position, position AS new_position, old_points, points AS new_points,
  old_status, status AS new_status
FROM c WHERE nth > 1 AND (old_position IS DISTINCT FROM position OR old_points IS DISTINCT FROM points
  OR lower(trim(old_status)) IS DISTINCT FROM lower(trim(status)))
"""
