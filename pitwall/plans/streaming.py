"""Jobs that run the continuous flatteners over the document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import sqltext as q
from pitwall.plans.feed import INGEST_FEED_PITSTOPS_SQL, INGEST_FEED_RESULTS_SQL
from pitwall.session import checkpoint_dir, run_folder, warehouse_dir
from pitwall.sources.landed import FEED_DOCUMENT, table_pattern
from pitwall.streaming.race_report import read_race_report, start_race_report
from pitwall.streaming.results_stream import PIT_STOPS, RESULTS, Endpoint, read_stream_landed, start_stream

STREAM_COLUMNS = ["series", "season", "round", "driverId", "position", "points", "status"]


def _run(spark: SparkSession, root: str, endpoint: Endpoint) -> DataFrame:
    """Stream all documents available under `root` into a new landed folder and read it."""
    landed = run_folder(f"{warehouse_dir(spark)}/streams", endpoint.name)
    ckpt = run_folder(checkpoint_dir(spark), f"stream_flatten_{endpoint.name}")
    query = start_stream(spark, table_pattern(root, FEED_DOCUMENT), landed, ckpt, endpoint)
    query.awaitTermination()
    return read_stream_landed(spark, landed, endpoint)


def stream_flatten_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Race results flattened as their documents arrive.

    The stream reads `feed_document.parquet` under `root`, one file or a folder of
    them, as a file source, processes everything available, and stops; a later run with the same
    folders would pick up only new files.
    """
    return _run(spark, root, RESULTS).select(*STREAM_COLUMNS)


def stream_flatten_pitstops_job(spark: SparkSession, root: str) -> DataFrame:
    """Pit stops flattened as their pages arrive; the latest fetch of a page replaces earlier ones.

    Documents with incomplete stops are listed by the `quarantine_documents` job.
    """
    return _run(spark, root, PIT_STOPS).drop("pitstopId", "load_ts")


STREAM_FLATTEN_PITSTOPS_SQL = f"SELECT * EXCLUDE (pitstopId) FROM ({INGEST_FEED_PITSTOPS_SQL})"


def live_race_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every race's places, points and pit stops, from all documents available under `root` as streams."""
    landed = run_folder(f"{warehouse_dir(spark)}/streams", "race_report")
    ckpt = run_folder(checkpoint_dir(spark), "live_race_report")
    for query in start_race_report(spark, table_pattern(root, FEED_DOCUMENT), landed, ckpt):
        query.awaitTermination()
    return read_race_report(spark, landed)


LIVE_RACE_REPORT_SQL = f"""
WITH r AS (
  SELECT series, season, round, driverId, {q.sql_int('position')} AS position, {q.sql_decimal('points')} AS points
  FROM ({INGEST_FEED_RESULTS_SQL}) QUALIFY row_number() OVER (PARTITION BY series, season, round, driverId ORDER BY raceResultId) = 1
),
p AS (
  SELECT series, season, round, driverId, count(*) AS stops, sum({q.sql_seconds('duration')}) AS pit_seconds FROM (
    SELECT * FROM ({INGEST_FEED_PITSTOPS_SQL}) WHERE stop IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, season, round, driverId, stop ORDER BY pitstopId) = 1
  ) GROUP BY ALL
)
SELECT series, season, round, driverId AS driver_id, position, CAST(points AS DOUBLE) AS points,
  CAST(sum(coalesce(points, 0)) OVER (PARTITION BY series, season, driverId ORDER BY round) AS DOUBLE) AS season_points,
  coalesce(stops, 0) AS stops, pit_seconds
FROM r LEFT JOIN p USING (series, season, round, driverId)
"""
