"""A report of every race that stays current while result and pit-stop documents arrive.

Two streams land the documents of one folder each, in any order. The report is
worked out from what has landed whenever it is read, so a corrected round also
changes the season's points after later rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions import parse_decimal, parse_int, time_to_seconds
from pitwall.operators.current import RESULT_KEY, STOP_KEY
from pitwall.streaming.results_stream import FEED_SCHEMA, PIT_STOPS, RESULTS, batch_writer, read_stream_landed, start_stream

ENDPOINTS = (RESULTS, PIT_STOPS)


def race_report(results: DataFrame, stops: DataFrame) -> DataFrame:
    """One row per driver and race: place, points, season points so far, and pit stops.

    If a document repeats a driver or a stop number, its first element counts.
    Unparsable points add nothing, and unparsable durations are skipped.
    """
    first = results.groupBy(*RESULT_KEY).agg(F.min_by(F.struct("position", "points"), "raceResultId").alias("_r"))
    so_far = Window.partitionBy("series", "season", "driverId").orderBy("round")
    table = first.select(*RESULT_KEY, parse_int("_r.position").alias("position"), parse_decimal("_r.points").alias("points"))
    table = table.withColumn("season_points", F.sum(F.coalesce("points", F.lit(0))).over(so_far))
    each = stops.where("stop is not null").groupBy(*STOP_KEY).agg(F.min_by("duration", "pitstopId").alias("duration"))
    pits = each.groupBy(*RESULT_KEY).agg(F.count(F.lit(1)).alias("stops"), F.sum(time_to_seconds("duration")).alias("pit_seconds"))
    return table.join(pits, RESULT_KEY, "left").select(
        "series", "season", "round", F.col("driverId").alias("driver_id"), "position", F.col("points").cast("double").alias("points"),
        F.col("season_points").cast("double").alias("season_points"), F.coalesce("stops", F.lit(0)).alias("stops"), "pit_seconds",
    )


def start_race_report(spark: SparkSession, source_dir: str, landed_path: str, checkpoint_path: str, **options) -> list[StreamingQuery]:
    """Start both streams; `options` go to `start_stream`. Start them again with the same folders to go on."""
    for endpoint in ENDPOINTS:
        # An empty batch of its own lets the report be read before any document arrives.
        batch_writer(f"{landed_path}/{endpoint.name}", endpoint)(spark.createDataFrame([], FEED_SCHEMA), -1)
    return [
        start_stream(spark, source_dir, f"{landed_path}/{e.name}", f"{checkpoint_path}/{e.name}", e, **options) for e in ENDPOINTS
    ]


def read_race_report(spark: SparkSession, landed_path: str) -> DataFrame:
    """The report over everything that has landed, also while the streams run."""
    return race_report(*[read_stream_landed(spark, f"{landed_path}/{e.name}", e) for e in ENDPOINTS])
