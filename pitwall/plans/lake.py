"""Jobs that write the typed lake and republish seasons.

The lake is Parquet partitioned by calendar (year, month) of the race date,
so queries on a period read only its folders. Jobs take the lake's folder: a
rerun replaces exactly the months it writes, and jobs that only read the lake
build it first if it is not there. Without a folder, each run makes a new one
under the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import filter_equal
from pitwall.operators.lake import lake_race_results, lake_race_schedule
from pitwall.operators.staging import project_rename, season_text
from pitwall.plans import sqltext as q
from pitwall.session import run_folder, warehouse_dir
from pitwall.sources.landed import RACE_RESULT, RACE_SCHEDULE, read_landed
from pitwall.sources.sinks import create_parquet_partitioned, has_rows, materialize_view, partition_manifest, sink_parquet_partitioned

MONTH_PARTITIONS = ["year", "month"]
SEASON_PARTITIONS = ["series", "season"]


def write_lake(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """Write `df` partitioned and read it back with the same schema."""
    sink_parquet_partitioned(df, path, partition_cols)
    return df.sparkSession.read.schema(df.schema).option("basePath", path).parquet(path)


def lake_path(spark: SparkSession, name: str) -> str:
    return run_folder(f"{warehouse_dir(spark)}/lake", name)


def lake_race_results_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Typed results written to the lake at `landed_path` by (year, month), plus a manifest.

    The manifest (rows and files per partition of the whole lake) is written anew
    beside the data in `_manifest`, which Parquet readers of the lake skip.
    """
    path = landed_path or lake_path(spark, "race_result")
    stored = write_lake(lake_race_results(read_landed(spark, root, RACE_RESULT)), path, MONTH_PARTITIONS)
    partition_manifest(spark, path, MONTH_PARTITIONS).coalesce(1).write.mode("overwrite").parquet(path + "/_manifest")
    return stored


def stored_lake(spark: SparkSession, root: str, path: str | None) -> DataFrame:
    """The result lake at `path`, or typed landed results if no lake is stored there.

    A view or a count over the lake never rewrites it.
    """
    if path and has_rows(spark, path):
        return spark.read.option("basePath", path).parquet(path)
    typed = lake_race_results(read_landed(spark, root, RACE_RESULT))
    return write_lake(typed, path, MONTH_PARTITIONS) if path else typed


def lake_results_sql(source: str) -> str:
    """Check SQL of the typed result lake over any landed-result relation."""
    return (
        "SELECT raceResultId, series, driverId, season, round, raceName, driverName, constructorId, "
        f"constructorName, {q.sql_int('grid')} AS grid, {q.sql_int('position')} AS position, "
        f"{q.sql_double('points')} AS points, status, {q.sql_int('laps')} AS laps, "
        f"{q.sql_int('fastest_rank')} AS fastest_rank, {q.sql_int('fastest_lap')} AS fastest_lap, "
        f"{q.sql_seconds('fastest_time')} AS fastest_time, {q.sql_double('fastest_speed')} AS fastest_speed, "
        f"load_ts, {q.sql_date('date')} AS race_date, year({q.sql_date('date')}) AS year, "
        f"month({q.sql_date('date')}) AS month FROM {source}"
    )


LAKE_RACE_RESULTS_SQL = lake_results_sql("race_result")


def lake_race_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed schedule in its own lake folder, partitioned by (year, month)."""
    path = lake_path(spark, "race_schedule")
    return write_lake(lake_race_schedule(read_landed(spark, root, RACE_SCHEDULE)), path, MONTH_PARTITIONS)


LAKE_RACE_SCHEDULE_SQL = (
    f"SELECT raceScheduleId, series, season, round, raceName, circuitId, {q.sql_date('raceDate')} AS race_date, "
    f"time, url, {q.sql_date('firstPractice_date')} AS firstPractice_date, firstPractice_time, "
    f"{q.sql_date('qualifying_date')} AS qualifying_date, qualifying_time, "
    f"year({q.sql_date('raceDate')}) AS year, month({q.sql_date('raceDate')}) AS month FROM race_schedule"
)


def partition_manifest_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Rows per (year, month) partition of the typed result lake."""
    return stored_lake(spark, root, landed_path).groupBy(*MONTH_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


PARTITION_MANIFEST_SQL = (
    f"SELECT year({q.sql_date('date')}) AS year, month({q.sql_date('date')}) AS month, count(*) AS rows "
    "FROM race_result GROUP BY 1, 2"
)


def stage_race_results_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Staging view `stg_race_result` over the typed result lake."""
    staged = project_rename(
        stored_lake(spark, root, landed_path),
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
            ("grid", "grid"),
            ("position", "position"),
            ("points", "points"),
            ("status", "status"),
            ("laps", "laps"),
            ("fastest_rank", "fastest_rank"),
            ("fastest_lap", "fastest_lap"),
            ("fastest_time", "fastest_time"),
            ("fastest_speed", "fastest_speed"),
            ("race_date", "race_date"),
            ("year", "year"),
            ("month", "month"),
        ],
    )
    return materialize_view(staged, "stg_race_result")


def publish_season(landed: DataFrame, path: str, series: str, season: int) -> None:
    """Republish one (series, season) of landed rows into a season-partitioned table.

    Dynamic partition overwrite replaces that partition only; other seasons
    are untouched, and running it again gives the same table.
    """
    part = filter_equal(landed, series=series, season=season)
    sink_parquet_partitioned(part, path, SEASON_PARTITIONS)


def season_refresh_job(
    spark: SparkSession, root: str, series: str | None = None, season: int | None = None, published_path: str | None = None
) -> DataFrame:
    """Republish one series-season of landed results in the published table and return the whole table.

    The table at `published_path` is refreshed in place: only that season's folder is
    rewritten. If none is there yet, all landed results are published first. Without
    arguments a new table is made, and the first (series, season) in sort order refreshed.
    """
    landed = read_landed(spark, root, RACE_RESULT)
    if series is None or season is None:
        first = landed.agg(F.min(F.struct("series", "season")).alias("s")).select("s.*").first()
        series, season = first["series"], first["season"]
    path = published_path or run_folder(f"{warehouse_dir(spark)}/published", "race_result")
    if not has_rows(spark, path):
        create_parquet_partitioned(landed, path, SEASON_PARTITIONS)
    publish_season(landed, path, series, season)
    return spark.read.schema(landed.schema).option("basePath", path).parquet(path).select(*landed.columns)


SEASON_REFRESH_SQL = "SELECT * FROM race_result"
