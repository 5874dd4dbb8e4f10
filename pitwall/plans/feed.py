"""Jobs that turn fetched feed documents into landed tables and feed reports.

The ingest jobs flatten the latest valid fetch of each document and can land
the rows partitioned by (series, season): dynamic partition overwrite means a
rerun replaces only the seasons it read. The reports describe the feed itself:
fetch health, round coverage, rejected documents, and a reconciliation of the
publisher's standings against points summed from its own results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import parse_decimal
from pitwall.operators import flatten, marts, staging, warehouse
from pitwall.operators.current import latest_per_key
from pitwall.operators.joins import join_null_safe
from pitwall.plans import marts as marts_sql
from pitwall.plans import sqltext as q
from pitwall.session import run_folder, warehouse_dir
from pitwall.sources import feed as fd
from pitwall.sources.landed import FEED_DOCUMENT, RACE_RESULT, read_landed
from pitwall.operators.lake import lake_race_results
from pitwall.plans.lake import MONTH_PARTITIONS, lake_results_sql, write_lake
from pitwall.sources import files
from pitwall.sources.sinks import has_rows, materialize_view, sink_json, sink_parquet_partitioned

SEASON_PARTITIONS = ["series", "season"]
#: Landed results carry when they landed, which decides between repeats later on.
LANDED_RESULT_COLUMNS = [*flatten.RESULT_COLUMNS, "load_ts"]


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, FEED_DOCUMENT)


def empty_seasons(df: DataFrame, path: str, seasons: DataFrame) -> None:
    """Empty the seasons of the landed table at `path` that are in `seasons` but have no row in `df`.

    A partitioned write replaces only the partitions it has rows for. Such seasons
    are rare, so each is overwritten by itself with a table without rows.
    """
    spark = df.sparkSession
    landed = spark.read.schema(df.schema).option("basePath", path).parquet(path)
    gone = join_null_safe(seasons.distinct(), df.select(*SEASON_PARTITIONS).distinct(), SEASON_PARTITIONS, "left_anti")
    files = landed.select(*SEASON_PARTITIONS, F.col("_metadata.file_path").alias("file")).distinct()
    folder = F.url_decode(F.replace(F.regexp_replace("file", "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    for row in join_null_safe(files, gone, SEASON_PARTITIONS, "left_semi").select(folder.alias("folder")).distinct().collect():
        spark.createDataFrame([], df.drop(*SEASON_PARTITIONS).schema).write.mode("overwrite").parquet(row.folder)


def land(df: DataFrame, name: str, path: str | None = None, seasons: DataFrame | None = None) -> DataFrame:
    """Write landed rows partitioned by (series, season) and read them back.

    With `path`, the rows go into that landed table and replace exactly the
    (series, season) partitions they contain, so rerunning an ingest for some
    seasons leaves every other season as it was. `seasons` (series, season) names
    those that were read: one that gave no rows is emptied. Without `path`, a new
    run folder under the warehouse is used.
    """
    spark = df.sparkSession
    if path and seasons is not None and has_rows(spark, path):
        empty_seasons(df, path, seasons)
    path = path or run_folder(f"{warehouse_dir(spark)}/landed", name)
    sink_parquet_partitioned(df, path, SEASON_PARTITIONS)
    return spark.read.schema(df.schema).option("basePath", path).parquet(path).select(*df.columns)


def land_seasons(feed_documents: DataFrame, endpoint: str, rows: DataFrame, name: str, path: str | None) -> DataFrame:
    """Land the rows of season documents; a season whose newest document lists nothing is emptied."""
    return land(rows, name, path, flatten.season_documents(feed_documents, endpoint).select(*SEASON_PARTITIONS))


# ---- check SQL pieces -------------------------------------------------

VALID = "(http_status = 200 AND body IS NOT NULL AND json_valid(body))"


def _latest(endpoint: str, keys: str) -> str:
    return (
        "SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY "
        f"{keys} ORDER BY fetched_at DESC, doc_id DESC) AS rn_ FROM feed_document "
        f"WHERE endpoint = '{endpoint}' AND {VALID}) WHERE rn_ = 1"
    )


def _js(expr: str, path: str) -> str:
    return f"json_extract_string({expr}, '{path}')"


def _na(expr: str, path: str) -> str:
    return f"coalesce({_js(expr, path)}, 'N/A')"


def _unnest(src: str, path: str, alias: str, pos: str) -> str:
    lst = f"json_extract({src}, '{path}[*]')"
    return f"unnest({lst}) AS {alias}, generate_subscripts({lst}, 1) AS {pos}"


# ---- results ----------------------------------------------------------------


def ingest_feed_results_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Results documents flattened and landed by (series, season)."""
    documents = flatten.result_documents(read_feed(spark, root))
    rows = flatten.result_rows(documents).select(*LANDED_RESULT_COLUMNS)
    return land(rows, "race_result", landed_path, documents.select(*SEASON_PARTITIONS)).select(*flatten.RESULT_COLUMNS)


FEED_RESULT_ROWS_SQL = f"""
WITH d AS ({_latest('results', 'series, season, round')}),
r AS (SELECT series, season, round, fetched_at, {_unnest('body', '$.MRData.RaceTable.Races', 'race', 'rpos')} FROM d),
x AS (SELECT series, season, round, fetched_at, race, rpos, {_unnest('race', '$.Results', 'x', 'xpos')} FROM r)
SELECT CAST(row_number() OVER (PARTITION BY series, season ORDER BY round ASC NULLS LAST, rpos, xpos) AS INTEGER)
    AS raceResultId,
  series, {_na('x', '$.Driver.driverId')} AS driverId, season, round,
  {_na('race', '$.raceName')} AS raceName, {_na('race', '$.date')} AS date,
  concat_ws(' ', {_na('x', '$.Driver.givenName')}, {_na('x', '$.Driver.familyName')}) AS driverName,
  {_na('x', '$.Constructor.constructorId')} AS constructorId, {_na('x', '$.Constructor.name')} AS constructorName,
  {_na('x', '$.grid')} AS grid, {_na('x', '$.position')} AS position, {_na('x', '$.points')} AS points,
  {_na('x', '$.status')} AS status, {_na('x', '$.laps')} AS laps, {_na('x', '$.Time.time')} AS time,
  {_na('x', '$.FastestLap.rank')} AS fastest_rank, {_na('x', '$.FastestLap.lap')} AS fastest_lap,
  {_na('x', '$.FastestLap.Time.time')} AS fastest_time, {_na('x', '$.FastestLap.AverageSpeed.speed')} AS fastest_speed,
  fetched_at AS load_ts
FROM x
"""

INGEST_FEED_RESULTS_SQL = f"SELECT * EXCLUDE (load_ts) FROM ({FEED_RESULT_ROWS_SQL})"

# The continuously flattened table holds the same rows as the batch ingest.
STREAM_FLATTEN_RESULTS_SQL = (
    f"SELECT series, season, round, driverId, position, points, status FROM ({FEED_RESULT_ROWS_SQL})"
)


def feed_results_lake(feed_documents: DataFrame, folder: str) -> DataFrame:
    """Land feed results through JSON Lines and CSV into the monthly lake.

    The file exchange formats are kept as steps: flattened records are
    written as JSON Lines, converted to CSV with a header, read back binding
    columns by header name, typed, and written partitioned by (year, month). Each step writes under `folder`, which must be new.
    """
    spark = feed_documents.sparkSession
    rows = flatten.flatten_race_results(feed_documents).select(*flatten.RESULT_COLUMNS, "load_ts")
    sink_json(rows, f"{folder}/json")
    files.convert_json_to_csv(spark, f"{folder}/json", f"{folder}/csv", rows.schema)
    landed = files.scan_csv_typed(spark, f"{folder}/csv", rows.schema)
    return write_lake(lake_race_results(landed), f"{folder}/lake", MONTH_PARTITIONS)


def feed_results_lake_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed results landed through JSON, CSV and typing into the monthly lake."""
    return feed_results_lake(read_feed(spark, root), run_folder(f"{warehouse_dir(spark)}/exchange", "race_result"))


FEED_RESULTS_LAKE_SQL = lake_results_sql(f"({FEED_RESULT_ROWS_SQL})")


# ---- pit stops --------------------------------------------------------------


def ingest_feed_pitstops_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """All pages of pit-stop documents flattened and landed by (series, season)."""
    documents = flatten.pit_stop_documents(read_feed(spark, root))
    rows = flatten.pit_stop_rows(documents).drop("load_ts")
    return land(rows, "pit_stop", landed_path, documents.select(*SEASON_PARTITIONS))


_STOP_OK = " AND ".join(f"{_js('p', '$.' + k)} IS NOT NULL" for k in ["driverId", "stop", "lap", "time", "duration"])

INGEST_FEED_PITSTOPS_SQL = f"""
WITH d AS ({_latest('pitstops', 'series, season, round, page_offset')}),
r AS (SELECT series, season, round, page_offset, {_unnest('body', '$.MRData.RaceTable.Races', 'race', 'rpos')} FROM d),
p AS (SELECT series, season, round, page_offset, race, rpos, {_unnest('race', '$.PitStops', 'p', 'ppos')} FROM r),
k AS (SELECT * FROM p WHERE {_STOP_OK})
SELECT CAST(row_number() OVER (PARTITION BY series, season ORDER BY round ASC NULLS LAST, page_offset ASC NULLS LAST,
                                   rpos, ppos) AS INTEGER)
    AS pitstopId,
  series, season, round, {_na('race', '$.raceName')} AS raceName, {_na('race', '$.date')} AS date,
  {_na('race', '$.Circuit.circuitId')} AS circuitId, {_js('p', '$.driverId')} AS driverId,
  {q.sql_int(_js('p', '$.stop'))} AS stop, {q.sql_int(_js('p', '$.lap'))} AS lap,
  {_js('p', '$.time')} AS time, {_js('p', '$.duration')} AS duration
FROM k
"""


# ---- rosters ----------------------------------------------------------------


def ingest_feed_drivers_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Driver roster documents flattened and landed by (series, season)."""
    documents = read_feed(spark, root)
    rows = flatten.flatten_drivers(documents).drop("load_ts")
    return land_seasons(documents, "drivers", rows, "driver_roster", landed_path)


_DRIVER_BAD = " OR ".join(
    f"{_js('e', '$.' + k)} IS NULL" for k in ["driverId", "givenName", "familyName", "dateOfBirth", "nationality"]
)
_CONSTRUCTOR_BAD = " OR ".join(f"{_js('e', '$.' + k)} IS NULL" for k in ["constructorId", "name", "nationality"])
_RACE_BAD = " OR ".join(
    f"{_js('e', '$.' + k)} IS NULL" for k in ["raceName", "season", "round", "date", "Circuit.circuitId"]
)
_STOP_BAD = " OR ".join(f"{_js('e', '$.' + k)} IS NULL" for k in ["driverId", "stop", "lap", "time", "duration"])


def _bad_docs(endpoint: str, path: str, bad: str) -> str:
    """doc_ids of valid documents with an element that fails `bad`."""
    return (
        f"SELECT DISTINCT doc_id FROM (SELECT doc_id, unnest(json_extract(body, '{path}[*]')) AS e "
        f"FROM feed_document WHERE endpoint = '{endpoint}' AND {VALID}) WHERE {bad}"
    )


FEED_DRIVER_ROWS_SQL = f"""
WITH d AS ({_latest('drivers', 'series, season')}),
k AS (SELECT * FROM d WHERE doc_id NOT IN ({_bad_docs('drivers', '$.MRData.DriverTable.Drivers', _DRIVER_BAD)})),
e AS (SELECT series, season, fetched_at, {_unnest('body', '$.MRData.DriverTable.Drivers', 'e', 'pos')} FROM k)
SELECT CAST(pos AS INTEGER) AS driverKeyId, series, season, {_js('e', '$.driverId')} AS driverId,
  concat_ws(' ', {_js('e', '$.givenName')}, {_js('e', '$.familyName')}) AS driverName,
  {q.sql_date(_js('e', '$.dateOfBirth'))} AS dateOfBirth, {_js('e', '$.nationality')} AS nationality,
  fetched_at AS load_ts
FROM e
"""

INGEST_FEED_DRIVERS_SQL = f"SELECT * EXCLUDE (load_ts) FROM ({FEED_DRIVER_ROWS_SQL})"


def ingest_feed_constructors_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Team roster documents flattened and landed by (series, season)."""
    documents = read_feed(spark, root)
    rows = flatten.flatten_constructors(documents).drop("load_ts")
    return land_seasons(documents, "constructors", rows, "constructor_roster", landed_path)


INGEST_FEED_CONSTRUCTORS_SQL = f"""
WITH d AS ({_latest('constructors', 'series, season')}),
k AS (SELECT * FROM d WHERE doc_id NOT IN
      ({_bad_docs('constructors', '$.MRData.ConstructorTable.Constructors', _CONSTRUCTOR_BAD)})),
e AS (SELECT series, season, {_unnest('body', '$.MRData.ConstructorTable.Constructors', 'e', 'pos')} FROM k)
SELECT CAST(pos AS INTEGER) AS constructorKeyId, series, season, {_js('e', '$.constructorId')} AS constructorId,
  {_js('e', '$.name')} AS constructorName, {_js('e', '$.nationality')} AS nationality
FROM e
"""


# ---- standings --------------------------------------------------------------

DRIVER_STANDINGS_COLUMNS = [
    "driverPerfKeyId", "series", "season", "list_round", "driverId", "driverName",
    "constructorId", "constructorName", "position", "points", "wins",
]


def ingest_feed_driver_standings_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Published driver standings, every list, one row per driver and list."""
    documents = read_feed(spark, root)
    rows = flatten.flatten_driver_standings(documents).select(*DRIVER_STANDINGS_COLUMNS)
    return land_seasons(documents, "driverStandings", rows, "driver_performance", landed_path)


FEED_DRIVER_STANDING_ROWS_SQL = f"""
WITH d AS ({_latest('driverStandings', 'series, season')}),
l AS (SELECT series, season, {_unnest('body', '$.MRData.StandingsTable.StandingsLists', 'lst', 'lpos')} FROM d),
e AS (SELECT series, season, lst, lpos, {_unnest('lst', '$.DriverStandings', 's', 'spos')} FROM l)
SELECT CAST(row_number() OVER (PARTITION BY series, season ORDER BY lpos, spos) AS INTEGER) AS driverPerfKeyId,
  series, season, {q.sql_int(_js('lst', '$.round'))} AS list_round, {_js('s', '$.Driver.driverId')} AS driverId,
  concat_ws(' ', {_na('s', '$.Driver.givenName')}, {_na('s', '$.Driver.familyName')}) AS driverName,
  {_na('s', '$.Constructors[0].constructorId')} AS constructorId,
  {_na('s', '$.Constructors[0].name')} AS constructorName,
  coalesce({q.sql_int(_js('s', '$.position'))}, 0) AS position,
  coalesce({q.sql_double(_js('s', '$.points'))}, 0.0) AS points,
  coalesce({q.sql_int(_js('s', '$.wins'))}, 0) AS wins,
  lpos - 1 AS list_index
FROM e
"""

INGEST_FEED_DRIVER_STANDINGS_SQL = f"SELECT * EXCLUDE (list_index) FROM ({FEED_DRIVER_STANDING_ROWS_SQL})"


def ingest_feed_constructor_standings_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Published team standings of the first list, one row per team."""
    documents = read_feed(spark, root)
    rows = flatten.flatten_constructor_standings(documents)
    return land_seasons(documents, "constructorStandings", rows, "constructor_performance", landed_path)


INGEST_FEED_CONSTRUCTOR_STANDINGS_SQL = f"""
WITH d AS ({_latest('constructorStandings', 'series, season')}),
e AS (SELECT series, season,
        {_unnest('body', '$.MRData.StandingsTable.StandingsLists[0].ConstructorStandings', 's', 'spos')} FROM d),
k AS (SELECT * FROM e WHERE {_js('s', '$.Constructor.constructorId')} IS NOT NULL)
SELECT CAST(row_number() OVER (PARTITION BY series, season ORDER BY spos) AS INTEGER) AS constructorPerfKeyId,
  series, season, {_js('s', '$.Constructor.constructorId')} AS constructorId,
  {_js('s', '$.Constructor.name')} AS constructorName, {q.sql_int(_js('s', '$.position'))} AS position,
  {q.sql_double(_js('s', '$.points'))} AS points, {q.sql_int(_js('s', '$.wins'))} AS wins,
  {_js('s', '$.Constructor.nationality')} AS nationality, {_js('s', '$.Constructor.url')} AS url
FROM k
"""


# ---- circuits and schedule --------------------------------------------------


def ingest_feed_circuits_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Season circuit documents flattened, one row per circuit and season."""
    documents = read_feed(spark, root)
    return land_seasons(documents, "circuits", flatten.flatten_circuits(documents), "circuits", landed_path)


INGEST_FEED_CIRCUITS_SQL = f"""
WITH d AS ({_latest('circuits', 'series, season')}),
e AS (SELECT series, season, {_unnest('body', '$.MRData.CircuitTable.Circuits', 'c', 'pos')} FROM d)
SELECT CAST(pos AS INTEGER) AS circuitKeyId, series, season, {_na('c', '$.circuitId')} AS circuitId,
  {_na('c', '$.circuitName')} AS circuitName, {_na('c', '$.Location.country')} AS country,
  {_na('c', '$.Location.locality')} AS locality, {q.sql_double(_js('c', '$.Location.lat'))} AS lat,
  {q.sql_double(_js('c', '$.Location.long'))} AS long
FROM e
"""


def ingest_feed_schedule_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Season schedules flattened, one row per scheduled round."""
    documents = read_feed(spark, root)
    return land_seasons(documents, "schedule", flatten.flatten_schedule(documents), "race_schedule", landed_path)


def _session(part: str, leaf: str, absent: str | None) -> str:
    val = _js("r", f"$.{part}.{leaf}")
    if absent is not None:
        val = f"coalesce({val}, '{absent}')"
    return f"(CASE WHEN json_extract(r, '$.{part}') IS NOT NULL THEN {val} END)"


FEED_SCHEDULE_ROWS_SQL = f"""
WITH d AS ({_latest('schedule', 'series, season')}),
k AS (SELECT * FROM d WHERE doc_id NOT IN ({_bad_docs('schedule', '$.MRData.RaceTable.Races', _RACE_BAD)})),
e AS (SELECT series, {_unnest('body', '$.MRData.RaceTable.Races', 'r', 'pos')} FROM k)
SELECT CAST(pos AS INTEGER) AS raceScheduleId, series, {_js('r', '$.raceName')} AS raceName,
  {q.sql_int(_js('r', '$.season'))} AS season, {q.sql_int(_js('r', '$.round'))} AS round,
  {_js('r', '$.Circuit.circuitId')} AS circuitId, {q.sql_date(_js('r', '$.date'))} AS raceDate,
  coalesce({_js('r', '$.time')}, '') AS time, coalesce({_js('r', '$.url')}, '') AS url,
  {q.sql_date(_session('FirstPractice', 'date', None))} AS firstPractice_date,
  {_session('FirstPractice', 'time', '')} AS firstPractice_time,
  {q.sql_date(_session('Qualifying', 'date', None))} AS qualifying_date,
  {_session('Qualifying', 'time', '')} AS qualifying_time
FROM e
"""

INGEST_FEED_SCHEDULE_SQL = FEED_SCHEDULE_ROWS_SQL


# ---- staging of flattened feed tables ---------------------------------------


def stage_circuits_job(spark: SparkSession, root: str) -> DataFrame:
    """Flattened circuits under warehouse names, as view `stg_circuits`."""
    return materialize_view(staging.stage_circuits(flatten.flatten_circuits(read_feed(spark, root))), "stg_circuits")


STAGE_CIRCUITS_SQL = f"""
SELECT CAST(season AS VARCHAR) AS constructor_year, circuitKeyId AS circuit_keyid, series, season,
  circuitId AS circuit_id, circuitName AS circuit_name, country, locality, lat, long
FROM ({INGEST_FEED_CIRCUITS_SQL})
"""


def stage_driver_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Flattened driver standings under warehouse names, as `stg_driver_performance`."""
    rows = flatten.flatten_driver_standings(read_feed(spark, root))
    return materialize_view(staging.stage_driver_standings(rows), "stg_driver_performance")


STAGE_DRIVER_STANDINGS_SQL = f"""
SELECT CAST(season AS VARCHAR) AS driver_performance_year, driverPerfKeyId AS circuit_perf_keyid, series, season,
  driverId AS driver_id, driverName AS driver_name, constructorId AS constructor_id,
  constructorName AS constructor_name, position, points, wins
FROM ({INGEST_FEED_DRIVER_STANDINGS_SQL})
"""


def stage_constructor_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Flattened team standings under warehouse names, as `stg_constructor_performance`."""
    rows = flatten.flatten_constructor_standings(read_feed(spark, root))
    return materialize_view(staging.stage_constructor_standings(rows), "stg_constructor_performance")


STAGE_CONSTRUCTOR_STANDINGS_SQL = f"""
SELECT CAST(season AS VARCHAR) AS constructor_performance_year, constructorPerfKeyId AS constructor_perf_keyid,
  series, season, constructorId AS constructor_id, constructorName AS constructor_name, position, points, wins,
  nationality, CAST(url AS VARCHAR) AS url
FROM ({INGEST_FEED_CONSTRUCTOR_STANDINGS_SQL})
"""


# ---- reports straight from the feed -------------------------------------------


def feed_driver_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Season driver standings computed directly from fetched documents.

    The results and roster documents are flattened, the roster becomes the
    driver dimension, and the standings are built as for landed tables: the
    whole path from service documents to a report in one job.
    """
    docs = read_feed(spark, root)
    drivers = warehouse.dim_driver(flatten.flatten_drivers(docs))
    return marts.driver_standings(flatten.flatten_race_results(docs), drivers)


FEED_DRIVER_STANDINGS_SQL = (
    f"WITH race_result AS ({FEED_RESULT_ROWS_SQL}), driver_roster AS ({FEED_DRIVER_ROWS_SQL}) "
    f"SELECT * FROM ({marts_sql.DRIVER_STANDINGS_SQL})"
)


# ---- feed reports -----------------------------------------------------------


def feed_fetch_health(feed: DataFrame) -> DataFrame:
    """Per (series, season, endpoint): attempts, failures, unparsable, missing pages.

    A request is a (round, page_offset) pair; it is missing when no attempt
    for it returned HTTP 200 with valid JSON.
    """
    parsed = fd.with_parsed(feed, fd.ENVELOPE).select(
        "series", "season", "endpoint", "round", "page_offset", "http_status", "is_json", "is_valid"
    )
    per_request = parsed.groupBy("series", "season", "endpoint", "round", "page_offset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") != fd.OK_STATUS).alias("failed"),
        F.count_if((F.col("http_status") == fd.OK_STATUS) & ~F.col("is_json")).alias("unparsable"),
        F.max(F.col("is_valid").cast("int")).alias("ok"),
    )
    return per_request.groupBy("series", "season", "endpoint").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed"),
        F.sum("unparsable").alias("unparsable"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("ok") == 0).alias("missing"),
    )


def feed_fetch_health_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetch health per endpoint and series-season."""
    return feed_fetch_health(read_feed(spark, root))


FEED_FETCH_HEALTH_SQL = f"""
WITH p AS (
  SELECT series, season, endpoint, round, page_offset, count(*) AS attempts,
    count(*) FILTER (WHERE http_status <> 200) AS failed,
    count(*) FILTER (WHERE http_status = 200 AND NOT coalesce(json_valid(body), false)) AS unparsable,
    max(CASE WHEN {VALID} THEN 1 ELSE 0 END) AS ok
  FROM feed_document GROUP BY ALL
)
SELECT series, season, endpoint, sum(attempts)::BIGINT AS attempts, sum(failed)::BIGINT AS failed,
  sum(unparsable)::BIGINT AS unparsable, count(*) AS requests, count(*) FILTER (WHERE ok = 0) AS missing
FROM p GROUP BY ALL
"""


def feed_round_coverage(feed: DataFrame) -> DataFrame:
    """For each scheduled round: results fetched, pit-stop pages expected and fetched."""
    rounds = flatten.flatten_schedule(feed).select("series", "season", "round").distinct()
    parsed = fd.with_parsed(
        feed.filter(F.col("endpoint").isin("results", "pitstops")), fd.ENVELOPE
    ).filter("is_valid")
    results = (
        parsed.filter(F.col("endpoint") == "results")
        .groupBy("series", "season", "round")
        .agg(F.lit(True).alias("has_results"))
    )
    pits = parsed.filter(F.col("endpoint") == "pitstops").select(
        "series", "season", "round", "page_offset", "fetched_at", "doc_id",
        F.col("doc.MRData.total").alias("total"), F.col("doc.MRData.limit").alias("limit"),
    )
    pages = pits.groupBy("series", "season", "round").agg(
        F.max_by(F.struct("total", "limit"), F.struct("fetched_at", "doc_id")).alias("latest"),
        F.count_distinct("page_offset").alias("pit_pages_ok"),
    )
    total = F.col("latest.total").try_cast("bigint")
    limit = F.col("latest.limit").try_cast("bigint")
    expected = F.greatest(F.ceil(F.try_divide(total, limit)).cast("bigint"), F.lit(1).cast("bigint"))
    pages = pages.select(
        "series", "season", "round", F.coalesce(expected, F.lit(1).cast("bigint")).alias("pit_pages_expected"),
        "pit_pages_ok",
    )
    out = rounds.join(results, ["series", "season", "round"], "left").join(
        pages, ["series", "season", "round"], "left"
    )
    return out.select(
        "series", "season", "round",
        F.coalesce("has_results", F.lit(False)).alias("has_results"),
        "pit_pages_expected",
        F.coalesce("pit_pages_ok", F.lit(0).cast("bigint")).alias("pit_pages_ok"),
    )


def feed_round_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every scheduled round in the feed."""
    return feed_round_coverage(read_feed(spark, root))


FEED_ROUND_COVERAGE_SQL = f"""
WITH rounds AS (SELECT DISTINCT series, season, round FROM ({FEED_SCHEDULE_ROWS_SQL})),
v AS (SELECT * FROM feed_document WHERE endpoint IN ('results', 'pitstops') AND {VALID}),
res AS (SELECT DISTINCT series, season, round FROM v WHERE endpoint = 'results'),
pl AS (
  SELECT series, season, round, TRY_CAST(json_extract_string(body, '$.MRData.total') AS BIGINT) AS total,
    TRY_CAST(json_extract_string(body, '$.MRData.limit') AS BIGINT) AS lim,
    row_number() OVER (PARTITION BY series, season, round ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM v WHERE endpoint = 'pitstops'
),
pc AS (SELECT series, season, round, count(DISTINCT page_offset) AS ok FROM v WHERE endpoint = 'pitstops'
       GROUP BY ALL)
SELECT r.series, r.season, r.round, res.round IS NOT NULL AS has_results,
  CASE WHEN pl.round IS NOT NULL THEN coalesce(greatest(CAST(ceil(total / lim) AS BIGINT), 1), 1) END
    AS pit_pages_expected,
  coalesce(pc.ok, 0) AS pit_pages_ok
FROM rounds r
LEFT JOIN res ON r.series = res.series AND r.season = res.season AND r.round = res.round
LEFT JOIN (SELECT * FROM pl WHERE rn = 1) pl ON r.series = pl.series AND r.season = pl.season AND r.round = pl.round
LEFT JOIN pc ON r.series = pc.series AND r.season = pc.season AND r.round = pc.round
"""


def quarantine_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched document that cannot be flattened, with its reason."""
    return flatten.rejected_documents(read_feed(spark, root))


def _bad_any(endpoint: str, path: str, bad: str) -> str:
    return f"(endpoint = '{endpoint}' AND doc_id IN ({_bad_docs(endpoint, path, bad)}))"


_STOPS_BAD_DOCS = (
    "SELECT DISTINCT doc_id FROM (SELECT doc_id, unnest(json_extract(r, '$.PitStops[*]')) AS e FROM "
    "(SELECT doc_id, unnest(json_extract(body, '$.MRData.RaceTable.Races[*]')) AS r FROM feed_document "
    f"WHERE endpoint = 'pitstops' AND {VALID})) WHERE {_STOP_BAD}"
)

QUARANTINE_DOCUMENTS_SQL = f"""
SELECT doc_id, endpoint, reason FROM (
  SELECT doc_id, endpoint,
    CASE WHEN http_status <> 200 THEN 'http'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'json'
         WHEN {_bad_any('drivers', '$.MRData.DriverTable.Drivers', _DRIVER_BAD)}
           OR {_bad_any('constructors', '$.MRData.ConstructorTable.Constructors', _CONSTRUCTOR_BAD)}
           OR {_bad_any('schedule', '$.MRData.RaceTable.Races', _RACE_BAD)}
           OR (endpoint = 'pitstops' AND doc_id IN ({_STOPS_BAD_DOCS})) THEN 'required'
    END AS reason
  FROM feed_document
) WHERE reason IS NOT NULL
"""


def reconcile_published_standings(feed: DataFrame) -> DataFrame:
    """Published season points (first standings list) against summed results.

    Computed points are summed exactly from the flattened results. A driver
    on only one side gets NULL on the other and a NULL difference.
    """
    pub = (
        flatten.flatten_driver_standings(feed)
        .filter(F.col("list_index") == 0)
        .groupBy("series", "season", F.col("driverId").alias("driver_id"))
        .agg(F.min_by("points", "driverPerfKeyId").alias("published_points"))
    )
    comp = (
        flatten.flatten_race_results(feed)
        .groupBy("series", "season", F.col("driverId").alias("driver_id"))
        .agg(F.sum(parse_decimal("points")).cast("double").alias("computed_points"))
    )
    out = pub.join(comp, ["series", "season", "driver_id"], "full_outer")
    return out.select(
        "series", "season", "driver_id", "published_points", "computed_points",
        (F.col("published_points") - F.col("computed_points")).alias("diff"),
    )


def reconcile_published_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Publisher's driver points compared with points summed from its results."""
    return reconcile_published_standings(read_feed(spark, root))


RECONCILE_PUBLISHED_STANDINGS_SQL = f"""
WITH pub AS (
  SELECT series, season, driverId AS driver_id, arg_min(points, driverPerfKeyId) AS published_points
  FROM ({FEED_DRIVER_STANDING_ROWS_SQL}) WHERE list_index = 0 GROUP BY ALL
),
comp AS (
  SELECT series, season, driverId AS driver_id, CAST(sum({q.sql_decimal('points')}) AS DOUBLE) AS computed_points
  FROM ({FEED_RESULT_ROWS_SQL}) GROUP BY ALL
)
SELECT coalesce(pub.series, comp.series) AS series, coalesce(pub.season, comp.season) AS season,
  coalesce(pub.driver_id, comp.driver_id) AS driver_id, published_points, computed_points,
  published_points - computed_points AS diff
FROM pub FULL OUTER JOIN comp ON pub.series = comp.series AND pub.season = comp.season
  AND pub.driver_id = comp.driver_id
"""


# ---- merging the feed into landed results -----------------------------------

UPSERT_COLUMNS = ["series", "season", "round", "driverId", "raceResultId", "position", "points", "status", "load_ts"]


def upsert_results(landed: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming result rows into the current landed rows by race entry.

    An incoming row replaces the landed one only when its load_ts is later;
    on equal load_ts the landed row stays. Unmatched rows of both sides are
    kept. The merge is a union and one grouped pick, so applying it again to
    its own output with the same incoming rows changes nothing. All landed
    columns are kept, so the merged table serves wherever the landed one does.
    """
    target = landed.select(*LANDED_RESULT_COLUMNS).withColumn("_incoming", F.lit(0))
    source = incoming.select(*LANDED_RESULT_COLUMNS).withColumn("_incoming", F.lit(1))
    both = target.unionByName(source)
    merged = latest_per_key(both, ["series", "season", "round", "driverId"], "load_ts", ["_incoming", "raceResultId", "status"])
    return merged.select(*LANDED_RESULT_COLUMNS)


def upsert_feed_results_job(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Feed results merged into the landed results table.

    A table at `landed_path` has a folder per series and season, since ingests replace
    single ones there. A new table of this run's own has one per season: every series
    adds folders otherwise, which take far longer to write than their few rows.
    """
    incoming = flatten.flatten_race_results(read_feed(spark, root))
    merged = upsert_results(read_landed(spark, root, RACE_RESULT), incoming)
    if landed_path:
        return land(merged, "race_result_merged", landed_path).select(*UPSERT_COLUMNS)
    path = run_folder(f"{warehouse_dir(spark)}/landed", "race_result_merged")
    sink_parquet_partitioned(merged, path, ["season"])
    return spark.read.schema(merged.schema).parquet(path).select(*UPSERT_COLUMNS)


UPSERT_FEED_RESULTS_SQL = f"""
WITH t AS (SELECT {', '.join(UPSERT_COLUMNS)}, 0 AS inc FROM ({q.CURRENT_RESULTS})),
s AS (SELECT {', '.join(UPSERT_COLUMNS)}, 1 AS inc FROM ({FEED_RESULT_ROWS_SQL})),
u AS (SELECT * FROM t UNION ALL SELECT * FROM s)
SELECT {', '.join(UPSERT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY series, season, round, driverId
                               ORDER BY load_ts DESC, inc, raceResultId, status) AS rn FROM u
) WHERE rn = 1
"""
