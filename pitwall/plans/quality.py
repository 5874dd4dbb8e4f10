"""Jobs that run the data checks over the core tables, with check SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import flatten, marts, quality, staging, warehouse
from pitwall.operators.current import current_results
from pitwall.plans import sqltext as q
from pitwall.session import run_folder, warehouse_dir
from pitwall.sources.landed import (
    CONSTRUCTOR_ROSTER,
    DRIVER_ROSTER,
    FEED_DOCUMENT,
    PIT_STOP,
    RACE_RESULT,
    read_landed,
)


#: Landed columns that decide keys, current rows or what is checked.
CHECKED_COLUMNS = {
    RACE_RESULT: {"series", "season", "round", "driverId", "constructorId", "raceResultId", "raceName", "status", "load_ts"},
    DRIVER_ROSTER: {"series", "season", "driverId", "driverKeyId", "dateOfBirth", "load_ts"},
    CONSTRUCTOR_ROSTER: {"series", "season", "constructorId", "constructorKeyId", "load_ts"},
    PIT_STOP: {"series", "season", "round", "driverId", "stop", "pitstopId", "load_ts"},
}


def _read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table whose other columns are NULL, so that they are neither read nor moved."""
    table = read_landed(spark, root, name)
    keep = CHECKED_COLUMNS[name]
    return table.select(*[f.name if f.name in keep else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema])


def core_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five core tables, built lazily from the landed tables. Columns that no check reads are NULL."""
    drivers = warehouse.dim_driver(_read_checked(spark, root, DRIVER_ROSTER))
    teams = warehouse.dim_constructors(_read_checked(spark, root, CONSTRUCTOR_ROSTER))
    stops = warehouse.dim_pitstop(_read_checked(spark, root, PIT_STOP))
    results = warehouse.dim_race_result(warehouse.typed_current_results(_read_checked(spark, root, RACE_RESULT)), drivers, teams)
    return {
        "dim_driver": drivers,
        "dim_constructors": teams,
        "dim_pitstop": stops,
        "dim_race_result": results,
        "fct_race_data": warehouse.fct_race_data(results, stops),
    }


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every declared not-null column of the core tables, from one pass over each dimension."""
    suite = quality_suite_job(spark, root)
    return suite.where(F.col("check") == "not_null").select("table_name", "column_name", "failures")


def _nn(table: str, sql: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures "
        f"FROM ({sql})"
        for c in cols
    )


_CORE_SQL = {
    "dim_race_result": q.DIM_RACE_RESULT,
    "dim_driver": q.DIM_DRIVER,
    "dim_constructors": q.DIM_CONSTRUCTORS,
    "dim_pitstop": q.DIM_PITSTOP,
    "fct_race_data": q.FCT_RACE_DATA,
}

CHECK_NOT_NULL_SQL = " UNION ALL ".join(_nn(t, _CORE_SQL[t], c) for t, c in quality.NOT_NULL_COLUMNS.items())


def check_unique_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate key values that occur more than once."""
    tables = core_tables(spark, root)
    parts = [quality.check_unique(tables[t], t, c) for t, c in quality.UNIQUE_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {c} AS key_value, count(*) AS n FROM ({_CORE_SQL[t]}) WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) > 1"
    for t, c in quality.UNIQUE_KEYS.items()
)


def _orphans(spark: SparkSession, root: str) -> DataFrame:
    cur = current_results(read_landed(spark, root, RACE_RESULT), ["constructorId"])
    return quality.result_orphans(
        cur, read_landed(spark, root, DRIVER_ROSTER), read_landed(spark, root, CONSTRUCTOR_ROSTER)
    )


def check_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    """Current results whose driver or team has no roster row that season."""
    return _orphans(spark, root)


CHECK_RELATIONSHIPS_SQL = f"""
SELECT 'driver' AS kind, series, season, round, driverId AS driver_id, driverId AS orphan_id FROM ({q.CURRENT_RESULTS}) r
WHERE driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM driver_roster d WHERE d.series = r.series
      AND d.season = r.season AND d.driverId = r.driverId)
UNION ALL
SELECT 'constructor', series, season, round, driverId, constructorId FROM ({q.CURRENT_RESULTS}) r
WHERE constructorId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM constructor_roster c WHERE c.series = r.series
      AND c.season = r.season AND c.constructorId = r.constructorId)
"""


def quality_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """One failure count per declared check; passing checks report 0.

    Computed from one aggregation per dimension (see
    `quality.suite_from_dimensions`) rather than one pass per check.
    """
    t = core_tables(spark, root)
    return quality.suite_from_dimensions(t["dim_driver"], t["dim_constructors"], t["dim_pitstop"], t["dim_race_result"])


QUALITY_SUITE_SQL = f"""
SELECT table_name, column_name, 'not_null' AS "check", failures FROM ({CHECK_NOT_NULL_SQL})
UNION ALL
SELECT t.table_name, t.column_name, 'unique', (SELECT count(*) FROM ({CHECK_UNIQUE_KEYS_SQL}) u
                                               WHERE u.table_name = t.table_name)
FROM (VALUES {', '.join(f"('{t}', '{c}')" for t, c in quality.UNIQUE_KEYS.items())}) t(table_name, column_name)
UNION ALL
SELECT 'dim_race_result', k.column_name, 'relationships',
  (SELECT count(*) FROM ({CHECK_RELATIONSHIPS_SQL}) o WHERE o.kind = k.kind)
FROM (VALUES ('driver', 'driver_sk'), ('constructor', 'constructor_sk')) k(kind, column_name)
"""


def quarantine_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Split landed results into valid rows and a quarantine with reasons.

    Both parts are written under the warehouse (`results_valid`,
    `results_quarantine`); the quarantine is returned.
    """
    checked = quality.result_typing_failures(read_landed(spark, root, RACE_RESULT))
    base = run_folder(f"{warehouse_dir(spark)}/quarantine", "race_result")
    checked.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{base}/results_valid")
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "raceResultId", "series", "season", "round", "driverId", "reason"
    )
    bad.write.parquet(f"{base}/results_quarantine")
    return spark.read.parquet(f"{base}/results_quarantine")


QUARANTINE_RESULTS_SQL = f"""
SELECT raceResultId, series, season, round, driverId, reason FROM (
  SELECT *, CASE
    WHEN {q.sql_date('date')} IS NULL THEN 'bad_date'
    WHEN coalesce({q.sql_int('grid')} < 0, true) THEN 'bad_grid'
    WHEN coalesce({q.sql_decimal('points')} < 0, true) THEN 'bad_points'
    WHEN coalesce({q.sql_int('laps')} < 0, true) THEN 'bad_laps'
    WHEN NOT (coalesce(trim(position) = 'N/A', false) OR coalesce({q.sql_int('position')} > 0, false)) THEN 'bad_position'
  END AS reason FROM race_result
) WHERE reason IS NOT NULL
"""


# Not-null declarations of the staging views and the reports.
DECLARED_NOT_NULL = {
    "stg_race_result": ["race_resultid", "driver_id"],
    "stg_pitstop": ["pitstop_id", "driver_id"],
    "stg_driver": ["driver_keyid", "driver_id"],
    "stg_driver_performance": ["circuit_perf_keyid", "driver_id"],
    "stg_constructors": ["constructor_keyid", "constructor_id"],
    "stg_constructor_performance": ["constructor_perf_keyid", "constructor_id"],
    "stg_circuits": ["circuit_keyid", "circuit_id"],
    "driver_standings": ["driver_id"],
    "constructor_standings": ["constructor_id"],
    "pitstop_performance": ["season", "round", "constructor_name"],
}


def declared_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The staging views and reports the declarations cover, built lazily."""
    rr = read_landed(spark, root, RACE_RESULT)
    docs = read_landed(spark, root, FEED_DOCUMENT)
    return {
        "stg_race_result": staging.stage_race_results(rr),
        "stg_pitstop": staging.stage_pit_stops(read_landed(spark, root, PIT_STOP)),
        "stg_driver": staging.stage_drivers(read_landed(spark, root, DRIVER_ROSTER)),
        "stg_driver_performance": staging.stage_driver_standings(flatten.flatten_driver_standings(docs)),
        "stg_constructors": staging.stage_constructors(read_landed(spark, root, CONSTRUCTOR_ROSTER)),
        "stg_constructor_performance": staging.stage_constructor_standings(
            flatten.flatten_constructor_standings(docs)
        ),
        "stg_circuits": staging.stage_circuits(flatten.flatten_circuits(docs)),
        "driver_standings": marts.driver_standings(rr, warehouse.dim_driver(read_landed(spark, root, DRIVER_ROSTER))),
        "constructor_standings": marts.constructor_standings(
            rr, warehouse.dim_constructors(read_landed(spark, root, CONSTRUCTOR_ROSTER))
        ),
        "pitstop_performance": marts.pitstop_performance(rr, read_landed(spark, root, PIT_STOP)),
    }


def declared_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every declared not-null column of staging and reports.

    One aggregation per table; every declared check is reported, passing
    ones with 0.
    """
    tables = declared_tables(spark, root)
    parts = [
        quality.check_not_null(tables[t], t, cols).withColumn("check", F.lit("not_null"))
        for t, cols in DECLARED_NOT_NULL.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "check", "failures")


def _declared_sql() -> str:
    from pitwall.plans import core, feed
    from pitwall.plans import marts as marts_sql

    sources = {
        "stg_race_result": core.STAGE_RACE_RESULTS_SQL,
        "stg_pitstop": core.STAGE_PIT_STOPS_SQL,
        "stg_driver": core.STAGE_DRIVERS_SQL,
        "stg_driver_performance": feed.STAGE_DRIVER_STANDINGS_SQL,
        "stg_constructors": core.STAGE_CONSTRUCTORS_SQL,
        "stg_constructor_performance": feed.STAGE_CONSTRUCTOR_STANDINGS_SQL,
        "stg_circuits": feed.STAGE_CIRCUITS_SQL,
        "driver_standings": marts_sql.DRIVER_STANDINGS_SQL,
        "constructor_standings": marts_sql.CONSTRUCTOR_STANDINGS_SQL,
        "pitstop_performance": marts_sql.PITSTOP_PERFORMANCE_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS \"check\", "
        f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM ({sources[t]})"
        for t, cols in DECLARED_NOT_NULL.items()
        for c in cols
    )


DECLARED_CHECKS_SQL = _declared_sql()
