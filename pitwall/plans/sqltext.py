"""Text fragments for the check SQL kept beside each job.

Each job states what it returns a second time as one standard SQL query over
the landed tables (DuckDB dialect). Tests run both and compare. These helpers
spell the shared typing rules once so every query applies them identically.
"""

from __future__ import annotations

INT_RE = "[+-]?[0-9]+"
DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECONDS_RE = r"[0-9]+(\.[0-9]+)?"
MINUTES_RE = r"([0-9]+):([0-9]{1,2}(\.[0-9]+)?)"
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def sql_int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{INT_RE}') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def sql_double(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{DEC_RE}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def sql_decimal(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{DEC_RE}') THEN TRY_CAST(trim({c}) AS DECIMAL(20,6)) END)"


def sql_date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{DATE_RE}') THEN TRY_CAST(trim({c}) AS DATE) END)"


def sql_seconds(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{SECONDS_RE}') THEN CAST(CAST({t} AS DECIMAL(18,6)) AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '{MINUTES_RE}') THEN CAST("
        f"CAST(regexp_extract({t}, '^([0-9]+):', 1) AS DECIMAL(18,6)) * 60 + "
        f"CAST(regexp_extract({t}, ':([0-9.]+)$', 1) AS DECIMAL(18,6)) AS DOUBLE) END)"
    )


def sql_plain_micros(c: str) -> str:
    t = f"trim({c})"
    return f"(CASE WHEN regexp_full_match({t}, '{SECONDS_RE}') THEN CAST(CAST({t} AS DECIMAL(18,6)) * 1000000 AS BIGINT) END)"


def sql_key(*fields: str) -> str:
    parts = ", ".join(f"coalesce(CAST({f} AS VARCHAR), '{NULL_MARKER}')" for f in fields)
    return f"md5(concat_ws('-', {parts}))"


def sql_round_ratio(a: str, b: str, places: int, scale: int = 1) -> str:
    m = 10**places * scale
    aa, bb = f"CAST({a} AS HUGEINT)", f"CAST({b} AS HUGEINT)"
    q = f"((2 * abs({aa}) * {m} + {bb}) // (2 * {bb}))"
    return (
        f"(CASE WHEN {bb} > 0 THEN CAST((CASE WHEN {aa} < 0 THEN -{q} ELSE {q} END) AS DOUBLE) "
        f"/ {float(10**places)} END)"
    )


def sql_ratio(a: str, b: str) -> str:
    return f"(CASE WHEN {b} <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END)"


# Current rows of the landed tables, as CTE bodies.
CURRENT_RESULTS = (
    "SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY series, season, round, driverId "
    "ORDER BY load_ts DESC, raceResultId, status) AS rn_ FROM race_result) WHERE rn_ = 1"
)
CURRENT_STOPS = (
    "SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY series, season, round, driverId, stop "
    "ORDER BY load_ts DESC, pitstopId) AS rn_ FROM pit_stop) WHERE rn_ = 1"
)
CURRENT_DRIVERS = (
    "SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY series, season, driverId "
    "ORDER BY load_ts DESC, driverKeyId) AS rn_ FROM driver_roster) WHERE rn_ = 1"
)
CURRENT_CONSTRUCTORS = (
    "SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY series, season, constructorId "
    "ORDER BY load_ts DESC, constructorKeyId) AS rn_ FROM constructor_roster) WHERE rn_ = 1"
)

DIM_DRIVER = (
    f"SELECT {sql_key('series', 'season', 'driverKeyId', 'dateOfBirth')} AS driver_sk, series, season, "
    f"driverId AS driver_id, driverName AS driver_name, dateOfBirth AS date_of_birth, nationality "
    f"FROM ({CURRENT_DRIVERS})"
)
DIM_CONSTRUCTORS = (
    f"SELECT {sql_key('series', 'season', 'constructorKeyId')} AS constructor_sk, series, season, "
    f"constructorId AS constructor_id, constructorName AS constructor_name, nationality "
    f"FROM ({CURRENT_CONSTRUCTORS})"
)
DIM_PITSTOP = (
    f"SELECT {sql_key('series', 'season', 'pitstopId')} AS pitstop_sk, series, season, pitstopId AS pitstop_id, "
    f"round, raceName AS race_name, {sql_date('date')} AS date, driverId AS driver_id, stop, lap, time, duration "
    f"FROM ({CURRENT_STOPS})"
)
TYPED_CURRENT_RESULTS = (
    f"SELECT {sql_key('series', 'season', 'raceResultId', 'raceName')} AS race_result_sk, series, season, "
    f"raceResultId AS race_resultid, round, raceName AS race_name, driverId AS driver_id, "
    f"driverName AS driver_name, constructorId AS constructor_id, constructorName AS constructor_name, "
    f"{sql_int('grid')} AS grid, {sql_int('position')} AS position, {sql_double('points')} AS points, status, "
    f"{sql_int('laps')} AS laps, {sql_date('date')} AS race_date FROM ({CURRENT_RESULTS})"
)
DIM_RACE_RESULT = (
    "SELECT r.race_result_sk, d.driver_sk, c.constructor_sk, r.series, r.season, r.race_resultid, r.round, "
    "r.race_name, r.driver_id, r.driver_name, r.constructor_id, r.constructor_name, r.grid, r.position, "
    "r.points, r.status, r.laps, r.race_date, d.date_of_birth, d.nationality "
    f"FROM ({TYPED_CURRENT_RESULTS}) r "
    f"LEFT JOIN ({DIM_CONSTRUCTORS}) c ON r.series = c.series AND r.season = c.season "
    "AND r.constructor_id = c.constructor_id "
    f"LEFT JOIN ({DIM_DRIVER}) d ON r.series = d.series AND r.season = d.season AND r.driver_id = d.driver_id"
)
FCT_RACE_DATA = (
    "SELECT r.* EXCLUDE (race_resultid), s.stop, s.time, s.duration "
    f"FROM ({DIM_RACE_RESULT}) r LEFT JOIN ({DIM_PITSTOP}) s ON r.series = s.series AND r.season = s.season "
    "AND r.round = s.round AND r.driver_id = s.driver_id"
)
CURRENT_QUALIFYING = (
    "SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY series, season, round, driverId "
    "ORDER BY load_ts DESC, qualifyingResultId) AS rn_ FROM qualifying_result) WHERE rn_ = 1"
)
