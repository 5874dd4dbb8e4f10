"""Picking the current row of each key.

Landed tables hold repeats and later corrections. The current row of a key is
the one loaded last, with explicit tie-breaks. This is written as a grouped
`min` over whole rows rather than a `row_number` window: the aggregation runs a
partial (map-side) step, so a key repeated millions of times is reduced inside
each input task before the shuffle, and no single task has to sort a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970-01-01 for a timestamp column, time-zone free.

    For TIMESTAMP_NTZ the value is built from its calendar fields, so it is
    strictly increasing whatever the session time zone.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = F.expr(f"date_part('SECOND', `{name}`)")
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (secs * F.lit(1_000_000)).cast("bigint")
    )


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    newest: str,
    then_smallest: list[str] = (),
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per key: latest `newest`, ties by the smallest `then_smallest`, then by the other values.

    Output columns keep the input order. Pass `columns` to carry only those
    (plus the keys and `then_smallest`): the picked row travels as one
    struct, which Catalyst cannot prune, so naming the columns is what keeps
    the Parquet scan and the shuffle to them.
    """
    wanted = df.columns if columns is None else [c for c in df.columns if c in {*keys, *then_smallest, *columns}]
    # A NULL never wins: each ordering value is preceded by its NULL flag,
    # since struct comparison would otherwise rank NULL smallest.
    row = [F.col(newest).isNull().alias("_newest_null"), (-epoch_micros(df, newest)).alias("_newest")]
    for i, c in enumerate(then_smallest):
        row += [F.col(c).isNull().alias(f"_null{i}"), F.col(c)]
    row += [F.col(c) for c in wanted if c not in keys and c not in then_smallest]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*row)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*wanted)


RESULT_KEY = ["series", "season", "round", "driverId"]
STOP_KEY = ["series", "season", "round", "driverId", "stop"]


def current_results(race_result: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current row per race entry (series, season, round, driverId).

    Latest load_ts wins; ties go to the smallest raceResultId, then the
    smallest status text. Exact repeats collapse to one row.
    """
    return latest_per_key(race_result, RESULT_KEY, "load_ts", ["raceResultId", "status"], columns)


def current_stops(pit_stop: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current row per stop (series, season, round, driverId, stop)."""
    return latest_per_key(pit_stop, STOP_KEY, "load_ts", ["pitstopId"], columns)


def current_drivers(driver_roster: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One roster row per (series, season, driverId): latest, then smallest id."""
    return latest_per_key(driver_roster, ["series", "season", "driverId"], "load_ts", ["driverKeyId"], columns)


def current_constructors(constructor_roster: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One roster row per (series, season, constructorId)."""
    return latest_per_key(
        constructor_roster, ["series", "season", "constructorId"], "load_ts", ["constructorKeyId"], columns
    )
