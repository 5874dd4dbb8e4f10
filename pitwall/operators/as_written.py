"""Reports under id-only join semantics, computed without the row blow-up.

A warehouse that joins results to rosters and stops on the id alone, as the
"as written" reports do, multiplies its counts and points: rosters are
per-season snapshots and stops span a whole career, so every result row meets
every roster row of its driver and team and every stop its driver ever made.
These functions reproduce those numbers exactly while never building the
multiplied rows (eager aggregation, Yan and Larson, VLDB 1995):

* the fact is kept as one row per distinct result with its multiplicity
  `fact_rows = team_keys * driver_keys * max(1, career_stops)`, where
  `team_keys` counts the distinct team surrogate keys of its team id and
  `driver_keys` the distinct (driver key, birth date, nationality) of its
  driver id;
* a report sums `fact_rows * x` instead of `x` over multiplied rows, and the
  final roster join multiplies by the number of roster rows per (id, name).

Every input is aggregated by id before joining, so the work is linear in the
tables rather than in the size of the multiplied fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import (
    contains_or_present,
    exact_ratio,
    is_podium,
    parse_date,
    parse_decimal,
    parse_int,
    plain_micros,
    round_ratio,
)

MICRO = 1_000_000

RESULT_COLUMNS = [
    "series", "season", "round", "race_resultid", "race_name", "driver_id", "driver_name",
    "constructor_id", "constructor_name", "grid", "position", "points_dec", "status", "laps",
    "fastest_rank", "fastest_lap", "fastest_time", "fastest_speed", "race_date",
]


def distinct_results(race_result: DataFrame) -> DataFrame:
    """Landed results typed and de-duplicated over the fact's result columns."""
    return race_result.select(
        "series", "season", "round",
        F.col("raceResultId").alias("race_resultid"),
        F.col("raceName").alias("race_name"),
        F.col("driverId").alias("driver_id"),
        F.col("driverName").alias("driver_name"),
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorName").alias("constructor_name"),
        parse_int("grid").alias("grid"),
        parse_int("position").alias("position"),
        parse_decimal("points").alias("points_dec"),
        "status",
        parse_int("laps").alias("laps"),
        "fastest_rank", "fastest_lap", "fastest_time", "fastest_speed",
        parse_date("date").alias("race_date"),
    ).distinct()


def weighted_fact(race_result: DataFrame, driver_roster: DataFrame, constructor_roster: DataFrame,
                  pit_stop: DataFrame) -> DataFrame:
    """One row per distinct result with the number of literal fact rows it stands for.

    Also carries the driver's career stop statistics (parseable durations in
    microseconds), which the pit-stop report needs.
    """
    res = distinct_results(race_result)
    team_keys = constructor_roster.groupBy(F.col("constructorId").alias("constructor_id")).agg(
        F.count_distinct("constructorKeyId").alias("team_keys")
    )
    driver_keys = driver_roster.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.count_distinct(F.struct("driverKeyId", "dateOfBirth", "nationality")).alias("driver_keys")
    )
    m = plain_micros("duration")
    stops = pit_stop.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("career_stops"),
        F.sum(m).alias("stop_micros"),
        F.count(m).alias("stop_count"),
        F.min(m).alias("stop_min"),
        F.max(m).alias("stop_max"),
    )
    out = (
        res.join(team_keys, "constructor_id", "left")
        .join(driver_keys, "driver_id", "left")
        .join(stops, "driver_id", "left")
    )
    one = F.lit(1).cast("bigint")
    tk = F.coalesce("team_keys", one)
    dk = F.coalesce("driver_keys", one)
    sk = F.greatest(F.coalesce("career_stops", one), one)
    return out.select(
        *RESULT_COLUMNS,
        tk.alias("team_keys"),
        dk.alias("driver_keys"),
        sk.alias("stop_rows"),
        (tk * dk * sk).alias("fact_rows"),
        "stop_micros", "stop_count", "stop_min", "stop_max",
    )


def fct_race_data_as_written(fact: DataFrame) -> DataFrame:
    """The literal fact in factorized form: each distinct result and its fan-out."""
    return fact.select(
        "series", "season", "round", "race_resultid", "race_name", "driver_id", "constructor_id",
        "position", F.col("points_dec").cast("double").alias("points"), "status",
        "team_keys", "driver_keys", "stop_rows", "fact_rows",
    )


def _weighted_sums(fact: DataFrame, keys: list[str]) -> DataFrame:
    w = F.col("fact_rows")
    pos = F.col("position")

    def ws(cond):
        return F.sum(F.when(cond, w).otherwise(0))

    return fact.groupBy(*keys).agg(
        F.sum(w).alias("rows"),
        F.sum(w.cast("decimal(20,0)") * F.col("points_dec")).alias("points_sum"),
        F.sum(w * (F.col("points_dec") * F.lit(MICRO)).cast("bigint")).alias("points_micro"),
        ws(pos == 1).alias("wins"),
        ws(pos == 2).alias("seconds"),
        ws(pos == 3).alias("thirds"),
        ws(is_podium(pos)).alias("podiums"),
    )


def _names(roster: DataFrame, id_col: str, name_col: str, out_id: str, out_name: str) -> DataFrame:
    return roster.groupBy(F.col(id_col).alias(out_id), F.col(name_col).alias(out_name)).agg(
        F.count(F.lit(1)).alias("roster_rows")
    )


def _rank(partition: list[str], order) -> F.Column:
    return F.rank().over(Window.partitionBy(*partition).orderBy(*order)).cast("bigint")


def driver_standings_as_written(fact: DataFrame, driver_roster: DataFrame) -> DataFrame:
    """Driver standings over the literal fact joined to every roster row of the id."""
    sums = _weighted_sums(fact, ["series", "season", "driver_id"])
    names = _names(driver_roster, "driverId", "driverName", "driver_id", "driver_name")
    j = sums.join(names, "driver_id", "inner")
    m = F.col("roster_rows")
    n = F.col("rows") * m
    out = j.select(
        "series", "season", "driver_id", "driver_name",
        n.alias("total_races"),
        (F.col("points_sum") * m).cast("double").alias("total_points"),
        (F.col("wins") * m).alias("wins"),
        (F.col("seconds") * m).alias("second_places"),
        (F.col("thirds") * m).alias("third_places"),
        (F.col("podiums") * m).alias("podium_finishes"),
        round_ratio("wins", "rows", 2, 100).alias("win_percentage"),
        round_ratio("podiums", "rows", 2, 100).alias("podium_percentage"),
        round_ratio("points_micro", F.col("rows") * F.lit(MICRO), 2).alias("avg_points_per_race"),
    )
    part = ["series", "season"]
    return out.select(
        "*",
        _rank(part, [F.desc_nulls_last("wins"), F.desc_nulls_last("podium_finishes"),
                     F.desc_nulls_last("total_points")]).alias("win_rank"),
        _rank(part, [F.desc_nulls_last("total_points")]).alias("points_rank"),
    )


def constructor_standings_as_written(fact: DataFrame, constructor_roster: DataFrame) -> DataFrame:
    """Team standings over the literal fact joined to every roster row of the id."""
    sums = _weighted_sums(fact, ["series", "season", "constructor_id"])
    names = _names(constructor_roster, "constructorId", "constructorName", "constructor_id", "constructor_name")
    j = sums.join(names, "constructor_id", "inner")
    m = F.col("roster_rows")
    out = j.select(
        "series", "season", "constructor_id", "constructor_name",
        (F.col("rows") * m).alias("total_entries"),
        (F.col("points_sum") * m).cast("double").alias("total_points"),
        (F.col("wins") * m).alias("wins"),
        round_ratio("wins", "rows", 2, 100).alias("win_percentage"),
        round_ratio("points_micro", F.col("rows") * F.lit(MICRO), 2).alias("avg_points_per_entry"),
    )
    return out.select("*", _rank(["series", "season"], [F.desc_nulls_last("total_points")]).alias("points_rank"))


def pitstop_performance_as_written(fact: DataFrame) -> DataFrame:
    """The pit-stop report over the literal fact.

    Completed means status contains "Finished" or any position is set. Stop
    means are over every stop of each driver's career, weighted by the
    result's team and driver key variants; a team with no parseable stop
    ranks first on pit efficiency (NULL sorts first ascending).
    """
    w = F.col("fact_rows")
    k = F.col("team_keys") * F.col("driver_keys")
    gained = F.col("grid") - F.col("position")
    completed = F.coalesce(contains_or_present("status", "Finished", "position"), F.lit(False))

    def wsum(x):
        return F.sum(w * x)

    def wcount(x):
        return F.sum(F.when(x.isNotNull(), w).otherwise(0))

    agg = fact.groupBy("series", "season", "round", "race_name", "constructor_name").agg(
        F.count_distinct("driver_id").alias("driver_count"),
        wsum(F.col("grid")).alias("grid_sum"), wcount(F.col("grid")).alias("grid_n"),
        wsum(F.col("position")).alias("pos_sum"), wcount(F.col("position")).alias("pos_n"),
        wsum(gained).alias("gain_sum"), wcount(gained).alias("gain_n"),
        F.sum(F.when(completed, w).otherwise(0)).alias("completed_races"),
        F.sum(w).alias("total_races"),
        F.sum(k * F.col("stop_micros")).alias("pit_micros"),
        F.sum(k * F.col("stop_count")).alias("pit_count"),
        F.min("stop_min").alias("stop_min"),
        F.max("stop_max").alias("stop_max"),
    )
    out = agg.select(
        "series", "season", "round", "race_name", "constructor_name", "driver_count",
        round_ratio("grid_sum", "grid_n", 2).alias("avg_grid_position"),
        round_ratio("pos_sum", "pos_n", 2).alias("avg_finish_position"),
        "completed_races", "total_races",
        round_ratio("completed_races", "total_races", 2, 100).alias("reliability_percentage"),
        round_ratio("gain_sum", "gain_n", 2).alias("avg_positions_gained"),
        round_ratio("pit_micros", F.col("pit_count") * F.lit(MICRO), 3).alias("avg_pit_time"),
        round_ratio("stop_min", F.lit(MICRO), 3).alias("fastest_pit_time"),
        round_ratio("stop_max", F.lit(MICRO), 3).alias("slowest_pit_time"),
        F.when(F.col("pit_count") > 0, exact_ratio("pit_micros", "pit_count")).alias("_pit"),
        exact_ratio("completed_races", "total_races").alias("_rel"),
        exact_ratio("gain_sum", "gain_n").alias("_gain"),
    )
    part = ["series", "season", "round"]
    return out.select(
        "*",
        _rank(part, [F.asc_nulls_first("_pit")]).alias("pit_efficiency_rank"),
        _rank(part, [F.desc_nulls_last("_rel"), F.desc_nulls_last("_gain")]).alias("race_performance_rank"),
    ).drop("_pit", "_rel", "_gain")
