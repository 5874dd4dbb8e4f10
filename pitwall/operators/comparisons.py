"""Benchmarks of drivers, teams and strategies from current results.

Each report reduces every landed table to its current rows first, and joins
on the whole race entry or on race and team, so a group is never larger than
one race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import is_finished_any_case, is_podium, normal_status, parse_decimal, parse_int, time_to_seconds
from pitwall.operators.current import RESULT_KEY, current_results, latest_per_key

ROUND_KEY = ["series", "season", "round"]


def current_qualifying(qualifying: DataFrame, columns: list[str]) -> DataFrame:
    """Current qualifying row per (series, season, round, driverId)."""
    return latest_per_key(qualifying, RESULT_KEY, "load_ts", ["qualifyingResultId"], columns)


def teammate_head_to_head(race_result: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Every two drivers who shared a team in a season, compared over the rounds they shared in it.

    A driver is ahead in a round with the smaller position; rounds where one has
    none, or both the same, count for neither. Missing points count as 0.
    """
    results = current_results(race_result, ["constructorId", "position", "points"]).select(
        *RESULT_KEY, "constructorId", parse_int("position").alias("position"), F.coalesce(parse_decimal("points"), F.lit(0)).alias("points")
    )
    grid = current_qualifying(qualifying, ["position"]).select(*RESULT_KEY, parse_int("position").alias("qualified"))
    entries = results.join(grid, RESULT_KEY, "left")
    team = [*ROUND_KEY, "constructorId"]
    sides = [
        entries.select(*team, *[F.col(c).alias(f"{side}_{c}") for c in ("driverId", "position", "qualified", "points")]) for side in "ab"
    ]
    pairs = sides[0].join(sides[1], team).where("a_driverId < b_driverId")
    return pairs.groupBy("series", "season", F.col("constructorId").alias("constructor_id"), F.col("a_driverId").alias("driver_a"), F.col("b_driverId").alias("driver_b")).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("a_position") < F.col("b_position")).alias("a_ahead"),
        F.count_if(F.col("b_position") < F.col("a_position")).alias("b_ahead"),
        F.count_if(F.col("a_qualified") < F.col("b_qualified")).alias("a_qualified_ahead"),
        F.count_if(F.col("b_qualified") < F.col("a_qualified")).alias("b_qualified_ahead"),
        F.sum("a_points").cast("double").alias("a_points"), F.sum("b_points").cast("double").alias("b_points"),
    )


def qualifying_gap(race_result: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Per team and season: mean grid slot, finish and places gained, and how far its best laps were off the fastest.

    Means of places take results with a position and a grid slot; a start from the
    pit lane has none. The gap is in percent of the round's fastest qualifying lap.
    """
    grid, position = parse_int("grid"), parse_int("position")
    both = (grid > 0) & position.isNotNull()
    results = current_results(race_result, ["constructorId", "grid", "position"]).select(
        *RESULT_KEY, "constructorId", F.when(both, grid).alias("grid"), F.when(both, position).alias("position")
    )
    laps = [F.col(f"_{q}") for q in ("q1", "q2", "q3")]
    times = current_qualifying(qualifying, ["q1", "q2", "q3"]).select(*RESULT_KEY, *[time_to_seconds(q).alias(f"_{q}") for q in ("q1", "q2", "q3")])
    times = times.select(*RESULT_KEY, F.least(*laps).alias("lap"))
    fastest = times.groupBy(*ROUND_KEY).agg(F.min("lap").alias("fastest"))
    entries = results.join(times, RESULT_KEY, "left").join(fastest, ROUND_KEY, "left")
    return entries.groupBy("series", "season", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("entries"), F.avg("grid").alias("avg_grid"), F.avg("position").alias("avg_finish"),
        F.avg(F.col("grid") - F.col("position")).alias("avg_gained"),
        F.avg((F.try_divide("lap", "fastest") - 1) * 100).alias("avg_gap_percent"),
    )


def pit_strategy_outcomes(race_result: DataFrame, pit_stop: DataFrame, race_schedule: DataFrame) -> DataFrame:
    """Per series, circuit and number of stops: how many finished, on the podium, and how far up.

    Only finishers of scheduled races count; a start from the pit lane gains no places.
    """
    grid, position = parse_int("grid"), parse_int("position")
    finishers = current_results(race_result, ["grid", "position", "status"]).where(position.isNotNull() & is_finished_any_case("status"))
    finishers = finishers.select(*RESULT_KEY, position.alias("position"), F.when(grid > 0, grid - position).alias("gained"))
    stops = pit_stop.select(*RESULT_KEY, "stop").distinct().groupBy(*RESULT_KEY).agg(F.count("stop").cast("int").alias("stops"))
    races = latest_per_key(race_schedule, ROUND_KEY, "load_ts", ["raceScheduleId"], ["circuitId"]).select(*ROUND_KEY, F.col("circuitId").alias("circuit_id"))
    entries = finishers.join(stops, RESULT_KEY, "left").join(races, ROUND_KEY)
    return entries.groupBy("series", "circuit_id", F.coalesce("stops", F.lit(0)).alias("stops")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(is_podium(F.col("position"))).alias("podiums"),
        F.avg("position").alias("avg_finish"), F.avg("gained").alias("avg_gained"),
    )


ENTRY = [*RESULT_KEY, "constructorId"]


def result_corrections(race_result: DataFrame, fetched: DataFrame) -> DataFrame:
    """One row for each later version of a race entry that changed its position, points or status.

    `fetched` has the entries of every fetched document. Versions are ordered by
    load_ts; of several with the same one, the landed row of smallest id counts, else
    the first of the smallest document.
    """
    values = ["position", "points", "status"]
    landed = race_result.select(*ENTRY, "load_ts", *values, F.lit(0).alias("_source"), F.col("raceResultId").cast("bigint").alias("_id"), F.lit(0).alias("_place"))
    later = fetched.select(*ENTRY, "load_ts", *values, F.lit(1).alias("_source"), F.col("doc_id").cast("bigint").alias("_id"), F.col("place").alias("_place"))
    versions = landed.union(later).groupBy(*ENTRY, "load_ts").agg(
        F.min_by(F.struct(*values), F.struct("_source", "_id", "_place", *values)).alias("new")
    )
    typed = versions.select(
        *ENTRY, "load_ts", F.struct(parse_int("new.position").alias("position"), parse_decimal("new.points").cast("double").alias("points"), "new.status").alias("new")
    )
    changes = typed.withColumn("old", F.lag("new").over(Window.partitionBy(*ENTRY).orderBy("load_ts"))).where("old is not null")
    same = F.lit(True)
    for c in ("position", "points"):
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    same = same & normal_status("old.status").eqNullSafe(normal_status("new.status"))
    return changes.where(~same).select(
        "series", "season", "round", F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"), F.col("load_ts").alias("changed_at"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in values for side in ("old", "new")],
    )
