"""Totals for every drill-down of the dashboard, and drivers compared at equal age."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import is_podium, parse_date, parse_decimal, parse_int
from pitwall.operators.current import current_results, latest_per_key
from pitwall.operators.ratings import ROUND_KEY, placed_results

CUBE = ["series", "season", "circuit_id", "constructor_id"]
#: Results that one task of the cube takes. Each becomes a row for every combination of columns, so this bounds the task's memory.
CUBE_ROWS = 25_000


def dashboard_cube(race_result: DataFrame, race_schedule: DataFrame) -> DataFrame:
    """Totals of results for each combination of series, season, circuit and team, and of any of them.

    `grouped_by` names the columns that a row is for; the others are NULL. The first
    result of a race, and of a team in a race, is marked beforehand. Races are then
    plain sums of marks. A driver's results lie in one task, which adds them up for
    each combination first, so drivers are counted without moving them again. The
    number of tasks grows with the results.
    """
    results = current_results(race_result, ["constructorId", "position", "points"]).select(
        *ROUND_KEY, F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        parse_int("position").alias("position"), parse_decimal("points").alias("points"),
    )
    circuits = latest_per_key(race_schedule, ROUND_KEY, "load_ts", ["raceScheduleId"], ["circuitId"]).select(*ROUND_KEY, F.col("circuitId").alias("circuit_id"))
    results = results.join(circuits, ROUND_KEY, "left").fillna("unknown", ["circuit_id"])
    in_race = Window.partitionBy(*ROUND_KEY).orderBy("constructor_id", "driver_id")
    team = F.lag(F.struct("constructor_id")).over(in_race)
    marked = results.withColumns({
        "first_of_race": (F.row_number().over(in_race) == 1).cast("int"),
        "first_of_team": (team.isNull() | ~team.eqNullSafe(F.struct("constructor_id"))).cast("int"),
    })
    spark = race_result.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, race_result.count() // CUBE_ROWS + 1)
    # Several groups of drivers for each task, so that tasks get about equal shares.
    groups = marked.withColumn("drivers", F.pmod(F.hash("driver_id"), F.lit(8 * tasks))).repartition(tasks, "drivers")
    subsets = [[c for c in CUBE if c in chosen] for n in range(len(CUBE) + 1) for chosen in itertools.combinations(CUBE, n)]
    combinations = F.inline(F.array(*[F.struct(
        F.lit(",".join(subset)).alias("grouped_by"),
        *[(F.col(c) if c in subset else F.lit(None).cast(marked.schema[c].dataType)).alias(c) for c in CUBE],
        F.col("first_of_team" if "constructor_id" in subset else "first_of_race").alias("races"),
    ) for subset in subsets]))
    keys, sums = ["grouped_by", *CUBE], ["entries", "races", "wins", "podiums", "points", "positions", "placed"]
    rows = groups.select(
        "drivers", "driver_id", F.lit(1).alias("entries"), (F.col("position") == 1).cast("int").alias("wins"),
        is_podium(F.col("position")).cast("int").alias("podiums"), "points", F.col("position").alias("positions"),
        F.col("position").isNotNull().cast("int").alias("placed"), combinations,
    )
    per_driver = rows.groupBy("drivers", "driver_id", *keys).agg(*[F.sum(c).alias(c) for c in sums])
    per_group = per_driver.groupBy("drivers", *keys).agg(F.count("driver_id").alias("n_drivers"), *[F.sum(c).alias(c) for c in sums])
    totals = per_group.repartition(tasks, *keys).groupBy(*keys).agg(F.sum("n_drivers").alias("drivers"), *[F.sum(c).alias(c) for c in sums])
    return totals.select(
        *keys, "entries", "races", "drivers", F.coalesce("wins", F.lit(0)).alias("wins"), F.coalesce("podiums", F.lit(0)).alias("podiums"),
        F.col("points").cast("double").alias("points"), F.try_divide("positions", "placed").alias("avg_finish"),
    )


def driver_age_benchmarks(race_result: DataFrame, driver_roster: DataFrame) -> DataFrame:
    """Share of rivals beaten by each driver at each age, and its percentile among all drivers at that age.

    A driver has one birth date over all series and seasons, the one loaded last.
    Results without a date or birth date count as rivals only. For percentiles,
    drivers with equal scores are counted before ages are looked at as a whole.
    """
    race = Window.partitionBy(*ROUND_KEY)
    shares = placed_results(race_result, ["date"]).select(
        "driver_id", parse_date("date").alias("day"), (F.count(F.lit(1)).over(race) - 1).alias("rivals"),
        (F.rank().over(race.orderBy(F.desc("position"))) - 1).alias("beaten"),
    )
    born = latest_per_key(driver_roster.where("dateOfBirth is not null"), ["driverId"], "load_ts", ["dateOfBirth"], ["dateOfBirth"])
    born = born.select(F.col("driverId").alias("driver_id"), F.col("dateOfBirth").alias("born"))
    before = F.struct(F.month("day"), F.day("day")) < F.struct(F.month("born"), F.day("born"))
    ages = shares.where("day is not null").join(born, "driver_id").groupBy(
        "driver_id", (F.year("day") - F.year("born") - before.cast("int")).alias("age")
    ).agg(F.count(F.lit(1)).alias("races"), F.sum("rivals").alias("rivals"), F.sum("beaten").alias("beaten"))
    ages = ages.withColumn("score", F.try_divide("beaten", "rivals"))
    scores = ages.where("score is not null").groupBy("age", "score").agg(F.count(F.lit(1)).alias("equal"))
    age = Window.partitionBy("age")
    lower = F.sum("equal").over(age.orderBy("score")) - F.col("equal")
    others = F.sum("equal").over(age) - 1
    scores = scores.select("age", "score", F.try_divide(100 * (lower + (F.col("equal") - 1) / 2), others).alias("percentile"))
    return ages.join(scores, ["age", "score"], "left").select("driver_id", "age", "races", "rivals", "beaten", "score", "percentile")
