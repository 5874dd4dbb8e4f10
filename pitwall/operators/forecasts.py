"""What was known before each race, and who could still win a championship after it."""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import parse_date, parse_decimal, parse_int
from pitwall.operators.current import MICROS_PER_DAY, RESULT_KEY, current_results, epoch_micros, latest_per_key

RACE = ["series", "season", "round"]
#: Entries close at 10:00 on race day; only rows that landed earlier are known.
CLOSING = 10 * 3_600_000_000
RECENT = 5
FOREVER = 1 << 30
#: Rests of a season to draw if there are more: an estimate then lies within 0.03 of the exact chance, six standard errors away.
DRAWS = 10_000


def _first_day_after(micros: Column) -> Column:
    """The first day, counted from 1970-01-01, whose closing time is later than `micros`."""
    return (F.floor((micros - F.lit(CLOSING)) / F.lit(MICROS_PER_DAY)) + 1).cast("int")


def _versions(df: DataFrame, then_smallest: list[str], columns: list[str]) -> DataFrame:
    """Rows per race entry that were the latest at some closing time, with the first such day in `since`."""
    landed = df.withColumn("since", _first_day_after(epoch_micros(df, "load_ts")))
    return latest_per_key(landed, [*RESULT_KEY, "since"], "load_ts", then_smallest, columns)


def _mean(positions: Column) -> Column:
    total = F.aggregate(positions, F.lit(0).cast("long"), lambda a, p: a + p)
    return F.when(F.size(positions) > 0, total / F.size(positions))


def _known_on(rows: Column, day: Column, *conditions) -> Column:
    """Positions among `rows` that were known on `day`, in the order of `rows`."""
    rows = F.filter(rows, lambda r: (r.since <= day) & (day < r.until) & r.position.isNotNull())
    for holds in conditions:
        rows = F.filter(rows, holds)
    return F.transform(rows, lambda r: r.position)


def race_prediction_features(race_result: DataFrame, race_schedule: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per current race entry: its finish, and what was known at 10:00 on race day.

    Later corrections of earlier races are left out until they land, so a model
    trained on these rows sees what it will see in use. Entries of races without
    a day in the schedule are left out. A team's season and a driver's career are
    each gathered in one row, whose size the racing calendar bounds.

    Results move three times: to pick their versions, to meet the rest of their
    season, and to meet the rest of their driver's career.
    """
    days = latest_per_key(race_schedule.dropna(subset=RACE), RACE, "load_ts", ["raceScheduleId"], ["raceDate", "circuitId"]).select(
        *RACE, F.unix_date(parse_date("raceDate")).alias("day"), F.col("circuitId").alias("circuit")
    ).where("day is not null")
    calendars = days.groupBy("series", "season").agg(
        F.map_from_entries(F.collect_list(F.struct("round", F.struct("day", "circuit")))).alias("calendar")
    )
    results = _versions(race_result, ["raceResultId", "status"], ["constructorId", "position"]).select(
        *RESULT_KEY, "since", F.lit(False).alias("qualifying"), parse_int("position").alias("position"), F.col("constructorId").alias("constructor_id")
    )
    grid = _versions(qualifying.dropna(subset=RESULT_KEY), ["qualifyingResultId"], ["position"]).select(
        *RESULT_KEY, "since", F.lit(True).alias("qualifying"), parse_int("position").alias("position"), F.lit(None).cast("string").alias("constructor_id")
    )
    # Partitioned by season, rows meet their calendar, qualifying and team without moving again.
    rows = results.union(grid).repartition("series", "season").join(calendars, ["series", "season"])
    rows = rows.withColumn("_race", F.try_element_at("calendar", F.col("round"))).where("_race is not null").select(
        *RESULT_KEY, "since", "qualifying", "position", "constructor_id", "_race.*"
    )
    following = F.lead("since").over(Window.partitionBy(*RESULT_KEY, "qualifying").orderBy("since"))
    rows = rows.withColumn("until", F.coalesce(following, F.lit(FOREVER)))
    early = F.when(F.col("qualifying") & (F.col("since") <= F.col("day")), F.struct("since", "position"))
    rows = rows.withColumn("qualifying_position", F.max(early).over(Window.partitionBy(*RESULT_KEY))["position"]).where("not qualifying")

    # A result counts from the day after its race; one without a landing time never does.
    rows = rows.withColumn("since", F.when(F.col("since").isNotNull(), F.greatest("since", F.col("day") + 1)))
    current = F.col("until") == FOREVER
    rows = rows.where(current | (F.col("since") < F.col("until")))
    team = F.collect_list(F.struct("position", "since", "until")).over(Window.partitionBy("series", "season", "constructor_id"))
    rows = rows.withColumn("_team", team).withColumn(
        "team_finish", F.when(current & F.col("constructor_id").isNotNull(), _mean(_known_on(F.col("_team"), F.col("day"))))
    )

    # Entries without a driver have no career in common.
    unnamed = F.when(F.col("driverId").isNull(), F.struct(*RACE)).alias("_unnamed")
    entry = F.when(current, F.struct("constructor_id", "qualifying_position", "team_finish")).alias("entry")
    careers = rows.groupBy("driverId", unnamed).agg(
        F.sort_array(F.collect_list(F.struct("day", *RACE, "circuit", "position", "since", "until", entry)), asc=False).alias("known")
    )
    known = F.col("known")
    return careers.select(F.col("driverId").alias("driver_id"), F.inline(F.transform(F.filter(known, lambda r: r.entry.isNotNull()), lambda e: F.struct(
        *(e[c].alias(c) for c in RACE), e.entry.constructor_id.alias("constructor_id"), e.position.alias("finish"),
        e.entry.qualifying_position.alias("qualifying_position"),
        F.size(F.filter(known, lambda r: (r.since <= e.day) & (e.day < r.until))).cast("long").alias("starts"),
        _mean(F.slice(_known_on(known, e.day), 1, RECENT)).alias("recent_finish"),
        _mean(_known_on(known, e.day, lambda r: r.circuit == e.circuit)).alias("circuit_finish"),
        e.entry.team_finish.alias("team_finish"),
    )))).select(
        *RACE, "driver_id", "constructor_id", "finish", "qualifying_position", "starts", "recent_finish", "circuit_finish", "team_finish"
    )


@functools.lru_cache(maxsize=256)
def _rests(rounds: int, left: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each of `rounds` rounds is repeated in the `left` later ones, and how likely each such rest is.

    All rests are listed if there are at most DRAWS, else as many are drawn. They are the same for every season.
    """
    if math.comb(rounds + left - 1, left) > DRAWS:
        drawn = np.random.default_rng(rounds * 1000 + left).multinomial(left, np.full(rounds, 1 / rounds), size=DRAWS)
        return drawn.astype(float), np.full(DRAWS, 1 / DRAWS)
    picks = np.array(list(itertools.combinations_with_replacement(range(rounds), left)), dtype=int)
    counts = np.zeros((len(picks), rounds))
    np.add.at(counts, (np.arange(len(picks))[:, None], picks), 1)
    orders = np.append(0, np.log(np.arange(1, left + 1)).cumsum())
    likely = np.exp(orders[left] - orders[counts.astype(int)].sum(axis=1) - left * math.log(rounds))
    return counts, likely / likely.sum()


def _chances(points: np.ndarray, left: int) -> np.ndarray:
    """Each driver's chance to end with most points if `left` more rounds repeat rows of `points` (round, driver)."""
    total = points.sum(axis=0)
    # Who stays behind the leader even if every later round repeats their best one against the leader has no chance.
    leader = total.argmax()
    able = total - total[leader] + left * (points - points[:, [leader]]).max(axis=0) >= 0
    counts, likely = _rests(len(points), left)
    chances, step = np.zeros(len(total)), max(1, (1 << 20) // able.sum())
    for i in range(0, len(counts), step):
        final = total[able] + counts[i : i + step] @ points[:, able]
        best = final == final.max(axis=1, keepdims=True)
        chances[able] += (likely[i : i + step] / best.sum(axis=1)) @ best
    return chances


def _season_chances(season: pd.DataFrame) -> pd.DataFrame:
    """Chances after every round of one season, from rows (series, season, round, driverId, micropoints)."""
    numbers, at = np.unique(season["round"].to_numpy(), return_inverse=True)
    codes, drivers = pd.factorize(season["driverId"])
    # Whole millionths of a point stay exact in doubles, so level drivers are found level.
    points, raced = np.zeros((len(numbers), len(drivers))), np.zeros((len(numbers), len(drivers)), dtype=bool)
    points[at, codes], raced[at, codes] = season["micropoints"], True
    raced = np.logical_or.accumulate(raced)
    rounds, who = np.nonzero(raced)
    return pd.DataFrame({
        "series": season["series"].iloc[0], "season": season["season"].iloc[0], "round": numbers[rounds], "driver_id": drivers.to_numpy()[who],
        "total_points": points.cumsum(axis=0)[raced] / 1e6,
        "title_chance": np.concatenate([_chances(points[: i + 1, here], len(numbers) - i - 1) for i, here in enumerate(raced)]),
    })


def title_chances(race_result: DataFrame) -> DataFrame:
    """Each driver's points and chance to become champion after every round of a season.

    Later rounds are taken to repeat earlier ones, drawn at random with all
    drivers' points together; drivers level on top share the title. Reruns give
    the same figures. Results without a series, season, round or driver are left out.
    """
    points = (F.coalesce(parse_decimal("points"), F.lit(0)) * 1_000_000).cast("long")
    current = current_results(race_result.dropna(subset=RESULT_KEY), ["points"]).select(*RESULT_KEY, points.alias("micropoints"))
    return current.groupBy("series", "season").applyInPandas(
        _season_chances, "series string, season int, round int, driver_id string, total_points double, title_chance double"
    )
