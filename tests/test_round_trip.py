"""Flattening undoes nesting: landed results nested into feed documents and back.

Documents are built from the current landed results of the smallest table set:
one results document per round; a round whose rows carry more than one race
name or date (dirty rows) becomes several races in it, each with its entries
in raceResultId order. The flattener must return every field the documents
carry unchanged (names travel split, so the joined name is checked elsewhere),
number each season gap-free, and keep entry order within each race.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.current import current_results
from pitwall.operators.flatten import flatten_race_results
from pitwall.sources.landed import read_landed

FIELDS = ["driverId", "raceName", "date", "constructorId", "constructorName", "grid", "position", "points",
          "status", "laps", "time", "fastest_rank", "fastest_lap", "fastest_time", "fastest_speed"]


def _documents(cur):
    entry = F.struct(
        F.col("raceResultId").alias("_order"),
        F.struct(
            F.col("position").alias("position"), F.col("points").alias("points"),
            F.struct(F.col("driverId").alias("driverId")).alias("Driver"),
            F.struct(F.col("constructorId").alias("constructorId"), F.col("constructorName").alias("name"))
            .alias("Constructor"),
            F.col("grid").alias("grid"), F.col("laps").alias("laps"), F.col("status").alias("status"),
            F.struct(F.col("time").alias("time")).alias("Time"),
            F.struct(
                F.col("fastest_rank").alias("rank"), F.col("fastest_lap").alias("lap"),
                F.struct(F.col("fastest_time").alias("time")).alias("Time"),
                F.struct(F.col("fastest_speed").alias("speed")).alias("AverageSpeed"),
            ).alias("FastestLap"),
        ).alias("r"),
    )
    races = cur.groupBy("series", "season", "round", "raceName", "date").agg(
        F.array_sort(F.collect_list(entry)).alias("entries")
    )
    race = F.struct(
        F.col("entries")[0]["_order"].alias("_order"),
        F.struct(
            F.col("raceName").alias("raceName"), F.col("date").alias("date"),
            F.transform("entries", lambda e: e["r"]).alias("Results"),
        ).alias("race"),
    )
    rounds = races.groupBy("series", "season", "round").agg(F.array_sort(F.collect_list(race)).alias("races"))
    body = F.to_json(F.struct(F.struct(F.struct(
        F.transform("races", lambda r: r["race"]).alias("Races")
    ).alias("RaceTable")).alias("MRData")))
    return rounds.select(
        F.xxhash64("series", "season", "round").alias("doc_id"), "series", "season", "round",
        F.lit("results").alias("endpoint"), F.lit(0).alias("page_offset"), F.lit("made-up").alias("request_url"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("http_status"),
        body.alias("body"),
    )


def test_results_round_trip(spark, small_root):
    cur = current_results(read_landed(spark, small_root, "race_result"))
    flat = flatten_race_results(_documents(cur))
    key = ["series", "season", "round"]
    got = sorted(tuple(r) for r in flat.select(*key, *FIELDS).collect())
    want = sorted(tuple(r) for r in cur.select(*key, *FIELDS).collect())
    assert got == want
    per_season = flat.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("n"), F.min("raceResultId").alias("lo"), F.max("raceResultId").alias("hi"),
        F.count_distinct("raceResultId").alias("d"),
    )
    assert per_season.filter("lo != 1 OR hi != n OR d != n").count() == 0
    race = key + ["raceName", "date"]
    landed = cur.select(*race, "driverId", F.col("raceResultId").alias("landed_id"))
    both = flat.join(landed, race + ["driverId"])
    w = Window.partitionBy(*race)
    ranks = both.select(
        F.rank().over(w.orderBy("raceResultId")).alias("a"), F.rank().over(w.orderBy("landed_id")).alias("b")
    )
    assert ranks.filter("a != b").count() == 0
