"""Predicting race outcomes from earlier results.

Every current race entry gets features known before the race starts: its
grid slot, the driver's and team's form over their previous races of the
season, the driver's previous season and starts so far. Form windows look
strictly backwards (rows ..-1) and the previous season ends before the
current one starts, so no feature sees the race it predicts.

A logistic regression (Spark ML, trained distributed) estimates each entry's
podium probability; entries are then ranked within their race to give a
predicted finishing order. The model is trained on seasons before a hold-out
season and every entry is scored, with `is_holdout` marking the rows it has
not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import parse_decimal, parse_int
from pitwall.operators.current import current_results
from pitwall.sources.sinks import materialize_table

FORM_RACES = 5
FEATURES = [
    "grid_slot", "drv_avg_finish", "drv_avg_points", "drv_podium_rate", "drv_starts",
    "prev_avg_finish", "prev_avg_points", "team_avg_points", "has_history",
]


def entry_features(race_result: DataFrame, form_races: int = FORM_RACES) -> DataFrame:
    """One row per current entry with pre-race features and the actual outcome.

    Form is taken inside the season (the previous `form_races` races of the
    driver and of the team) plus the driver's previous season as
    a whole. Every window is bounded by a calendar: one driver-season, one
    team-season, one race, or one row per driver-season for the career
    totals, so no task ever sorts a whole career.
    """
    cur = current_results(race_result, ["constructorId", "grid", "position", "points"]).select(
        "series", "season", "round",
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        parse_int("grid").alias("grid"), parse_int("position").alias("position"),
        F.coalesce(parse_decimal("points").cast("double"), F.lit(0.0)).alias("pts"),
    )
    field = Window.partitionBy("series", "season", "round")
    cur = cur.withColumn("field_size", F.count(F.lit(1)).over(field))
    podium = F.when(F.col("position").between(1, 3), 1.0).otherwise(0.0)
    # Unclassified entries count as finishing last for form purposes.
    finish = F.coalesce(F.col("position").cast("double"), F.col("field_size").cast("double"))
    cur = cur.withColumns({"label": podium, "_finish": finish})

    season_key = ["series", "driver_id", "season"]
    in_season = Window.partitionBy(*season_key).orderBy("round")
    back = in_season.rowsBetween(-form_races, -1)
    # A pit-lane start (grid 0) or a missing grid is placed at the back.
    grid_slot = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field_size")).cast("double")
    feats = cur.select(
        "*",
        grid_slot.alias("grid_slot"),
        F.avg("_finish").over(back).alias("_avg_finish"),
        F.avg("pts").over(back).alias("_avg_points"),
        F.avg("label").over(back).alias("_podium_rate"),
        (F.row_number().over(in_season) - 1).alias("_season_starts"),
    )

    # Team-mates share a race, so a team's points are summed per race before earlier races are looked at.
    team_key = ["series", "season", "constructor_id", "round"]
    team = Window.partitionBy(*team_key[:3]).orderBy("round").rowsBetween(-form_races, -1)
    teams = cur.groupBy(*team_key).agg(F.sum("pts").alias("_pts"), F.count(F.lit(1)).alias("_cars")).select(
        *team_key, (F.sum("_pts").over(team) / F.sum("_cars").over(team)).alias("_team_points")
    )
    feats = feats.join(teams, team_key, "left")

    # One row per driver-season: its summary, the previous season's, and the
    # starts made in all earlier seasons.
    seasons = cur.groupBy(*season_key).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_finish").alias("_s_finish"), F.avg("pts").alias("_s_points"),
    )
    career = Window.partitionBy("series", "driver_id").orderBy("season")
    history = seasons.select(
        *season_key,
        F.lag("_s_finish").over(career).alias("prev_avg_finish"),
        F.lag("_s_points").over(career).alias("prev_avg_points"),
        F.coalesce(F.sum("_n").over(career.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    feats = feats.join(history, season_key, "left")
    has = F.col("_avg_finish").isNotNull() | F.col("prev_avg_finish").isNotNull()
    size = F.col("field_size").cast("double")
    return feats.select(
        "series", "season", "round", "driver_id", "constructor_id", "grid", "position", "label",
        "grid_slot",
        F.coalesce("_avg_finish", "prev_avg_finish", size).alias("drv_avg_finish"),
        F.coalesce("_avg_points", "prev_avg_points", F.lit(0.0)).alias("drv_avg_points"),
        F.coalesce("_podium_rate", F.lit(0.0)).alias("drv_podium_rate"),
        (F.col("_before") + F.col("_season_starts")).cast("double").alias("drv_starts"),
        F.coalesce("prev_avg_finish", size).alias("prev_avg_finish"),
        F.coalesce("prev_avg_points", F.lit(0.0)).alias("prev_avg_points"),
        F.coalesce("_team_points", F.lit(0.0)).alias("team_avg_points"),
        has.cast("double").alias("has_history"),
    )


def podium_model(train: DataFrame):
    """Fit the podium classifier on feature rows."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(train)


def predict_outcomes(race_result: DataFrame, holdout_season: int | None = None) -> DataFrame:
    """Podium probability and predicted finishing order of every current entry.

    Trains on seasons before `holdout_season` (default: the latest season in
    the data) and scores all entries. Without an earlier season there is
    nothing to learn from: probabilities are NULL and the grid gives the order.
    Features are stored once, since training and scoring both read them.
    """
    feats = materialize_table(entry_features(race_result), "race_entry_features")
    if holdout_season is None:
        holdout_season = feats.agg(F.max("season")).first()[0]
    earlier = feats.filter(F.col("season") < F.lit(holdout_season))
    if earlier.isEmpty():
        scored = feats.withColumn("podium_probability", F.lit(None).cast("double"))
    else:
        scored = podium_model(earlier).transform(feats).withColumn(
            "podium_probability", F.get(vector_to_array(F.col("probability")), 1)
        )
    race = Window.partitionBy("series", "season", "round").orderBy(
        F.desc("podium_probability"), F.asc("grid_slot"), F.asc("driver_id")
    )
    return scored.select(
        "series", "season", "round", "driver_id", "constructor_id", "grid",
        F.col("podium_probability"),
        F.row_number().over(race).cast("bigint").alias("predicted_rank"),
        F.col("position").alias("actual_position"),
        (F.col("season") >= F.lit(holdout_season)).alias("is_holdout"),
    )
