"""Strengths of drivers and cars, fitted to all results at once.

Both ratings are regularised regressions with one number per driver or car. Spark's
optimiser fits strengths: each step sums the slope over all tasks, and only the numbers
themselves are held by the driver program. The split of drivers and cars is a linear
system, which is solved in tables, so no list of numbers leaves the tasks. A fit is
accepted once its slope shows how near the exact solution it is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import parse_int
from pitwall.operators.current import current_results
from pitwall.session import ensure_checkpoint_dir

ROUND_KEY = ["series", "season", "round"]
#: Tried in turn until the slope is small enough.
TOLERANCES = (1e-12, 1e-14)
STEPS = 2000
#: Greatest distance of any number from its exact value.
WITHIN = 1e-3


def placed_results(race_result: DataFrame, columns: list[str] = ()) -> DataFrame:
    """Current results with a position: series, season, round, driver_id, position and `columns`."""
    placed = current_results(race_result, ["position", *columns]).select(
        *ROUND_KEY, F.col("driverId").alias("driver_id"), parse_int("position").alias("position"), *columns
    )
    return placed.where("position is not null")


def _numbered(subjects: DataFrame) -> DataFrame:
    """`subjects` with `place`, a number from 0. One short row per subject is sorted in one task."""
    return subjects.withColumn("place", F.row_number().over(Window.orderBy(*subjects.columns)) - 1)


def _sparse(size: int, places: Column, signs: Column) -> Column:
    """A sparse vector column, read from its JSON form so that no Python runs per row."""
    parts = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), places.alias("indices"), signs.alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), T.StructType([T.StructField("v", VectorUDT())]))["v"]


def _fitted(estimator, penalty: Column, outcome: Column, examples: DataFrame, size: int, within: float) -> DataFrame:
    """(place, value) that minimise the loss over `examples` plus half the sum of squared values.

    `examples` has label, weight, ascending places and their signs; `outcome` is the
    label that the model expects, and `penalty` weighs the squares on the estimator's
    own scale. Each example joins two values, and each value is also drawn to 0 by its
    own square. So no value is further from the exact one than the steepest slope of any
    value, however many there are.
    """
    spark = examples.sparkSession
    # Two examples of no subject change no value, but keep labels and features from being constant, which the optimiser would skip.
    none = spark.range(2).select(
        F.col("id").cast("double").alias("label"), F.lit(1.0).alias("weight"), F.array().cast("array<int>").alias("places"), F.array().cast("array<double>").alias("signs")
    )
    rows = examples.select(*none.columns).union(none).withColumn("features", _sparse(size, F.col("places"), F.col("signs")))
    estimator = estimator.setRegParam(rows.agg(penalty).first()[0]).setStandardization(False).setFitIntercept(False).setWeightCol("weight").setMaxIter(STEPS)
    for tolerance in TOLERANCES:
        model = estimator.setTol(tolerance).fit(rows)
        values = spark.createDataFrame(pd.DataFrame({"place": range(size), "value": model.coefficients.toArray()}), "place int, value double")
        pulls = model.transform(rows).select(F.explode(F.arrays_zip("places", "signs")).alias("at"), (F.col("weight") * (F.col("label") - outcome)).alias("miss"))
        pulls = pulls.groupBy(F.col("at.places").alias("place")).agg(F.sum(F.col("miss") * F.col("at.signs")).alias("pull"))
        slope = values.join(pulls, "place").agg(F.max(F.abs(F.col("pull") - F.col("value")))).first()[0]
        if slope <= within:
            return values
    raise ArithmeticError(f"ratings did not settle: the slope is still {slope}")


def driver_strength_ratings(race_result: DataFrame, within: float = WITHIN) -> DataFrame:
    """Every driver who ever met another in a race: comparisons, those won, and a strength.

    Two drivers with different positions in a race are one comparison. The chance
    that a beats b is strength a / (strength a + strength b), and strengths are drawn
    toward 1, so drivers who never met are rated on one scale. Comparisons are
    counted per pair of drivers before anything is fitted.
    """
    ensure_checkpoint_dir(race_result.sparkSession)
    placed = placed_results(race_result)
    a, b = [placed.select(*ROUND_KEY, F.col("driver_id").alias(side), F.col("position").alias(f"{side}_position")) for side in "ab"]
    pairs = a.join(b, ROUND_KEY).where("a < b and a_position <> b_position").groupBy("a", "b").agg(
        F.count_if(F.col("a_position") < F.col("b_position")).alias("a_wins"), F.count_if(F.col("b_position") < F.col("a_position")).alias("b_wins")
    ).checkpoint()
    both = F.inline(F.array(*[F.struct(F.col(x).alias("driver_id"), F.col(f"{x}_wins").alias("won"), F.col(f"{y}_wins").alias("lost")) for x, y in ("ab", "ba")]))
    totals = pairs.select(both).groupBy("driver_id").agg(F.sum(F.col("won") + F.col("lost")).alias("comparisons"), F.sum("won").alias("wins"))
    places = _numbered(totals.select("driver_id")).checkpoint()
    size = places.count()
    if not size:
        return totals.withColumn("strength", F.lit(None).cast("double"))
    examples = pairs
    for side in "ab":
        examples = examples.join(places.select(F.col("driver_id").alias(side), F.col("place").alias(f"{side}_place")), side)
    outcomes = F.inline(F.array(*[F.struct(F.lit(label).alias("label"), F.col(wins).cast("double").alias("weight")) for label, wins in ((1.0, "a_wins"), (0.0, "b_wins"))]))
    # Places follow the order of names, so a's comes first.
    examples = examples.select(F.array("a_place", "b_place").alias("places"), F.array(F.lit(1.0), F.lit(-1.0)).alias("signs"), outcomes).where("weight > 0").checkpoint()
    chance = vector_to_array(F.col("probability"))[1]
    values = _fitted(LogisticRegression(family="binomial"), 1 / F.sum("weight"), chance, examples, size, within)
    return totals.join(places, "driver_id").join(values, "place").select("driver_id", "comparisons", "wins", F.exp("value").alias("strength"))


def _solved(subjects: DataFrame, links: DataFrame, within: float) -> DataFrame:
    """(place, value) that solve (results + 1) * value + the sum of `shared` * the other's value = total, for every subject.

    `subjects` has place, results and total; `links` has place, other and shared, the
    results that both have in common. The method of conjugate gradients keeps its numbers
    in one row per subject and takes only sums out of the tasks; merge joins keep the
    rows from being gathered for a broadcast at every step. Each subject's own weight
    exceeds those of its links by 1, so no value is further from the exact one than the
    greatest rest of any equation.
    """
    weight = F.col("results") + 1
    total = F.col("total")
    state = subjects.select("place", weight.alias("weight"), F.lit(0.0).alias("value"), total.alias("rest"), (total / weight).alias("step"))
    size, steepest = state.agg(F.sum(F.col("rest") ** 2 / F.col("weight")), F.coalesce(F.max(F.abs("rest")), F.lit(0.0))).first()
    for _ in range(STEPS):
        if steepest <= within:
            return state.select("place", "value")
        pulls = links.join(state.select(F.col("place").alias("other"), "step").hint("merge"), "other").groupBy("place").agg(F.sum(F.col("shared") * F.col("step")).alias("pull"))
        state = state.join(pulls.hint("merge"), "place").withColumn("image", F.col("weight") * F.col("step") + F.col("pull")).drop("pull").checkpoint()
        length = size / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        state = state.select(
            "place", "weight", (F.col("value") + length * F.col("step")).alias("value"), (F.col("rest") - length * F.col("image")).alias("rest"), "step"
        )
        before = size
        size, steepest = state.agg(F.sum(F.col("rest") ** 2 / F.col("weight")), F.max(F.abs("rest"))).first()
        state = state.withColumn("step", F.col("rest") / F.col("weight") + size / before * F.col("step"))
    raise ArithmeticError(f"the split did not settle: an equation is still {steepest} off")


def car_driver_split(race_result: DataFrame, within: float = WITHIN / 10) -> DataFrame:
    """What each driver and each car add to the share of rivals beaten.

    A car is a team in one season of a series. A result's share is that of the other
    placed results in its race which finished behind it; races with one such result
    are ignored. expected_share is that of the driver in an average car, or of the
    car with an average driver. Both are drawn toward 0.5.
    """
    ensure_checkpoint_dir(race_result.sparkSession)
    race = Window.partitionBy(*ROUND_KEY)
    behind = F.rank().over(race.orderBy(F.desc("position"))) - 1
    shares = placed_results(race_result, ["constructorId"]).select(
        "*", (F.count(F.lit(1)).over(race) - 1).alias("others"), behind.alias("behind")
    ).where("others > 0")
    driver = F.struct(F.lit("driver").alias("kind"), F.lit(None).cast("string").alias("series"), F.lit(None).cast("int").alias("season"), F.col("driver_id").alias("subject_id"))
    car = F.struct(F.lit("car").alias("kind"), "series", "season", F.col("constructorId").alias("subject_id"))
    # Subjects are compared as text, since their nulls must match. A driver's results in one car count together.
    pairs = shares.groupBy(F.to_json(driver).alias("driver"), F.to_json(car).alias("car")).agg(
        F.count(F.lit(1)).alias("shared"), F.sum(F.col("behind") / F.col("others") - 0.5).alias("total")
    ).checkpoint()
    each = F.explode(F.array("driver", "car")).alias("subject")
    subjects = pairs.select(each, "shared", "total").groupBy("subject").agg(F.sum("shared").alias("results"), F.sum("total").alias("total"))
    subjects = subjects.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    links = pairs
    for side in ("driver", "car"):
        links = links.join(subjects.select(F.col("subject").alias(side), F.col("place").alias(f"{side}_place")).hint("merge"), side).drop(side)
    ways = F.inline(F.array(*[F.struct(F.col(f"{x}_place").alias("place"), F.col(f"{y}_place").alias("other")) for x, y in (("driver", "car"), ("car", "driver"))]))
    rated = subjects.join(_solved(subjects, links.select(ways, "shared").checkpoint(), within).hint("merge"), "place").select(
        F.from_json("subject", "kind string, series string, season int, subject_id string").alias("subject"), "results", "value"
    )
    # In the exact solution drivers and cars have equal sums, so what is left of a difference is shared out.
    side = F.when(F.col("subject.kind") == "driver", 1).otherwise(-1)
    apart = rated.agg(F.avg(side * F.col("value"))).first()[0] or 0.0
    return rated.select("subject.*", "results", (F.col("value") - side * apart + 0.5).alias("expected_share"))
