"""Race outcome prediction: no look-ahead, and useful on a held-out season."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pitwall.operators.prediction import entry_features
from pitwall.plans.prediction import race_outcome_prediction_job
from pitwall.sources.landed import read_landed


def test_predictions_cover_every_entry_and_beat_chance_on_holdout(spark, mid_root):
    pred = race_outcome_prediction_job(spark, mid_root)
    feats = entry_features(read_landed(spark, mid_root, "race_result"))
    assert pred.count() == feats.count()
    hold = pred.filter("is_holdout").withColumn(
        "label", F.when(F.col("actual_position").between(1, 3), 1.0).otherwise(0.0)
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="podium_probability", labelCol="label").evaluate(hold)
    assert auc > 0.7
    # Predicted top three against actual podiums, versus picking three at random.
    top3 = hold.filter(F.col("predicted_rank") <= 3).agg(F.avg("label")).first()[0]
    assert top3 > 3 / 30


def test_form_features_only_look_backwards(spark, mid_root):
    feats = entry_features(read_landed(spark, mid_root, "race_result"))
    first = feats.filter(F.col("drv_starts") == 0)
    assert first.filter(F.col("has_history") != 0).count() == 0


def test_training_and_scoring_read_stored_features(spark, small_root):
    pred = race_outcome_prediction_job(spark, small_root)
    stored = spark.table("race_entry_features")
    assert stored.inputFiles() and stored.count() == pred.count()
