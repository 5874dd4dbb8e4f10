"""Job that scores every race entry with a podium probability and predicted rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.prediction import predict_outcomes
from pitwall.sources.landed import RACE_RESULT, read_landed
from pitwall.sources.sinks import materialize_table


def race_outcome_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted podium chances and finishing order, hold-out season marked."""
    return materialize_table(predict_outcomes(read_landed(spark, root, RACE_RESULT)), "race_outcome_prediction")
