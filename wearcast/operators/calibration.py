"""Scores turned into probabilities that match observed rates (isotonic regression)."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators.common import stable_store
from wearcast.operators.metrics import valid_scores


def calibrate(scored: DataFrame, known: DataFrame, score: str = "proba", label: str = "label") -> DataFrame:
    """``scored`` with ``calibrated``: the non-decreasing function of the score that fits ``known`` best.

    It minimises the squared distance to the labels of ``known``, is a straight line between two of its
    neighbouring scores and constant outside their range.  Equal scores are counted together first, and
    neighbours are pooled within each range of scores, so the driver only gets the steps that are left.
    Without known labels ``calibrated`` is null; so it is for a score that is null or not a number.
    """
    rates = stable_store(valid_scores(known, score).where(F.col(label).isNotNull()).groupBy(score).agg(
        F.avg(F.col(label).cast("double")).alias("_rate"), F.count("*").cast("double").alias("_n")))
    if rates.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    steps = IsotonicRegression(featuresCol=score, labelCol="_rate", weightCol="_n", predictionCol="calibrated").fit(rates)
    found = steps.transform(scored)
    return found.withColumn("calibrated", F.when(~F.isnan(score), F.col("calibrated")))
