"""Scoring with a linear logistic model given as a table of per-input parameters.

The model is a handful of constants (one row per input), read once on the driver and
turned into one column expression, so scoring is a projection inside whole-stage
codegen with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import finite_or_null, sigmoid


@dataclass(frozen=True)
class LinearModel:
    """Inputs in model order, with the fill value, centre, scale and coefficient of each."""

    features: tuple
    impute: tuple
    center: tuple
    scale: tuple
    coefficient: tuple
    intercept: float

    def as_rows(self):
        return [
            (f, i + 1, self.impute[i], self.center[i], self.scale[i], self.coefficient[i], self.intercept)
            for i, f in enumerate(self.features)
        ]


def load_linear_model(model_table: DataFrame) -> LinearModel:
    """Read a model table (feature, input_order, impute_value, center, scale, coefficient, intercept)."""
    rows = model_table.orderBy("input_order", "feature").collect()
    return LinearModel(
        features=tuple(r["feature"] for r in rows),
        impute=tuple(float(r["impute_value"]) for r in rows),
        center=tuple(float(r["center"]) for r in rows),
        scale=tuple(float(r["scale"]) for r in rows),
        coefficient=tuple(float(r["coefficient"]) for r in rows),
        intercept=float(rows[0]["intercept"]) if rows else 0.0,
    )


def model_input(model: LinearModel, j: int, impute_nonfinite: bool = True) -> Column:
    """Input j as used: the column value, or the fill value when it is missing."""
    c = F.col(model.features[j]).cast("double")
    if impute_nonfinite:
        c = finite_or_null(c)
    return F.coalesce(c, F.lit(model.impute[j]))


def standardized(model: LinearModel, j: int, impute_nonfinite: bool = True) -> Column:
    return (model_input(model, j, impute_nonfinite) - F.lit(model.center[j])) / F.lit(model.scale[j])


def log_odds(model: LinearModel, impute_nonfinite: bool = True) -> Column:
    total = F.lit(model.intercept)
    for j in range(len(model.features)):
        total = total + F.lit(model.coefficient[j]) * standardized(model, j, impute_nonfinite)
    return total


def probability(model: LinearModel, impute_nonfinite: bool = True) -> Column:
    return sigmoid(log_odds(model, impute_nonfinite))


def decide(proba: Column, threshold: Column | float = spec.DEFAULT_THRESHOLD):
    """(pred, message): failure called when the probability is at least the threshold."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.when(proba >= thr, F.lit(1)).otherwise(F.lit(0))
    message = F.when(pred == 1, F.lit(spec.MESSAGE_FAIL)).otherwise(F.lit(spec.MESSAGE_OK))
    return pred, message


def score_rows(df: DataFrame, model: LinearModel, threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``proba`` and ``pred`` to rows that carry the model's input columns."""
    proba = probability(model)
    pred, _ = decide(F.col("proba"), threshold)
    return df.withColumn("proba", proba).withColumn("pred", pred)


def rank_by_risk(scored: DataFrame, key: str = "machineID") -> DataFrame:
    """``risk_rank``: 1 for the highest probability, ties broken by the smaller key."""
    from wearcast.operators.metrics import ordered_rank

    return ordered_rank(scored, "proba", key).withColumnRenamed("_rank", "risk_rank")
