"""Additive explanations of a linear model's log-odds.

For a linear model on standardized inputs z, the contribution of input j to a row's
log-odds relative to a background set is coef_j x (z_j - mean_j), and the base value is
intercept + sum_j coef_j x mean_j; base plus contributions equals the row's log-odds.
Background means are one aggregation; everything else is column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions import epoch_micros
from wearcast.operators.scoring import LinearModel, model_input, standardized


def background_means(background: DataFrame, model: LinearModel) -> list[float]:
    n = len(model.features)
    row = background.agg(*[F.avg(standardized(model, j)).alias(f"m{j}") for j in range(n)]).collect()[0]
    return [float(row[f"m{j}"]) if row[f"m{j}"] is not None else 0.0 for j in range(n)]


def _contribution_structs(model: LinearModel, means):
    return [
        F.struct(F.lit(f).alias("feature"), F.lit(j + 1).alias("input_order"),
                 model_input(model, j).alias("feature_value"), standardized(model, j).alias("z"),
                 (F.lit(model.coefficient[j]) * (standardized(model, j) - F.lit(means[j]))).alias("contribution"))
        for j, f in enumerate(model.features)
    ]


def base_value(model: LinearModel, means) -> float:
    return model.intercept + sum(c * m for c, m in zip(model.coefficient, means))


def linear_contributions(rows: DataFrame, model: LinearModel, means, keys=("machineID", "datetime")) -> DataFrame:
    """One row per explained row and input: z, contribution and the base value."""
    x = rows.select(*keys, F.explode(F.array(*_contribution_structs(model, means))).alias("c"))
    return x.select(*keys, "c.feature", "c.z", "c.contribution", F.lit(base_value(model, means)).alias("base"))


def explain_top_risk(rows: DataFrame, model: LinearModel, means) -> DataFrame:
    """The row with the highest probability (ties: smaller machineID, then earlier datetime),
    one output row per input ranked by |contribution|."""
    order = F.struct(F.col("proba"), -F.col("machineID"), -epoch_micros(F.col("datetime")))
    top = rows.agg(F.max_by(F.struct("machineID", "datetime", "proba",
                                     F.array(*_contribution_structs(model, means)).alias("cs")), order).alias("t"))
    x = top.select("t.machineID", "t.datetime", "t.proba", F.explode("t.cs").alias("c"))
    rank = Window.orderBy(F.abs(F.col("c.contribution")).desc(), F.col("c.input_order"))
    return x.select("machineID", "datetime", "proba", "c.feature", "c.feature_value", "c.contribution",
                    F.row_number().over(rank).cast("int").alias("abs_rank"))


def global_contributions(rows: DataFrame, model: LinearModel, means) -> DataFrame:
    """Per input over all rows: mean contribution, mean positive and negative parts, share
    positive and mean magnitude, from one wide aggregation."""
    aggs = []
    for j in range(len(model.features)):
        c = F.lit(model.coefficient[j]) * (standardized(model, j) - F.lit(means[j]))
        aggs += [F.avg(c).alias(f"mc{j}"), F.avg(F.greatest(c, F.lit(0.0))).alias(f"mp{j}"),
                 F.avg(F.least(c, F.lit(0.0))).alias(f"mn{j}"),
                 F.avg(F.when(c > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias(f"sp{j}"),
                 F.avg(F.abs(c)).alias(f"ma{j}")]
    one = rows.agg(*aggs)
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f"mc{j}").alias("mean_contribution"),
                        F.col(f"mp{j}").alias("mean_positive"), F.col(f"mn{j}").alias("mean_negative"),
                        F.col(f"sp{j}").alias("share_positive"), F.col(f"ma{j}").alias("mean_abs"))
               for j, f in enumerate(model.features)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
