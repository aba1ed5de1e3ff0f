"""Whether one model ranks better than another, given how few machines the test rows come from.

Rows of one machine are alike, so the uncertainty of an AUC comes from the machines, not the rows.
The jackknife measures it: each machine is left out in turn.  Leaving one out takes only its own
share of the ordered pairs away, so all of these AUCs come from one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators import metrics
from wearcast.operators.common import stable_store


def auc_without_each(scored: DataFrame, unit: str = "machineID", score: str = "proba") -> DataFrame:
    """(unit, n_rows, n_pos, auc, auc_without): the AUC of all rows, and of all but the unit's.

    ``scored`` has a ``label`` of 0 or 1 and a score that is a number.  An AUC is null when a class is empty.
    """
    together = stable_store(metrics.cumulative_counts(scored.withColumn("_all", F.lit(1)), "_all", score=score))
    own = scored.groupBy(unit, score).agg(F.count_if(F.col("label") == 1).alias("_p"),
                                          F.count_if(F.col("label") == 0).alias("_n"))
    below = F.col("cum_neg") - F.col("neg") * F.lit(0.5)
    above = F.col("P") - F.col("cum_pos") + F.col("pos") * F.lit(0.5)
    touched = own.join(together, score).groupBy(unit).agg(
        F.sum("_p").alias("_p"), F.sum("_n").alias("_n"), F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("_p") * below + F.col("_n") * above).alias("_touched"))
    inside = metrics.roc_auc(metrics.cumulative_counts(scored, unit, score=score), unit)
    whole = metrics.roc_auc(together, "_all").first()
    auc = F.lit(whole["auc"] if whole else None).cast("double")
    left_p, left_n = F.col("P") - F.col("_p"), F.col("N") - F.col("_n")
    pairs = (auc * F.col("P") * F.col("N") - F.col("_touched")
             + F.coalesce(F.col("auc") * F.col("n_pos") * F.col("n_neg"), F.lit(0.0)))
    return touched.join(inside, unit).select(
        unit, (F.col("_p") + F.col("_n")).cast("long").alias("n_rows"), F.col("_p").cast("long").alias("n_pos"),
        auc.alias("auc"), F.when((left_p > 0) & (left_n > 0), pairs / (left_p.cast("double") * left_n)).alias("auc_without"))


def compare_models(scored: DataFrame, unit: str = "machineID") -> DataFrame:
    """Both models' AUCs with each unit left out, the error of their difference, and the decision.

    ``scored`` has label, proba_new and proba_serving.  ``release`` is true if the new model's AUC is
    higher by more than twice the jackknife error of the difference.
    """
    new, serving = (auc_without_each(scored, unit, f"proba_{name}").withColumnsRenamed(
        {"auc": f"auc_{name}", "auc_without": f"auc_{name}_without"}) for name in ("new", "serving"))
    rows = stable_store(new.join(serving.drop("n_rows", "n_pos"), unit))
    gain = F.col("auc_new_without") - F.col("auc_serving_without")
    total = rows.agg(F.count("*").alias("n"), F.count(gain).alias("known"), F.var_pop(gain).alias("spread")).first()
    error = ((total["n"] - 1) * total["spread"]) ** 0.5 if total["n"] and total["known"] == total["n"] else None
    better = F.col("auc_new") - F.col("auc_serving") > 2 * F.col("se_diff")
    return rows.withColumn("se_diff", F.lit(error).cast("double")).select(
        unit, "n_rows", "n_pos", "auc_new_without", "auc_serving_without", "auc_new", "auc_serving", "se_diff",
        F.coalesce(better, F.lit(False)).alias("release"))
