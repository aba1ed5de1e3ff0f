"""How far the values of one table have moved from those of another, feature by feature.

Distributions are compared exactly.  Distinct values with their counts are laid out in ranges of
even size, whose totals give each range the count of all values before it; no task sorts all
values of a feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions import finite_or_null
from wearcast.operators.common import in_ranges, stable_store
from wearcast.operators.windows import UNB


def long_values(rows: DataFrame, features: tuple[str, ...], *keys: str) -> DataFrame:
    """(keys, feature, value): one row per row and feature; null, NaN and infinite values are null."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), finite_or_null(F.col(f).cast("double")).alias("value"))
                       for f in features])
    return rows.select(*keys, F.explode(values).alias("v")).select(*keys, "v.*")


def with_count_below(counted: DataFrame, groups: list[str], value: str, count: str, out: str) -> DataFrame:
    """``counted`` with ``out``: the sum of ``count`` over the rows of the same group with smaller values.

    Needs one row per group and value.
    """
    laid_out = in_ranges(counted, [*groups, value], "_range")
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(UNB, -1)
    offsets = laid_out.groupBy(*groups, "_range").agg(F.sum(count).alias("_total")).select(
        *groups, "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(UNB, -1)
    return laid_out.join(offsets, [*groups, "_range"]).withColumn(
        out, F.col("_offset") + F.coalesce(F.sum(count).over(inside), F.lit(0))).drop("_range", "_offset")


def ks_distances(received: DataFrame, expected: DataFrame, group: str) -> DataFrame:
    """(group, feature, ks): the largest gap between the distributions of received and expected values.

    ``received`` has (group, feature, value) and ``expected`` (feature, value); null values don't
    count, and a feature without values on either side is absent.  The gap is largest at or
    just below a received value, so only these are looked at.
    """
    got = received.where("value IS NOT NULL").groupBy(group, "feature", "value").agg(F.count("*").alias("n"))
    got = stable_store(with_count_below(got, [group, "feature"], "value", "n", "below"))
    marks = got.select("feature", "value", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted"))
    known = expected.where("value IS NOT NULL").select("feature", "value", F.lit(1).cast("long").alias("n"),
                                                       F.lit(False).alias("wanted"))
    merged = known.unionByName(marks).groupBy("feature", "value").agg(
        F.sum("n").alias("known"), F.bool_or("wanted").alias("wanted"))
    merged = with_count_below(merged, ["feature"], "value", "known", "known_below").where("wanted")

    got_total = got.groupBy(group, "feature").agg(F.sum("n").alias("total"))
    known_total = known.groupBy("feature").agg(F.count("*").alias("known_total"))
    points = (got.join(merged, ["feature", "value"]).join(F.broadcast(known_total), "feature")
              .join(got_total, [group, "feature"]))

    def gap(received_count: Column, known_count: Column) -> Column:
        return F.abs(received_count / F.col("total") - known_count / F.col("known_total"))

    below = gap(F.col("below"), F.col("known_below"))
    at = gap(F.col("below") + F.col("n"), F.col("known_below") + F.col("known"))
    return points.groupBy(group, "feature").agg(F.max(F.greatest(below, at)).alias("ks"))


def drift_report(received: DataFrame, expected: DataFrame, group: str) -> DataFrame:
    """(group, feature, n, n_missing, mean, train_mean, ks) for every group and feature of ``received``.

    Means and ks are null without values.
    """
    received, expected = stable_store(received), stable_store(expected)
    counts = received.groupBy(group, "feature").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_missing"), F.avg("value").alias("mean"))
    means = expected.groupBy("feature").agg(F.avg("value").alias("train_mean"))
    return (counts.join(means, "feature", "left").join(ks_distances(received, expected, group), [group, "feature"], "left")
            .select(group, "feature", "n", "n_missing", "mean", "train_mean", "ks"))
