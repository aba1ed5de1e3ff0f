"""Rolling sensor statistics over a time frame, for series of any length and density.

Time is cut into buckets, a whole number of them per frame.  The frame that ends at a row then
has three parts: the row's bucket up to the row, the whole buckets before it, and the end of
the bucket in which the frame starts.  The first and the last part are running aggregates
inside one bucket; the middle comes from a table with one row per bucket.  No task ever sees
more readings of a machine than one bucket holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import epoch_micros
from wearcast.operators.windows import HOUR_MICROS, M, T, UNB

NO_VALUES = "named_struct('n', 0L, 'mean', 0D, 'm2', 0D, 'low', CAST(NULL AS DOUBLE), 'high', CAST(NULL AS DOUBLE))"


def _summary(sensor: str, over: Window | None = None) -> Column:
    """Count, mean, sum of squared deviations, minimum and maximum of a group's or a window's values."""
    placed = (lambda c: c) if over is None else (lambda c: c.over(over))
    n = placed(F.count(sensor))
    return F.struct(n.alias("n"), F.coalesce(placed(F.avg(sensor)), F.lit(0.0)).alias("mean"),
                    F.coalesce(placed(F.var_pop(sensor)) * n, F.lit(0.0)).alias("m2"),
                    placed(F.min(sensor)).alias("low"), placed(F.max(sensor)).alias("high")).alias(sensor)


def _merged(a: Column, b: Column) -> Column:
    """The summary of two disjoint groups together; deviations add up without cancellation (Chan et al.)."""
    n = a["n"] + b["n"]
    share = b["n"] / F.greatest(n, F.lit(1))
    apart = b["mean"] - a["mean"]
    mean = F.when(a["n"] == 0, b["mean"]).otherwise(a["mean"] + apart * share)
    between = F.when((a["n"] > 0) & (b["n"] > 0), apart * apart * a["n"] * share).otherwise(F.lit(0.0))
    return F.struct(n.alias("n"), mean.alias("mean"), (a["m2"] + b["m2"] + between).alias("m2"),
                    F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"))


def rolling_sensor_stats_chunked(timeline: DataFrame, hours: int = 336, buckets: int = 28,
                                 sensors=spec.SENSORS) -> DataFrame:
    """Minimum, maximum, mean, deviation, range and relative deviation of each sensor over (t - hours, t].

    ``timeline`` has one row per machineID and datetime.  ``buckets`` is the number of buckets in a
    frame: more of them make the work on one bucket smaller, for denser series.  Missing values
    don't count; without any value the deviations are 0 and the rest is null.
    """
    frame = hours * HOUR_MICROS
    if frame % buckets:
        raise ValueError("a frame must hold a whole number of buckets")
    rows = timeline.select(M, T, *sensors, epoch_micros(F.col(T)).alias("_us"))
    rows = rows.withColumn("_bucket", F.floor(F.col("_us") / F.lit(frame // buckets)).cast("long"))

    before = Window.partitionBy(M).orderBy("_bucket").rangeBetween(1 - buckets, -1)
    whole = rows.groupBy(M, "_bucket").agg(*[_summary(s) for s in sensors])
    whole = whole.select(M, "_bucket", F.collect_list(F.struct(*sensors)).over(before).alias("_before"))
    whole = whole.select(M, F.col("_bucket").alias("_own"), *[
        F.aggregate(F.col(f"_before.{s}"), F.expr(NO_VALUES), _merged).alias(f"_whole_{s}") for s in sensors])

    up_to_row = Window.partitionBy(M, "_bucket").orderBy("_us").rowsBetween(UNB, 0)
    head = F.struct(T, F.col("_bucket").alias("_own"), *[_summary(s, up_to_row) for s in sensors])
    rows = rows.withColumn("_head", head)
    # Each row also goes to the bucket in which its frame starts, and meets the later readings there.
    starts = rows.select(M, (F.col("_bucket") - buckets).alias("_bucket"), (F.col("_us") - frame).alias("_us"),
                         *[F.lit(None).cast("double").alias(s) for s in sensors], "_head")
    readings = rows.select(M, "_bucket", "_us", *sensors, F.lit(None).cast(rows.schema["_head"].dataType).alias("_head"))
    after_start = Window.partitionBy(M, "_bucket").orderBy(
        F.col("_us").desc(), F.col("_head").isNull()).rowsBetween(UNB, 0)
    tails = readings.unionByName(starts).select(
        M, "_head", F.struct(*[_summary(s, after_start) for s in sensors]).alias("_tail")).where("_head is not null")

    found = tails.withColumn("_own", F.col("_head._own")).join(whole, [M, "_own"])
    found = found.select(M, F.col(f"_head.{T}").alias(T), *[
        _merged(F.col(f"_head.{s}"), F.col(f"_whole_{s}")).alias(f"_{s}") for s in sensors], "_tail")
    found = found.select(M, T, *[_merged(F.col(f"_{s}"), F.col(f"_tail.{s}")).alias(s) for s in sensors])
    sfx, out = spec.window_suffix(hours), []
    for s in sensors:
        n, low, high = F.col(f"{s}.n"), F.col(f"{s}.low"), F.col(f"{s}.high")
        mean = F.when(n > 0, F.col(f"{s}.mean"))
        std = F.sqrt(F.col(f"{s}.m2") / F.greatest(n, F.lit(1)))
        out += [low.alias(f"{s}_min_{sfx}"), high.alias(f"{s}_max_{sfx}"), mean.alias(f"{s}_mean_{sfx}"),
                std.alias(f"{s}_std_{sfx}"), (high - low).alias(f"{s}_range_{sfx}"),
                F.when(F.abs(mean) > 1e-8, std / mean).otherwise(F.lit(0.0)).alias(f"{s}_rstd_{sfx}")]
    return found.select(M, T, *out)
