"""The feature table: rolling sensor statistics, event counts, age, history and labels.

All features of a row come out of one chunked pass over the machine series (see
``windows``), sharing one shuffle by (machine, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.operators import windows as W
from wearcast.operators.common import join_dimension
from wearcast.operators.windows import SeriesLayout

M, T = "machineID", "datetime"


def feature_frame(timeline: DataFrame, window: int = spec.DEFAULT_WINDOW, sensors=spec.SENSORS,
                  layout: SeriesLayout = SeriesLayout(), compat_counts: bool = False,
                  since: DataFrame | None = None) -> DataFrame:
    """Every timeline row with its 29 features, the forward label and horizon columns.

    With ``since`` (machineID, since) only the rows of its machines from that datetime on: windows
    are then computed over these rows and the ``window`` rows before them.

    Besides the public columns it keeps ``_horizon_end`` (datetime `window` rows later),
    which the chronological split needs. With ``compat_counts`` the event counts are
    doubled, as the legacy training computation counted them.
    """
    sfx = spec.window_suffix(window)
    label = spec.label_name(window)
    x = W.index_series(timeline, layout)
    if since is not None:
        x = x.join(since, M)
        first = x.where(F.col(T) >= F.col("since")).groupBy(M).agg(F.min("_idx").alias("_from"))
        x = x.join(first, M).where(F.col("_idx") >= F.col("_from") - window).drop("_from", "since")
    x = W.chunk_series(x, back=window, ahead=window, layout=layout)
    x = W.running_sums(x, ["error_count", "maint_count", "failure_event"])
    factor = 2.0 if compat_counts else 1.0
    x = x.select(
        M, T, "_chunk", "_idx", "_native", "past_failures", *sensors,
        (W.trailing_sum("error_count", window).cast("double") * F.lit(factor)).alias(f"error_count_{sfx}"),
        (W.trailing_sum("maint_count", window).cast("double") * F.lit(factor)).alias(f"maint_count_{sfx}"),
        W.forward_any("failure_event", window).cast("int").alias(label),
        W.horizon_complete(window).alias("horizon_complete"),
        W.horizon_end(window).alias("_horizon_end"),
        W.age_days().alias("age_days"),
    )
    x = W.natives(W.rolling_sensor_columns(x, sensors, window)).withColumn(
        f"error_per_maint_{sfx}", F.col(f"error_count_{sfx}") / (F.col(f"maint_count_{sfx}") + F.lit(1.0)))
    if since is not None:
        x = x.join(since, M).where(F.col(T) >= F.col("since"))
    names = spec.feature_names(window, sensors)
    return x.select(M, T, *names, label, "horizon_complete", "_horizon_end")


def build_feature_table(timeline: DataFrame, window: int = spec.DEFAULT_WINDOW, sensors=spec.SENSORS,
                        layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Key, the 29 features in order, the forward label and whether its horizon is complete."""
    return feature_frame(timeline, window, sensors, layout).drop("_horizon_end")


def latest_machine_features(timeline: DataFrame, window: int = spec.DEFAULT_WINDOW,
                            sensors=spec.SENSORS, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """The features of each machine's latest row, without the label.

    Only a machine's last ``window`` rows enter them, so these are picked out by row number and
    reduced in one aggregation; no rolling window is computed for the history before.
    """
    sfx = spec.window_suffix(window)
    last = W.index_series(timeline, layout).where(F.col("_idx") >= F.col("_n") - window)
    totals = last.groupBy(M).agg(
        F.max_by(F.struct(T, "past_failures", W.age_days().alias("age_days")), "_idx").alias("_at"),
        F.sum("error_count").cast("double").alias(f"error_count_{sfx}"),
        F.sum("maint_count").cast("double").alias(f"maint_count_{sfx}"),
        *[how(s).alias(f"{s}_{stat}_{sfx}") for s in sensors
          for stat, how in (("min", F.min), ("max", F.max), ("mean", F.avg))],
        *[F.coalesce(F.stddev_pop(s), F.lit(0.0)).alias(f"{s}_std_{sfx}") for s in sensors])
    derived = {f"error_per_maint_{sfx}": F.col(f"error_count_{sfx}") / (F.col(f"maint_count_{sfx}") + F.lit(1.0))}
    for s in sensors:
        mean = F.col(f"{s}_mean_{sfx}")
        derived[f"{s}_range_{sfx}"] = F.col(f"{s}_max_{sfx}") - F.col(f"{s}_min_{sfx}")
        derived[f"{s}_rstd_{sfx}"] = F.when(F.abs(mean) > F.lit(1e-8), F.col(f"{s}_std_{sfx}") / mean).otherwise(F.lit(0.0))
    return totals.select(M, "_at.*", *[c for c in totals.columns if c not in (M, "_at")]).withColumns(derived).select(
        M, T, *spec.feature_names(window, sensors))


def label_frame(timeline: DataFrame, horizons, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Forward and as-coded labels for several horizons from one chunked pass.

    Columns per horizon H: ``fwd_H``, ``coded_H``, ``complete_H``.
    """
    top = max(horizons)
    x = W.index_series(timeline.select(M, T, "failure_event"), layout)
    x = W.chunk_series(x, back=top, ahead=top, layout=layout)
    x = W.running_sums(x, ["failure_event"])
    cols = []
    for h in horizons:
        cols += [W.forward_any("failure_event", h).cast("int").alias(f"fwd_{h}"),
                 W.as_coded_any("failure_event", h).cast("int").alias(f"coded_{h}"),
                 W.horizon_complete(h).alias(f"complete_{h}")]
    return W.natives(x.select("*", *cols)).select(M, T, *[c for h in horizons for c in
                                                          (f"fwd_{h}", f"coded_{h}", f"complete_{h}")])


def label_as_coded(timeline: DataFrame, window: int = spec.DEFAULT_WINDOW,
                   layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    return label_frame(timeline, [window], layout).select(M, T, F.col(f"coded_{window}").alias("label"))


def label_forward(timeline: DataFrame, window: int = spec.DEFAULT_WINDOW,
                  layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    return label_frame(timeline, [window], layout).select(
        M, T, F.col(f"fwd_{window}").alias("label"), F.col(f"complete_{window}").alias("horizon_complete"))


def label_horizon_balance(timeline: DataFrame, horizons=(24, 168, 336),
                          layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Positive share of both label definitions for each horizon, in one aggregation."""
    lf = label_frame(timeline, list(horizons), layout)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for h in horizons:
        aggs += [F.avg(F.col(f"fwd_{h}").cast("double")).alias(f"f_{h}"),
                 F.avg(F.col(f"coded_{h}").cast("double")).alias(f"c_{h}")]
    one = lf.agg(*aggs)
    rows = [F.struct(F.lit(h).cast("int").alias("horizon"), F.col("n_rows").cast("long").alias("n_rows"),
                     F.col(f"f_{h}").alias("share_forward"), F.col(f"c_{h}").alias("share_as_coded"))
            for h in horizons]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rolling_sensor_stats(timeline: DataFrame, window: int, sensors=spec.SENSORS,
                         layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    x = W.index_series(timeline.select(M, T, "failure_event", *sensors), layout)
    x = W.chunk_series(x, back=window, ahead=0, layout=layout).select(M, T, "_chunk", "_idx", "_native", *sensors)
    x = W.natives(W.rolling_sensor_columns(x, sensors, window))
    return x.select(M, T, *spec.sensor_feature_names(window, sensors))


def rolling_event_counts(timeline: DataFrame, window: int = spec.DEFAULT_WINDOW, compat: bool = False,
                         layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Trailing error and service counts and their ratio; ``compat`` counts every event twice."""
    sfx = spec.window_suffix(window)
    x = W.index_series(timeline.select(M, T, "failure_event", "error_count", "maint_count"), layout)
    x = W.chunk_series(x, back=window, ahead=0, layout=layout)
    x = W.running_sums(x, ["error_count", "maint_count"])
    factor = F.lit(2.0 if compat else 1.0)
    x = W.natives(x.select(
        "*",
        (W.trailing_sum("error_count", window).cast("double") * factor).alias(f"error_count_{sfx}"),
        (W.trailing_sum("maint_count", window).cast("double") * factor).alias(f"maint_count_{sfx}"),
    ))
    return x.select(M, T, f"error_count_{sfx}", f"maint_count_{sfx}",
                    (F.col(f"error_count_{sfx}") / (F.col(f"maint_count_{sfx}") + F.lit(1.0)))
                    .alias(f"error_per_maint_{sfx}"))


def machine_age_days(timeline: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    x = W.index_series(timeline.select(M, T, "failure_event"), layout)
    return x.select(M, T, W.age_days().alias("age_days"))


def past_failure_count(timeline: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    return W.index_series(timeline.select(M, T, "failure_event"), layout).select(M, T, "past_failures")


def past_failure_count_compat(timeline: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Earlier failures, except that a machine's first row takes the total of the machine with
    the next smaller machineID (0 for the smallest), as the legacy training computation did.

    The carried totals come from a one-row-per-machine table; only that small table is
    ordered globally.
    """
    x = W.index_series(timeline.select(M, T, "failure_event"), layout)
    totals = timeline.groupBy(M).agg(F.sum("failure_event").cast("double").alias("_total"))
    carried = totals.select(M, F.coalesce(F.lag("_total", 1).over(Window.orderBy(M)), F.lit(0.0)).alias("_carry"))
    x = join_dimension(x, carried, on=M, how="left")
    return x.select(M, T, F.when(F.col("_idx") == 0, F.col("_carry")).otherwise(F.col("past_failures"))
                    .alias("past_failures"))
