"""Per-machine rolling windows, failure labels and history counts.

A machine's readings form one ordered series. A plain ``Window.partitionBy(machine)``
would put a whole series into one task, and Spark's sliding row frames re-aggregate the
frame for every row (cost grows with the window). This module avoids both:

1. ``index_series`` numbers each machine's rows 0, 1, ... by datetime without sorting a
   whole series in one task: rows are counted per (machine, time bucket), the bucket
   counts are summed into offsets (a small table), and rows are numbered inside their
   bucket. The same pass yields the earlier-failure count and the first datetime.
2. ``chunk_series`` cuts each series into chunks of ``chunk_rows`` rows by that number
   and copies the few rows a neighbouring chunk needs (history behind, horizon ahead),
   so a very long series spreads over many tasks while every window stays complete.
3. Inside a chunk, rolling statistics over W rows are combined from two running
   aggregates over blocks of W rows (van Herk / Gil-Werman for min and max, Chan's
   parallel formula for mean and variance): one running pass forward, one backward,
   and a fixed-offset ``lag``. Counts and labels use running sums and fixed offsets.
   Every step is linear in the rows, whatever W is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, types
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import epoch_micros

M, T = "machineID", "datetime"
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
UNB = Window.unboundedPreceding


@dataclass(frozen=True)
class SeriesLayout:
    """How series are split for parallel work.

    bucket_micros: width of the time buckets used to number rows; a bucket's rows are
    numbered in one task, so it bounds the work per task for fast loggers.  A bucket should
    hold many readings all the same: the table of buckets is joined back to them.
    chunk_rows: rows per chunk of a series; each chunk is one window partition.
    """

    bucket_micros: int = 7 * DAY_MICROS
    chunk_rows: int = 65_536


def index_series(timeline: DataFrame, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Add per-machine row numbers and history columns to a timeline with unique keys.

    _idx: 0-based position in the machine's rows by datetime; _n: the machine's row count;
    _first: its first datetime; past_failures: earlier rows with failure_event 1 (double).
    """
    t = timeline.withColumn("_us", epoch_micros(F.col(T))).withColumn(
        "_b", F.floor(F.col("_us") / F.lit(layout.bucket_micros)).cast("long"))
    buckets = t.groupBy(M, "_b").agg(
        F.count(F.lit(1)).alias("_bn"),
        F.sum(F.col("failure_event")).alias("_bf"),
        F.min(T).alias("_bmin"),
    )
    before = Window.partitionBy(M).orderBy("_b").rowsBetween(UNB, -1)
    whole = Window.partitionBy(M)
    offsets = buckets.select(
        M, "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_start"),
        F.coalesce(F.sum("_bf").over(before), F.lit(0)).alias("_fail_before"),
        F.min("_bmin").over(whole).alias("_first"),
        F.sum("_bn").over(whole).alias("_n"),
    )
    x = t.join(offsets, on=[M, "_b"], how="inner")
    inb = Window.partitionBy(M, "_b").orderBy(T)
    return (
        x.withColumn("_idx", (F.col("_start") + F.row_number().over(inb) - 1).cast("long"))
        .withColumn("past_failures", (F.col("_fail_before") + F.coalesce(
            F.sum("failure_event").over(inb.rowsBetween(UNB, -1)), F.lit(0))).cast("double"))
        .drop("_b", "_start", "_fail_before")
    )


def chunk_series(indexed: DataFrame, back: int, ahead: int, layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """Assign rows to chunks of consecutive row numbers, copying `back` rows of history into
    the next chunk and `ahead` rows of horizon into the previous one (`_native` marks originals)."""
    c = max(layout.chunk_rows, back, ahead)
    chunk = F.floor(F.col("_idx") / F.lit(c)).cast("long")
    pos = F.col("_idx") - chunk * F.lit(c)
    copies = F.array(
        F.struct(chunk.alias("chunk"), F.lit(True).alias("native")),
        F.when((F.lit(back) > 0) & (pos >= F.lit(c - back)),
               F.struct((chunk + 1).alias("chunk"), F.lit(False).alias("native"))),
        F.when((F.lit(ahead) > 0) & (pos < F.lit(ahead)) & (chunk > 0),
               F.struct((chunk - 1).alias("chunk"), F.lit(False).alias("native"))),
    )
    return (indexed.withColumn("_copy", F.explode(F.filter(copies, lambda v: v.isNotNull())))
            .withColumn("_chunk", F.col("_copy.chunk")).withColumn("_native", F.col("_copy.native"))
            .drop("_copy"))


def _chunk_window() -> Window:
    return Window.partitionBy(M, "_chunk").orderBy("_idx")


def _sensor_windows(index: np.ndarray, values: np.ndarray, w: int) -> tuple[np.ndarray, ...]:
    """(min, max, mean, std) over the last ``w`` rows, for each row of ``values`` (sensor x reading, NaN if missing).

    ``index`` holds consecutive row numbers; blocks start at multiples of ``w``, so a result does not
    depend on where a chunk starts.
    """
    k, n = values.shape
    before = int(index[0]) % w if n else 0
    x = np.full((k, -(-(before + n) // w), w), np.nan)
    x.reshape(k, -1)[:, before:before + n] = values
    known = ~np.isnan(x)
    filled = np.where(known, x, 0.0)
    # Squares are summed around a value of the block, so that little is lost when the mean is large.
    base = np.take_along_axis(filled, known.argmax(axis=2)[..., None], axis=2)
    apart = np.where(known, x - base, 0.0)

    def running(step: int) -> list[np.ndarray]:
        """Smallest, largest, count, sum and squared deviations from the block's start, or with -1 from its end."""
        low, high, count, total, first, second = (
            f(v[..., ::step], axis=2)[..., ::step].reshape(k, -1) for f, v in (
                (np.fmin.accumulate, x), (np.fmax.accumulate, x), (np.cumsum, known), (np.cumsum, filled),
                (np.cumsum, apart), (np.cumsum, apart * apart)))
        return [low, high, count, total, np.maximum(second - first * first / np.maximum(count, 1), 0.0)]

    # The suffix at row i - w + 1 covers the part of the window in the previous block; when
    # i ends its block, the block is the whole window and only the prefix is used.
    head, tail = running(1), running(-1)
    for part, none in zip(tail, (np.nan, np.nan, 0, 0.0, 0.0), strict=True):
        part[:, w - 1:] = part[:, :part.shape[1] - w + 1].copy()
        part[:, :w - 1] = none
        part[:, w - 1::w] = none
    low, high = np.fmin(head[0], tail[0]), np.fmax(head[1], tail[1])
    (pn, ps, pv), (jn, js, jv) = head[2:], tail[2:]
    count = pn + jn
    with np.errstate(divide="ignore", invalid="ignore"):
        between = np.where((pn > 0) & (jn > 0), (js / jn - ps / pn) ** 2 * pn * jn / count, 0.0)
        mean, std = (ps + js) / count, np.sqrt((pv + jv + between) / count)
    return tuple(v[:, before:before + n] for v in (low, high, mean, np.where(count > 0, std, 0.0)))


def rolling_sensor_columns(chunked: DataFrame, sensors, window: int) -> DataFrame:
    """Trailing min, max, mean, population std, range and relative std over `window` rows.

    Needs chunks with at least window - 1 rows of history.  A chunk is worked on as arrays.
    """
    sfx = spec.window_suffix(window)
    names = [f"{s}_{stat}_{sfx}" for stat in ("min", "max", "mean", "std") for s in sensors]
    schema = types.StructType([*chunked.schema.fields, *[types.StructField(name, types.DoubleType()) for name in names]])

    def with_windows(chunk: pa.Table) -> pa.Table:
        index = chunk["_idx"].to_numpy()
        if (index[1:] < index[:-1]).any():
            chunk = chunk.take(np.argsort(index))
            index = chunk["_idx"].to_numpy()
        values = np.stack([chunk[s].to_numpy().astype(float) for s in sensors])
        for name, column in zip(names, np.concatenate(_sensor_windows(index, values, window)), strict=True):
            chunk = chunk.append_column(name, pa.array(column, from_pandas=True))
        return chunk

    x = chunked.groupBy(M, "_chunk").applyInArrow(with_windows, schema)
    finals = []
    for s in sensors:
        mean, std = F.col(f"{s}_mean_{sfx}"), F.col(f"{s}_std_{sfx}")
        finals += [
            (F.col(f"{s}_max_{sfx}") - F.col(f"{s}_min_{sfx}")).alias(f"{s}_range_{sfx}"),
            F.when(F.abs(mean) > F.lit(1e-8), std / mean).otherwise(F.lit(0.0)).alias(f"{s}_rstd_{sfx}"),
        ]
    return x.select("*", *finals)


def running_sums(chunked: DataFrame, cols) -> DataFrame:
    """Inclusive running sums `_cum_<c>` within each chunk (exact for integer counts)."""
    cw = _chunk_window().rowsBetween(UNB, 0)
    return chunked.select("*", *[F.sum(F.col(c)).over(cw).alias(f"_cum_{c}") for c in cols])


def trailing_sum(col: str, window: int) -> Column:
    """Sum of `col` over the row and up to window - 1 earlier rows (needs `_cum_<col>` and
    window rows of history in the chunk)."""
    cum = F.col(f"_cum_{col}")
    return cum - F.coalesce(F.lag(cum, window).over(_chunk_window()), F.lit(0))


def forward_any(col: str, horizon: int) -> Column:
    """1 when any of the next `horizon` rows has `col` > 0, else 0 (needs `horizon` rows ahead)."""
    cum = F.col(f"_cum_{col}")
    last = F.max(cum).over(Window.partitionBy(M, "_chunk"))
    ahead = F.coalesce(F.lead(cum, horizon).over(_chunk_window()), last)
    return F.when(ahead - cum > 0, F.lit(1)).otherwise(F.lit(0))


def as_coded_any(col: str, horizon: int) -> Column:
    """The legacy label: 1 when any row j with max(1, i - H + 2) <= j <= i + 1 has `col` > 0.

    A machine's first row never counts. Needs horizon - 1 rows of history and one ahead.
    """
    cum = F.col(f"_cum_{col}")
    cw = _chunk_window()
    upper = F.coalesce(F.lead(cum, 1).over(cw), cum)
    first = F.min(cum).over(Window.partitionBy(M, "_chunk"))
    lower = F.when(F.col("_idx") - F.lit(horizon - 1) >= 0, F.lag(cum, horizon - 1).over(cw)).otherwise(first)
    return F.when(upper - lower > 0, F.lit(1)).otherwise(F.lit(0))


def horizon_complete(horizon: int) -> Column:
    """The machine has at least `horizon` rows after this one."""
    return (F.col("_n") - 1 - F.col("_idx")) >= F.lit(horizon)


def horizon_end(horizon: int) -> Column:
    """Datetime of the row `horizon` rows later, null when there is none."""
    return F.lead(F.col(T), horizon).over(_chunk_window())


def age_days() -> Column:
    """Whole 24-hour periods since the machine's first datetime (needs `_first`, `_us`)."""
    return F.floor((F.col("_us") - epoch_micros(F.col("_first"))) / F.lit(DAY_MICROS)).cast("double")


def natives(chunked: DataFrame) -> DataFrame:
    return chunked.where(F.col("_native"))


def rolling_sensor_stats_time(timeline: DataFrame, sensors=spec.SENSORS, hours: int = 336,
                              chunk_hours: int | None = None) -> DataFrame:
    """Rolling sensor statistics over the time frame (t - hours, t] of each row's machine.

    Time is cut into blocks one frame long, so a frame spans the tail of the previous block
    and the head of its own. Running aggregates forward (head) and backward (tail) within
    each block are combined as for row windows; the tail starts at the first reading after
    t - hours, found by one running pass over readings merged with a probe at t - hours
    for every row. Series are also cut into time chunks (default four frames) carrying one
    frame of history, so long series spread over tasks. Linear in the rows.
    """
    frame = hours * HOUR_MICROS
    chunk = (chunk_hours or 4 * hours) * HOUR_MICROS
    if chunk < frame:
        raise ValueError("chunk_hours must be at least the frame length")
    sfx = spec.window_suffix(hours)
    t = timeline.select(M, T, *sensors).withColumn("_us", epoch_micros(F.col(T)))
    c = F.floor(F.col("_us") / F.lit(chunk)).cast("long")
    pos = F.col("_us") - c * F.lit(chunk)
    t = (t.withColumn("_copy", F.explode(F.filter(F.array(
            F.struct(c.alias("chunk"), F.lit(True).alias("native")),
            F.when(pos >= F.lit(chunk - frame), F.struct((c + 1).alias("chunk"), F.lit(False).alias("native")))),
            lambda v: v.isNotNull())))
         .withColumn("_chunk", F.col("_copy.chunk")).withColumn("_native", F.col("_copy.native")).drop("_copy")
         .withColumn("_tb", F.floor(F.col("_us") / F.lit(frame)).cast("long")))
    head = Window.partitionBy(M, "_chunk", "_tb").orderBy("_us").rowsBetween(UNB, 0)
    tail = Window.partitionBy(M, "_chunk", "_tb").orderBy(F.col("_us").desc()).rowsBetween(UNB, 0)
    aggs = []
    for s in sensors:
        v = F.col(s)
        aggs += [F.min(v).over(head).alias(f"_pmin_{s}"), F.max(v).over(head).alias(f"_pmax_{s}"),
                 F.count(v).over(head).alias(f"_pn_{s}"), F.sum(v).over(head).alias(f"_ps_{s}"),
                 F.var_pop(v).over(head).alias(f"_pv_{s}")]
    x = t.select("*", *aggs)
    taggs = []
    for s in sensors:
        v = F.col(s)
        taggs += [F.min(v).over(tail).alias(f"smin_{s}"), F.max(v).over(tail).alias(f"smax_{s}"),
                  F.count(v).over(tail).alias(f"sn_{s}"), F.sum(v).over(tail).alias(f"ss_{s}"),
                  F.var_pop(v).over(tail).alias(f"sv_{s}")]
    x = x.select("*", *taggs)
    tail_cols = [f"{p}_{s}" for s in sensors for p in ("smin", "smax", "sn", "ss", "sv")]
    data = x.select(M, "_chunk", "_us", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_key"),
                    F.struct(F.col("_tb").alias("tb"), *tail_cols).alias("_tail"))
    probes = x.where(F.col("_native")).select(
        M, "_chunk", (F.col("_us") - F.lit(frame)).alias("_us"), F.lit(0).alias("_kind"),
        F.col("_us").alias("_key"), F.lit(None).cast(data.schema["_tail"].dataType).alias("_tail"))
    # Descending time, probes before readings at equal time: the last reading seen before a
    # probe is the earliest one strictly after t - hours.
    seek = Window.partitionBy(M, "_chunk").orderBy(F.col("_us").desc(), F.col("_kind")).rowsBetween(UNB, -1)
    found = data.unionByName(probes).select(
        M, "_chunk", "_kind", "_key", F.last("_tail", ignorenulls=True).over(seek).alias("_j"))
    found = found.where(F.col("_kind") == 0).select(M, "_chunk", F.col("_key").alias("_us"), "_j")
    y = x.where(F.col("_native")).drop(*tail_cols).join(found, on=[M, "_chunk", "_us"], how="left")
    use = F.col("_j").isNotNull() & (F.col("_j.tb") == F.col("_tb") - 1)
    out = [F.col(M), F.col(T)]
    for s in sensors:
        pn = F.col(f"_pn_{s}")
        jn = F.when(use, F.col(f"_j.sn_{s}")).otherwise(F.lit(0))
        ps = F.coalesce(F.col(f"_ps_{s}"), F.lit(0.0))
        js = F.when(use, F.coalesce(F.col(f"_j.ss_{s}"), F.lit(0.0))).otherwise(F.lit(0.0))
        n = pn + jn
        mean_p, mean_j = F.try_divide(ps, pn.cast("double")), F.try_divide(js, jn.cast("double"))
        m2 = (F.coalesce(F.col(f"_pv_{s}") * pn, F.lit(0.0))
              + F.when(jn > 0, F.coalesce(F.col(f"_j.sv_{s}") * jn, F.lit(0.0))).otherwise(F.lit(0.0))
              + F.when((pn > 0) & (jn > 0), (mean_j - mean_p) * (mean_j - mean_p) * pn * jn / n)
              .otherwise(F.lit(0.0)))
        mn = F.least(F.col(f"_pmin_{s}"), F.when(use, F.col(f"_j.smin_{s}")))
        mx = F.greatest(F.col(f"_pmax_{s}"), F.when(use, F.col(f"_j.smax_{s}")))
        mean = F.when(n > 0, (ps + js) / n)
        std = F.when(n > 0, F.sqrt(F.greatest(m2 / n, F.lit(0.0)))).otherwise(F.lit(0.0))
        out += [mn.alias(f"{s}_min_{sfx}"), mx.alias(f"{s}_max_{sfx}"), mean.alias(f"{s}_mean_{sfx}"),
                std.alias(f"{s}_std_{sfx}"), (mx - mn).alias(f"{s}_range_{sfx}"),
                F.when(F.abs(mean) > F.lit(1e-8), std / mean).otherwise(F.lit(0.0)).alias(f"{s}_rstd_{sfx}")]
    return y.select(*out)
