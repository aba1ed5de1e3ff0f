"""Exact quantiles (linear interpolation at position (n - 1) p) without sorting whole columns.

Spark's exact ``percentile`` keeps every value of a group in memory. Here the values that
hold a wanted rank are closed in on, pass by pass. Each pass cuts the open ranges into
cells and counts the values of each cell; the cell that holds the rank, from its smallest
to its largest value, is the next range. A range of few values is cut into single values.

Values are compared by their bits, read as whole numbers in the same order, so a pass
narrows a range of doubles by the same factor whatever their distribution, and the number
of passes is bounded. Tasks pass on counts only: what is shuffled and what reaches the
driver depends on the number of ranges and cells, not on how many values there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.operators.common import row_blocks

# Cells that one pass cuts a range into, at most.
ACCURACY = 4096
# Most values of a range that are told apart one by one.
MAX_GATHERED = 10_000
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _keys(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the values; -0.0 counts as 0.0."""
    if values.dtype.kind != "f":
        return values.astype(np.int64)
    bits = (values.astype(np.float64) + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & HIGHEST)


def _value_of(key: int, whole: bool):
    if whole:
        return key
    return float(np.int64(key if key >= 0 else key ^ HIGHEST).view(np.float64))


def _cells(keys: np.ndarray, low: int, high: int, shift: int) -> tuple[np.ndarray, ...]:
    """(cell, count, smallest, largest) of the sorted keys from ``low`` to ``high``, in cells of 2^shift."""
    part = keys[np.searchsorted(keys, low):np.searchsorted(keys, high, side="right")]
    cell = (part.view(np.uint64) - np.int64(low).view(np.uint64)) >> np.uint64(shift)
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(cell)), bool), cell[1:] != cell[:-1])))
    ends = np.append(starts[1:], len(part))[:len(starts)]
    return cell[starts].astype(np.int64), ends - starts, part[starts], part[ends - 1]


def _count_cells(df: DataFrame, columns, group_col: str | None, wanted: dict | None, first_shift: int,
                 finite: bool = False) -> dict:
    """{(column, group, low): [(smallest, largest, count) of each filled cell, ascending]}.

    ``wanted`` has (low, high, shift) of the open ranges for each (column, group); without it, all
    values of every column and group are counted.
    """
    kind = df.schema[group_col].dataType if group_col else T.IntegerType()
    schema = T.StructType([T.StructField("col", T.StringType()), T.StructField("grp", kind), *[
        T.StructField(c, T.LongType()) for c in ("low", "cell", "n", "least", "most")]])
    columns = list(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            groups = pc.unique(block["_g"]).to_pylist() if group_col else [None]
            for g in groups:
                rows = block
                if group_col:
                    rows = block.filter(pc.is_null(block["_g"]) if g is None else pc.equal(block["_g"], g))
                for c in columns:
                    ranges = [(LOWEST, HIGHEST, first_shift)] if wanted is None else wanted.get((c, g), [])
                    if ranges:
                        values = rows[c].drop_null().to_numpy()
                        keys = _keys(values[np.isfinite(values)] if finite else values)
                        # Only what lies in an open range is sorted.
                        keys = np.sort(keys[(keys >= min(r[0] for r in ranges)) & (keys <= max(r[1] for r in ranges))])
                    for low, high, shift in ranges:
                        cell, n, least, most = _cells(keys, low, high, shift)
                        if wanted is None and not len(cell):
                            # A group without values is known all the same.
                            cell, n, least, most = [0], [0], [None], [None]
                        yield pa.RecordBatch.from_arrays([
                            pa.array([c] * len(cell), pa.string()), pa.array([g] * len(cell), block["_g"].type),
                            pa.array([low] * len(cell), pa.int64()), *[pa.array(x, pa.int64())
                                                                       for x in (cell, n, least, most)]],
                            ["col", "grp", "low", "cell", "n", "least", "most"])

    read = columns if wanted is None else sorted({c for c, _ in wanted})
    group = F.col(group_col) if group_col else F.lit(None).cast("int")
    cells = df.select(group.alias("_g"), *read).mapInArrow(count, schema).groupBy("col", "grp", "low", "cell").agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"))
    found: dict = {}
    table = cells.toArrow()
    for c, g, low, *counted in zip(*(table[x].to_pylist() for x in ("col", "grp", "low", "least", "most", "n"))):
        found.setdefault((c, g, low), []).append(tuple(counted))
    return {k: sorted(v, key=lambda x: (x[0] is not None, x[0])) for k, v in found.items()}


def _locate(cells: list, rank: int) -> tuple[int, int, int, int]:
    """(smallest, largest, count) of the cell that holds the 0-based rank, and the rank within it."""
    for least, most, n in cells:
        if rank < n:
            return least, most, n, rank
        rank -= n
    raise ValueError("rank beyond the values")


def _shift(low: int, high: int, n: int, accuracy: int) -> int:
    return 0 if n <= MAX_GATHERED else max(0, (high - low).bit_length() - int(math.log2(accuracy)))


def _known_cells(spans: dict) -> dict:
    """What a first pass would find, as one cell for each column."""
    ends = lambda span: _keys(np.array(span[1:], np.float64)).tolist() if span[0] else (None, None)
    return {(c, None, LOWEST): [(*ends(span), span[0])] for c, span in spans.items()}


def _ranked(df: DataFrame, columns, group_col: str | None, ranks_of, accuracy: int, finite: bool = False,
            spans: dict | None = None) -> dict:
    """{(column, group): (n, {rank: key})} for the 0-based ranks that ``ranks_of(n)`` asks for."""
    first = _known_cells(spans) if spans is not None else _count_cells(
        df, columns, group_col, None, 64 - int(math.log2(accuracy)), finite)
    out, open_ranks = {}, {}
    for (c, g, _), cells in first.items():
        n = sum(x[2] for x in cells)
        out[(c, g)] = (n, {})
        for rank in ranks_of(n) if n else ():
            open_ranks[(c, g, rank)] = _locate([x for x in cells if x[2]], rank)
    while open_ranks:
        for key, (low, high, _, _) in list(open_ranks.items()):
            if low == high:
                out[key[:2]][1][key[2]] = low
                del open_ranks[key]
        if not open_ranks:
            break
        wanted: dict = {}
        for (c, g, _), (low, high, n, _) in open_ranks.items():
            wanted.setdefault((c, g), set()).add((low, high, _shift(low, high, n, accuracy)))
        found = _count_cells(df, columns, group_col, wanted, 0, finite)
        open_ranks = {key: _locate(found[(*key[:2], low)], rank) for key, (low, _, _, rank) in open_ranks.items()}
    return out


def _typed(df: DataFrame, columns, group_col: str | None, cast: str | None) -> DataFrame:
    value = lambda c: F.col(c).cast(cast) if cast else F.col(c)
    return df.select(*[group_col] if group_col else [], *[value(c).alias(c) for c in columns])


def exact_quantiles(df: DataFrame, columns, probs, group_col: str | None = None,
                    accuracy: int = ACCURACY, cast: str | None = "double", finite: bool = False,
                    spans: dict | None = None) -> dict:
    """{(column, group): {"n": count, "q": [value per prob]}} over non-null values, with ``finite`` only finite ones.

    ``group_col`` splits each column by that column's values (few distinct values).
    A column with no values maps to n = 0 and null quantiles.  A pass over the rows cuts a range
    of values into at most ``accuracy`` cells; the result does not depend on it.  ``spans`` gives
    (count, smallest, largest) of each column's values, if they are known, which saves the first pass;
    it is for doubles without groups.
    """
    places = lambda n: [((n - 1) * p, int(math.floor((n - 1) * p))) for p in probs]
    ranks = lambda n: {r for _, low in places(n) for r in (low, min(low + 1, n - 1))}
    result = {} if group_col else {(c, None): {"n": 0, "q": [None] * len(probs)} for c in columns}
    typed = _typed(df, columns, group_col, cast)
    whole = {f.name: isinstance(f.dataType, T.IntegralType) for f in typed.schema}
    for (c, g), (n, keys) in _ranked(typed, columns, group_col, ranks, accuracy, finite, spans).items():
        found = []
        for place, low in places(n) if n else ():
            v0, v1 = (_value_of(keys[r], whole[c]) for r in (low, min(low + 1, n - 1)))
            found.append(v0 + (v1 - v0) * (place - low) if place > low else v0)
        result[(c, g)] = {"n": n, "q": found or [None] * len(probs)}
    return result


def order_statistic(df: DataFrame, column: str, rank: int, cast: str | None = "long",
                    accuracy: int = ACCURACY):
    """The value at 0-based position `rank` among the sorted non-null values of `column`."""
    typed = _typed(df, [column], None, cast)
    found = _ranked(typed, [column], None, lambda n: [rank] if 0 <= rank < n else [], accuracy)
    keys = found.get((column, None), (0, {}))[1]
    return _value_of(keys[rank], isinstance(typed.schema[column].dataType, T.IntegralType)) if keys else None
