"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("telemetry", "errors", "maint", "failures", "machines", "score_requests", "scoring_model")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v + 1e-9, 5)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 2e-5 + 1e-7 * abs(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 2e-5 + 1e-7 * abs(b)
    return a == b


def assert_same(spark_df, con, sql, columns=None, key=None):
    """Multiset equality of rows; doubles agree to about five decimals."""
    columns = columns or spark_df.columns
    got_rows = spark_df.select(*columns).collect()
    got = [tuple(_norm(r[c]) for c in columns) for r in got_rows]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    pos = [names.index(c) for c in columns]
    exp = [tuple(_norm(rec[i]) for i in pos) for rec in cur.fetchall()]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if key:
        idx = [columns.index(k) for k in key]
        got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        exp.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        got.sort(key=_sort_key)
        exp.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
