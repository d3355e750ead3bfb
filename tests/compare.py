"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalize_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql, ordered: bool = False):
    cols = df.columns
    got_raw = [tuple(r) for r in df.collect()]
    exp_raw = con.execute(sql).fetchall()
    exp_cols = [d[0] for d in con.description]
    assert [c.lower() for c in cols] == [c.lower() for c in exp_cols], (cols, exp_cols)
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in got_raw]
        exp = [tuple(_norm(v) for v in r) for r in exp_raw]
    else:
        got, exp = normalize_rows(got_raw), normalize_rows(exp_raw)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e), (g, e)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b
