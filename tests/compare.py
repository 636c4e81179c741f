"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def _norm(v, json_col=False):
    if v is None:
        return None
    if json_col:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, json_cols=(), ordered=False):
    cols = spark_df.columns
    got = spark_rows(spark_df)
    jidx = {cols.index(c) for c in json_cols}
    g = [tuple(_norm(v, i in jidx) for i, v in enumerate(r)) for r in got]
    e = [tuple(_norm(v, i in jidx) for i, v in enumerate(r)) for r in duck_rows]
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for a, b in zip(g, e):
        assert _close(a, b), f"row mismatch:\n got      {a}\n expected {b}"


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if isinstance(x, tuple) and isinstance(y, tuple) and x[0] == "f" and y[0] == "f":
            if math.isclose(x[1], y[1], rel_tol=1e-7, abs_tol=1e-9):
                continue
        if isinstance(x, tuple) and isinstance(y, tuple) and {x[0], y[0]} <= {"f", "dec", "i"}:
            if math.isclose(float(x[1]), float(y[1]), rel_tol=1e-9, abs_tol=1e-9):
                continue
        return False
    return True
