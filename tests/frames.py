"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "subscribers", "landing_lines", "score_requests", "score_responses",
    "holdout_scores", "model_runs", "churn_reports",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    return ("val", v)


def _close(a, b, tol):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] in ("list", "map"):
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def duck_records(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, r)) for r in cur.fetchall()]


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-9):
    """Multiset equality of a Spark result and a DuckDB query, columns by name,
    floats within tol, NULL equal to NULL and NaN equal to NaN."""
    cols = list(spark_df.columns)
    names, records = duck_records(con, sql)
    assert names == cols, (names, cols)
    left = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    right = rows_of(records, cols)
    assert len(left) == len(right), (len(left), len(right))
    key = lambda row: tuple(repr(x[0]) + repr(x[1:]) if x[0] != "num" else "num%.6g" % x[1] for x in row)
    left.sort(key=key)
    right.sort(key=key)
    for a, b in zip(left, right):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)


def assert_same_frames(got, want, tol: float = 1e-9):
    """Multiset equality of two Spark results with the same columns."""
    cols = list(want.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    left = rows_of([r.asDict(recursive=True) for r in got.collect()], cols)
    right = rows_of([r.asDict(recursive=True) for r in want.collect()], cols)
    assert len(left) == len(right), (len(left), len(right))
    key = lambda row: tuple(repr(x[0]) + repr(x[1:]) if x[0] != "num" else "num%.6g" % x[1] for x in row)
    left.sort(key=key)
    right.sort(key=key)
    for a, b in zip(left, right):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
