"""Comparison helpers: run reference SQL in DuckDB and compare result bags with tolerance."""

import glob
import math
import os

import duckdb


def duck_connection(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def spark_rows(df, columns: list[str]):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6) if math.isfinite(v) else str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    return ("v", v)


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def assert_same_bag(actual, expected, rel=1e-9, abs_tol=1e-9, key=None):
    """Rows compared as bags; floats (also inside lists) within tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sort_key = key or (lambda r: repr(tuple(_norm(v) for v in r)))
    a_sorted = sorted(actual, key=sort_key)
    e_sorted = sorted(expected, key=sort_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, e)), f"{a} != {e}"
