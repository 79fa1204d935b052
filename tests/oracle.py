"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base_dir: str):
    """A DuckDB connection with every raw table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _sort_key(v):
    if isinstance(v, tuple) and v and v[0] == "f":
        x = v[1]
        return ("f", x if math.isinf(x) or x == int(x) else float(f"{x:.5g}"))
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(_sort_key(r)))


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if a and b and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, base_dir: str, sql: str) -> int:
    """Assert ``df`` equals the SQL result as a multiset of rows, columns in order."""
    con = duck(base_dir)
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    assert [c.lower() for c in df.columns] == expected_cols, (df.columns, rel.columns)
    expected = _rows(rel.fetchall())
    got = _rows(df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert _same(g, e), (g, e)
    return len(got)
