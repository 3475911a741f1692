"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb

TABLES = ("race", "riders", "stages_info", "stage_routes", "result_snapshots", "route_snapshots")


def reference_sql(module: str, name: str) -> str:
    """The text of ``name``.sql shipped beside the code of ``module`` (a package path)."""
    return resources.files(module).joinpath(f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v + 0.0:.6e}")
    if isinstance(v, dict):
        return (2, tuple(_sort_key(v[k]) for k in sorted(v)))
    if isinstance(v, list):
        return (3, tuple(_sort_key(x) for x in v))
    return (4, str(v))


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return set(a) == set(b) and all(same(a[k], b[k], rel, abs_tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches(df, tables_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Spark rows of ``df`` equal the SQL rows as multisets, columns matched by name."""
    cols, expected_rows = duckdb_rows(tables_dir, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    names = sorted(cols)
    got = [[_plain(r[c]) for c in names] for r in df.collect()]
    idx = [cols.index(c) for c in names]
    want = [[_plain(row[i]) for i in idx] for row in expected_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert same(g, w, rel, abs_tol), f"\n got  {dict(zip(names, g))}\n want {dict(zip(names, w))}"
