"""Compare a Spark result with DuckDB running reference SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tidemark.sources.tables import TABLES


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def as_multiset(rows):
    out = {}
    for r in rows:
        k = tuple(_norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


def assert_same(df, base: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a != b:
        only_s = [k for k in a if a.get(k, 0) != b.get(k, 0)][:5]
        only_d = [k for k in b if a.get(k, 0) != b.get(k, 0)][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"spark-only e.g. {only_s}; duckdb-only e.g. {only_d}"
        )
    return len(s_rows)
