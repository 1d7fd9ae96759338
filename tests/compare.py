"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from kerbside.schemas import LANDED

FLOAT_TOL = 1e-6


def duckdb_result(landing_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in (_norm(v) for v in row))


def same_rows(spark_rows, ref_rows, columns):
    """Assert two row lists are equal as multisets (floats within tolerance)."""
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        for i, (p, q) in enumerate(zip(x, y)):
            if isinstance(p, float) and isinstance(q, float):
                assert abs(p - q) <= FLOAT_TOL * max(1.0, abs(q)), f"{columns[i]}: {p} != {q} in {x} vs {y}"
            else:
                assert p == q, f"{columns[i]}: {p!r} != {q!r} in {x} vs {y}"
