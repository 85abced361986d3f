"""Run expected-rows SQL in DuckDB over a folder of parquet tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 9))
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("4bytes", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("5list", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("6time", v.replace(tzinfo=None))
    if hasattr(v, "asDict"):
        return ("7row", tuple(_norm(x) for x in v))
    return ("8text", str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    if a == e:
        return
    extra = [r for r in a if r not in e][:5]
    missing = [r for r in e if r not in a][:5]
    raise AssertionError(
        f"{label}: {len(a)} rows vs {len(e)} expected\n extra: {extra}\n missing: {missing}"
    )
