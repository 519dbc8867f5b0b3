"""Compare a Spark query with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb

import leadflow

SQL_DIRS = [Path(leadflow.__file__).parent / d for d in ("operators/sql", "plans/sql", "streaming/sql", "sources/sql")]


def oracle_text(name: str) -> str:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise FileNotFoundError(name)


def has_oracle(name: str) -> bool:
    return any((d / f"{name}.sql").exists() for d in SQL_DIRS)


def run_oracle(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_matches(df, root: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    o_cols, o_rows = run_oracle(root, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in o_cols], (s_cols, o_cols)
    a, b = normalise(s_rows), normalise(o_rows)
    if a != b:
        only_s = [r for r in a if r not in b][:5]
        only_o = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} oracle rows; spark only {only_s}; oracle only {only_o}")
    return len(a)
