"""Compare a Spark DataFrame with a DuckDB query over the same tables.

Rows are matched as bags. Doubles are compared with a tolerance, because sums
of doubles depend on the order in which an engine adds them: rows are grouped
by their non-double values and, within a group, the sorted double vectors
must agree to ``REL_TOL``.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb
from pyspark.sql import DataFrame

TABLES = ["assessments", "workbooks", "code_map", "pillar_config", "run_requests"]
REL_TOL = 1e-9
ABS_TOL = 1e-9


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


class _F(float):
    """Marker for a double that is compared with tolerance."""


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return _F(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    key, floats = [], []
    for x in row:
        if isinstance(x, _F):
            key.append("<f>")
            floats.append(float(x))
        elif isinstance(x, int) and not isinstance(x, bool):
            key.append(float(x))
        else:
            key.append(x)
    return tuple(key), tuple(floats)


def _group(rows):
    out = defaultdict(list)
    for r in rows:
        k, f = _split(tuple(_norm(x) for x in r))
        out[k].append(f)
    return out


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)


def diff_rows(a_rows, b_rows, show: int = 5) -> str | None:
    a, b = _group(a_rows), _group(b_rows)
    problems = []
    for k in set(a) | set(b):
        fa, fb = sorted(a.get(k, [])), sorted(b.get(k, []))
        if len(fa) != len(fb):
            problems.append(f"{k}: {len(fa)} vs {len(fb)} rows")
            continue
        for x, y in zip(fa, fb):
            if not all(_close(p, q) for p, q in zip(x, y)):
                problems.append(f"{k}: {x} vs {y}")
                break
    if not problems:
        return None
    na = sum(len(v) for v in a.values())
    nb = sum(len(v) for v in b.values())
    return f"{na} vs {nb} rows; {len(problems)} differing groups, e.g.\n  " + "\n  ".join(problems[:show])


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, show: int = 5) -> str | None:
    """None when Spark and DuckDB hold the same bag of rows, else a report."""
    return diff_rows(df.collect(), con.execute(sql).fetchall(), show)
