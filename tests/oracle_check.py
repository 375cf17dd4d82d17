"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["ed_visits", "dispensings", "area_lookup", "hospital_discharges", "outpatient_contacts"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b, rel=1e-9, abs_=1e-7) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a == dt.datetime(b.year, b.month, b.day)
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    problems = []
    rel = con.sql(sql)
    if list(spark_df.columns) != list(rel.columns):
        problems.append(f"columns differ: spark={spark_df.columns} sql={rel.columns}")
        return problems
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark={a}\n   sql={b}")
            if len(problems) >= max_report:
                break
    return problems
