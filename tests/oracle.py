"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from string import Template

import duckdb

TABLES = ["fact_revenue", "fact_opex", "fact_fx_rates", "dim_division", "dim_product",
          "dim_customer", "dim_cost_center", "dim_currency", "late_returns", "budget_reforecast",
          "revenue_plan", "gl_revenue"]


def duckdb_rows(sf_dir: str, sql: str, **params) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(Template(sql).substitute(**params))
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_df, sf_dir: str, sql: str, key: list[str] | None = None,
              ordered: bool = False, **params) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    names, expected = duckdb_rows(sf_dir, sql, **params)
    got_rows = spark_df.collect()
    got_names = spark_df.columns
    problems = []
    if [n.lower() for n in names] != [n.lower() for n in got_names]:
        problems.append(f"columns differ: spark {got_names} sql {names}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} sql {len(exp)}")
    if key is not None:
        idx = [got_names.index(k) for k in key]
        def kf(r):
            return _key([r[i] for i in idx])
    else:
        kf = _key
    if not ordered:
        got, exp = sorted(got, key=kf), sorted(exp, key=kf)
    for i, (g, e) in enumerate(zip(got, exp)):
        if not _close(g, e):
            bad = [(n, gv, ev) for n, gv, ev in zip(names, g, e) if not _close(gv, ev)]
            problems.append(f"row {i}: {bad[:4]} | spark {g} | sql {e}")
            if len(problems) > 5:
                break
    return problems
