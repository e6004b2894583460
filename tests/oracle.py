"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["balance_ledger", "user_profile", "ledger_lines", "fund_yield", "bank_rates"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(spark_df, con, sql, ordered: bool = False, rel: float = 1e-9):
    """Return a list of differences (empty when equal)."""
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns {spark_df.columns} != {cols}")
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got, expected):
        if len(g) != len(e) or not all(_close(a, b, rel) for a, b in zip(g, e)):
            problems.append(f"row {g} != {e}")
            if len(problems) > 5:
                break
    return problems
