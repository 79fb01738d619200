"""Helpers shared by the tests: table folders, DuckDB reference runs and
order-insensitive comparison of results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("geo_dim", "survey_responses", "indicator_payloads", "profile_payloads",
          "gdp_store", "rpp_store", "profile_store")


def data_dir(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), x if not isinstance(x, (tuple,)) else str(x))
                 if x is not None else (True, "", 0) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def compare_with_sql(df, sql: str, tables_dir: str, rel: float = 1e-9, columns=None) -> None:
    """Assert that ``df`` and the DuckDB result hold the same rows (any order)."""
    cols, got = spark_rows(df)
    ref_cols, expected = duckdb_rows(sql, tables_dir)
    columns = columns or ref_cols
    missing = [c for c in columns if c not in cols]
    assert not missing, f"columns missing from result: {missing}"
    pick = [cols.index(c) for c in columns]
    ref_pick = [ref_cols.index(c) for c in columns]
    got = sorted((tuple(r[i] for i in pick) for r in got), key=_sort_key)
    expected = sorted((tuple(_norm(r[i]) for i in ref_pick) for r in expected), key=_sort_key)
    assert len(got) == len(expected), f"row count {len(got)} != reference {len(expected)}"
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row differs:\n got {g}\n ref {e}"
