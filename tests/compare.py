"""Helpers that compare a Spark DataFrame with DuckDB reference SQL on stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("pos_lines", "sales_uploads", "export_files", "eval_sheet", "push_sheet",
          "tier_rows", "rule_docs", "run_archive")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_equal(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    """Order-insensitive comparison with a tolerance on floating values."""
    key = lambda r: tuple("" if x is None else str(x) for x in r)
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first differing row:\n spark {x}\n sql   {y}"
    return True, ""


def check_against_sql(df, sql: str, folder: str):
    cols = df.columns
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    got = res.fetchall()
    idx = [names.index(c) for c in cols]
    got = [tuple(r[i] for i in idx) for r in got]
    ok, msg = rows_equal(df.collect(), got, cols)
    assert ok, msg
