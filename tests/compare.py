"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["invoice_lines", "export_text", "file_deliveries"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, digits=9):
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=_key)
    if a == b:
        return True, ""
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} vs duckdb {y}"
    return False, "?"


def compare(df, sql: str, base_dir: str, digits=9):
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} vs duckdb {names}"
    return rows_equal(spark_rows, duck_rows, digits)
