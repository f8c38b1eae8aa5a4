"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math
import os


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return round(float(v), digits)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def same_rows(spark_rows, duck_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    return a == b, a, b


def duckdb_query(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the Parquet tables of ``data_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute("CREATE VIEW %s AS SELECT * FROM read_parquet('%s')"
                        % (name[:-len(".parquet")], os.path.join(data_dir, name)))
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
