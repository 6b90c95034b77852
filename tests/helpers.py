"""Comparison of job output with equivalent SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "site_visits", "bank_contacts", "quotes", "sales_reps", "flowers",
    "wholesale_spend", "cell_scans", "libsvm_lines",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, folder: str) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; returns the row count."""
    got = normalized(spark_df.collect())
    want = normalized(duck_rows(sql, folder))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
    return len(got)
