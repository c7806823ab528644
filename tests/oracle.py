"""Compare Spark results with DuckDB results of SQL statements as multisets."""

from __future__ import annotations

import collections
import contextlib
import datetime as dt
import io
import decimal
import math
import os

import duckdb

SOURCE_TABLES = [
    "order_lines", "customer_docs", "addresses", "products", "cytology_samples", "diagnosis_cases",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else ("num", float(f"{v:.6g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) <= 2**53 else ("num", str(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[collections.Counter, list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return collections.Counter(tuple(norm(x) for x in r) for r in cur.fetchall()), cols


def assert_same(df, con, sql: str) -> None:
    want, cols = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    only_got = list((got - want).elements())[:3]
    only_want = list((want - got).elements())[:3]
    assert got == want, f"only in Spark: {only_got}; only in SQL: {only_want}"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
