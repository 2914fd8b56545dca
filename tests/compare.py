"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

TABLES = [
    "archive_files",
    "ixbrl_docs",
    "financials",
    "company_meta",
    "register_snapshot",
    "profile_responses",
    "officer_responses",
    "search_responses",
    "sync_ledger",
    "company_charges",
    "insolvency_events",
]


def duckdb_rows(sql: str, tables_root: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v])
    if isinstance(v, bytes | bytearray):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df, sql: str, tables_root: str, columns: list[str] | None = None) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_root)
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = columns or s_cols
    idx = [s_cols.index(c) for c in keep]
    a = Counter(tuple(_norm(r[i]) for i in idx) for r in s_rows)
    b = Counter(tuple(_norm(r[i]) for i in idx) for r in d_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(a.values())} sql={sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}"
        )
    return sum(a.values())
