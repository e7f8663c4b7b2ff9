"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["tweet_lines", "raw_records", "processed_records", "stored_tweets", "lemma_lines",
          "lexicon_lines"]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v + 0.0, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5):
    """Return None when both give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    d_rows = [tuple(norm(x) for x in r) for r in d_rows]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = Counter(map(repr, s_rows)), Counter(map(repr, d_rows))
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"{sum((a - b).values())} rows only in spark, {sum((b - a).values())} only in sql\n"
            f"spark: {only_s}\nsql:   {only_d}")
