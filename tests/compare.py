"""Comparing a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["txn_messages", "txn_store", "search_docs", "collection_docs"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), "" if v is None else (v if not isinstance(v, float) else round(v, 2))) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-9)
    return a == b


def diff(spark_rows, duck_rows, rel: float = 1e-6, limit: int = 5) -> list[str]:
    """Multiset difference with relative tolerance on floats; empty when equal."""
    a = sorted(normalise(spark_rows), key=_key)
    b = sorted(normalise(duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"spark {x!r} != duckdb {y!r}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, con, sql: str, rel: float = 1e-6) -> list[str]:
    spark_rows = [tuple(r) for r in df.collect()]
    cols = df.columns
    duck_rel = con.sql(sql)
    duck_cols = duck_rel.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {cols} vs {duck_cols}")
    return problems + diff(spark_rows, duck_rel.fetchall(), rel)
