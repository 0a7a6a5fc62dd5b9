"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows.

Values are normalised so that both engines' Python values compare equal:
timestamps become UTC epoch microseconds, structs become tuples of their
fields in order, lists keep their order, bytes stay bytes.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("create_log", "feed_lines", "api_calls")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v] if isinstance(v, list) else tuple(norm(x) for x in v)
    return v


def _hashable(v):
    if isinstance(v, list):
        return ("list", tuple(_hashable(x) for x in v))
    if isinstance(v, tuple):
        return tuple(_hashable(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(_hashable(tuple(norm(r[c]) for c in cols)) for r in df.collect())


def duck_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"the SQL result lacks columns {missing}; has {names}")
    idx = [names.index(c) for c in cols]
    return Counter(_hashable(tuple(norm(row[i]) for i in idx)) for row in rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    lacking = list((want - got).items())[:limit]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {lacking}")
