"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same raw files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("groups_raw", "events_raw", "users_raw", "venues_raw")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canonical(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return canonical(v.asDict(), places)
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x, places)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(spark_df, source_dir: str, sql: str, places: int = 6) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left = Counter(tuple(canonical(v, places) for v in r) for r in s_rows)
    right = Counter(tuple(canonical(v, places) for v in r) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_duck = list((right - left).elements())[:5]
    assert not only_spark and not only_duck, (
        f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
    )
