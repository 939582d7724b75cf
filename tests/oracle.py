"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import duckdb
from pyspark.sql import Row

from stockflow import schemas


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in schemas.TABLES:
        path = os.path.join(source, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Row):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, source: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as readable lines (empty when equal)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(source, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a = collections.Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = collections.Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    if only_spark or only_sql:
        problems.append(f"{len(s_rows)} spark rows, {len(d_rows)} sql rows")
        problems += [f"spark only: {r}" for r in sorted(only_spark, key=repr)[:limit]]
        problems += [f"sql only: {r}" for r in sorted(only_sql, key=repr)[:limit]]
    return problems
