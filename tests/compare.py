"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("experience_events", "form_interactions", "profile_snapshot_export", "query_log", "remote_templates", "local_templates")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5):
    from collections import Counter

    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    return list((ca - cb).elements())[:limit], list((cb - ca).elements())[:limit]


def assert_same(spark_df, base_dir: str, sql: str):
    cols, expected = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = rows_of(spark_df.collect())
    only_spark, only_sql = multiset_diff(got, expected)
    assert not only_spark and not only_sql, f"{len(got)} vs {len(expected)} rows\nspark only: {only_spark}\nsql only: {only_sql}"
    return got
