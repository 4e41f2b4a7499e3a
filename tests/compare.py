"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("api_responses", "response_backlog", "bronze_items", "story_snapshots", "comments", "extra_stopwords")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns]
    return Counter(tuple(_canon(x) for x in rec) for rec in pdf.itertuples(index=False, name=None))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert the Spark result and the SQL result hold the same rows; return the count."""
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    expected = Counter(tuple(_canon(x) for x in rec) for rec in rel.fetchall())
    got = spark_df.toPandas()
    assert list(got.columns) == expected_cols, (list(got.columns), expected_cols)
    a, b = rows(got, list(got.columns)), expected
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
    return sum(a.values())


def assert_same_written(df, con, sql: str, folder: str) -> None:
    """Like :func:`assert_same`, for results of millions of rows: DuckDB compares them, from Parquet files in ``folder``."""
    df.write.mode("overwrite").parquet(folder)
    columns = ", ".join(f'"{c}"' for c in df.columns)
    con.sql(f"CREATE TEMP TABLE expected AS SELECT {columns} FROM ({sql.rstrip().rstrip(';')})")
    con.sql(f"CREATE TEMP TABLE got AS SELECT {columns} FROM '{folder}/*.parquet'")
    for one, other in (("expected", "got"), ("got", "expected")):
        assert con.sql(f"SELECT * FROM {one} EXCEPT ALL SELECT * FROM {other} LIMIT 3").fetchall() == []
