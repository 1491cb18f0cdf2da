"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["sheet_rows", "result_files", "race_results", "legacy_results", "race_dates", "manual_results", "member_export",
          "member_updates", "calendar_pages", "distance_overrides"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_rows, duck_rows, name=""):
    assert len(spark_rows) == len(duck_rows), (name, len(spark_rows), len(duck_rows))
    diffs = [(a, b) for a, b in zip(spark_rows, duck_rows) if a != b]
    assert not diffs, (name, diffs[:5])
