"""Comparing a Spark result with a DuckDB statement over the same source tables."""

import decimal
import glob
import os

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{source_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def assert_same(spark_df, con, sql):
    result = con.execute(sql)
    duck_cols = [d[0].lower() for d in result.description]
    assert [c.lower() for c in spark_df.columns] == duck_cols
    got, want = rows(spark_df.collect()), rows(result.fetchall())
    assert len(got) == len(want)
    assert got == want
