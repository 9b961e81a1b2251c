"""Paths of the test tables, and comparison of DataFrames with SQL over them."""

import os
from collections import Counter

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("people_lines", "infected_lines", "customers", "purchases", "report_deliveries")


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def rows_of_spark(df):
    return Counter(tuple(r) for r in df.collect())


def rows_of_sql(con, sql):
    return Counter(tuple(r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql):
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
