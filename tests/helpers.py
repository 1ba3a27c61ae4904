"""Multiset comparison of Spark results with the reference SQL run in DuckDB."""

from __future__ import annotations

import collections

import duckdb

from cardwatch.plans import sql as refsql

TABLES = ("card_transactions", "feed_files", "terminal_snapshots", "blacklist_entries", "cards", "accounts",
          "cardholders", "load_ledger", "past_reports")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows, cols):
    return collections.Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def spark_bag(df):
    return bag(df.collect(), df.columns)


def sql_bag(con, name: str, cols):
    rel = con.sql(refsql.load(name))
    return collections.Counter(tuple(_norm(x) for x in r) for r in rel.select(*[f'"{c}"' for c in cols]).fetchall())
