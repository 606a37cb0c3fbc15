"""DuckDB twins of the input tables, and row-set comparison with Spark."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("game_log", "sgf_files", "sgf_archives", "index_pages", "ingested_archives", "stat_lines")


def rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalised(seq):
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=repr)


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False):
    cols, want = rows(sql, tables_dir)
    got = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in want]
    assert normalised(got) == normalised(want)
