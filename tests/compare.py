"""Bag comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ("follow_edges", "follow_batch", "launch_follows", "edge_lines")


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_same_bag(df, folder, sql):
    cols, expected = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
