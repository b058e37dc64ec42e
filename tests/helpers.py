"""Shared test helpers: data folders, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("movie_lines", "rating_lines", "answers", "user_factors", "movie_factors", "text_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base: str, sql: str):
    """Run reference SQL in DuckDB over the tables of ``base``; rows and column names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits=6):
    """Rows as a sorted list of tuples with floats rounded, for bag comparison."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same(df, base: str, sql: str, digits: int = 6):
    """The Spark frame and the DuckDB query give the same bag of rows and columns."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(base, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
