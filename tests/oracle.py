"""Helpers to compare a Spark result with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["staged_games", "staged_moves", "pgn_lines", "score_requests"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)) and type(v).__name__ in ("Decimal",):
        return round(float(v), 6)
    return v


def rows_of(spark_rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in spark_rows), key=repr)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duck(folder, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    got = [tuple(_norm(r[c]) for c in cols) for r in got_rows]
    if not ordered:
        exp, got = sorted(exp, key=repr), sorted(got, key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
