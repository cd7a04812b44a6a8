"""Shared test helpers: DuckDB views over the test tables and tolerant row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["transactions", "score_log", "scoring_requests", "upload_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def sort_key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v)) if not isinstance(v, (int, float)) else round(float(v), 6)) for v in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-9):
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a = sorted(a, key=sort_key)
        b = sorted(b, key=sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            assert same_value(va, vb, rel, abs_tol), f"{ra} != {rb}"
