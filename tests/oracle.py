"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import TABLES


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, places):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        v = round(v, places)
        return 0.0 if v == 0 else v
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, places: int = 6, rel: float = 1e-9):
    got = [tuple(r) for r in spark_df.collect()]
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    g, w = normalise(got, places), normalise(want, places)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -places), (a, b)
            else:
                assert x == y, (a, b)
