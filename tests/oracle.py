"""Run a SQL statement in DuckDB over a folder of parquet tables and compare with Spark."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False, rel=1e-9, abs_=1e-6, last_unit=None):
    """Spark's rows equal DuckDB's (as multisets unless ``ordered``), floats within tolerance.

    ``last_unit`` maps a column to a tolerance (for values rounded to a fixed number of decimals).
    """
    got = spark_df.toPandas()
    want = duck(folder, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w), g[:5], w[:5])
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    tol = {cols.index(c): t for c, t in (last_unit or {}).items() if c in cols}
    for rg, rw in zip(g, w):
        for i, (a, b) in enumerate(zip(rg, rw)):
            if i in tol and a is not None and b is not None:
                assert abs(float(a) - float(b)) <= tol[i] + 1e-9, (cols[i], rg, rw)
            else:
                assert close(a, b, rel, abs_), (cols[i], rg, rw)
    return g
