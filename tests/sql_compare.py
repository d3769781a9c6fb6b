"""Compare a Spark result with the same result computed by SQL in DuckDB on the same files."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def close(a, b, rel: float = 1e-7, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-7) -> None:
    """Assert equal row multisets; floats compared with a relative tolerance."""
    got = spark_df.toPandas()
    want = duck(tables_dir).sql(sql).df()
    columns = list(got.columns)
    assert sorted(columns) == sorted(c.lower() for c in want.columns), (columns, list(want.columns))
    want.columns = [c.lower() for c in want.columns]
    g, w = rows(got, columns), rows(want, columns)
    assert len(g) == len(w), (len(g), len(w))
    for rg, rw in zip(g, w):
        assert all(close(x, y, rel) for x, y in zip(rg, rw)), (rg, rw)
