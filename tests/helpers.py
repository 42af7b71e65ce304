"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from depotflow.operators.reference_sql import MACROS_SQL

TABLES = ["order_lines", "sub_regions", "products", "depots", "fleet", "restricted_areas",
          "matrix_responses"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute(MACROS_SQL)
    return con


def duck_df(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not hasattr(v, "item"):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if type(a).__name__ == "date" or type(b).__name__ == "date":
            return str(a)[:10] == str(b)[:10]
        return a == b
    return a == b


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float) and v == int(v) and abs(v) < 1e15:
            v = int(v)
        if isinstance(v, float):
            v = f"{v:.6f}"
        elif hasattr(v, "isoformat"):
            v = str(v)[:10] if str(v).endswith("00:00:00") else str(v)
        out.append((v is None, str(v)))
    return tuple(out)


def assert_same(spark_df, expected: pd.DataFrame, columns=None, rel=1e-9, abs_=1e-6):
    columns = columns or list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    exp = rows_of(expected, columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y, rel, abs_) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
