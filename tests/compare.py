"""Comparing a Spark result with a DuckDB reference query over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["image_blobs", "job_submissions", "run_state", "logit_rows", "loss_steps", "epoch_log",
          "param_snapshots"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df: pd.DataFrame, cols, key):
    out = {}
    for rec in df[cols].itertuples(index=False, name=None):
        row = tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v) and False) else v for v in rec)
        row = tuple(None if (isinstance(v, float) and math.isnan(v) and cols[i] not in ("loss", "logit"))
                    else v for i, v in enumerate(row))
        k = tuple(row[cols.index(c)] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = row
    return out


def assert_same(spark_df, sql: str, data_dir: str, key, tol: float = 1e-9):
    """Spark rows equal the DuckDB rows, matched by ``key``, floats within ``tol``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    want = duckdb_frame(sql, data_dir)
    assert sorted(want.columns) == sorted(cols), (list(want.columns), cols)
    want = want[cols]
    g, w = rows_of(got, cols, key), rows_of(want, cols, key)
    assert set(g) == set(w), (sorted(set(g) - set(w))[:5], sorted(set(w) - set(g))[:5])
    bad = [(k, g[k], w[k]) for k in g if not _close(g[k], w[k], tol)]
    assert not bad, bad[:3]
    return len(g)
