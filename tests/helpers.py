"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ("click_train", "click_test", "click_csv_lines", "round_scores", "boost_margins")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return v.tolist()
    if not isinstance(v, (list, tuple)) and pd.isna(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (list, tuple)) is False and (isinstance(a, float) or isinstance(b, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str],
                        rel: float = 1e-5, abs_: float = 1e-6) -> None:
    """Same rows (as a multiset keyed by ``key``) and values within tolerance."""
    got = spark_df.toPandas()
    cols = list(expected.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g = got.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for i in range(len(g)):
        for c in cols:
            if not _same(g.at[i, c], e.at[i, c], rel, abs_):
                bad.append((i, c, g.at[i, c], e.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"{len(bad)}+ mismatches, first: {bad[:10]}"
