"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(s.notna(), None)
        elif s.dtype == object:
            first = s.dropna()
            if len(first) and hasattr(first.iloc[0], "isoformat"):
                out[c] = pd.to_datetime(s).dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(s.notna(), None)
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                rtol: float = 1e-7, atol: float = 1e-9) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    expected = expected[list(actual.columns)]
    a, e = _norm(actual), _norm(expected)
    keys = keys or list(a.columns)
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = x.to_numpy(dtype=float, na_value=np.nan)
            yv = y.to_numpy(dtype=float, na_value=np.nan)
            both_inf = np.isinf(xv) & np.isinf(yv) & (np.sign(xv) == np.sign(yv))
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True) | both_inf
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows:\n{a.iloc[bad[:5]]}\nvs\n{e.iloc[bad[:5]]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (p is None and q is None)]
            assert not bad, f"column {c}: {len(bad)} mismatches, e.g. {xs[bad[0]]!r} vs {ys[bad[0]]!r}"


def check(spark_df, base_dir: str, sql: str, keys: list[str] | None = None, **kw) -> None:
    actual = spark_df.toPandas()
    expected = duck(base_dir, sql)
    assert_same(actual, expected, keys, **kw)
