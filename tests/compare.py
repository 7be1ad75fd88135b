"""Helpers to compare a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_bars", "raw_bars_basic", "ingest_runs", "prices", "price_updates", "legacy_prices", "features_v1"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.dt.strftime("%Y-%m-%d %H:%M:%S").where(s.notna(), None)
        elif s.dtype == object and s.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            out[c] = s.map(lambda v: None if v is None or v is pd.NaT else
                           pd.Timestamp(v).tz_localize(None).strftime("%Y-%m-%d %H:%M:%S")
                           if getattr(v, "tzinfo", None) is None else
                           pd.Timestamp(v).tz_convert("UTC").tz_localize(None).strftime("%Y-%m-%d %H:%M:%S"))
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else
                           (float(v) if isinstance(v, (bool, np.bool_)) else v))
    return out


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9,
                ordered: bool = False) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = _normalize(got), _normalize(want)
    if not ordered:
        keys = list(g.columns)
        g = g.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        w = w.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if a.dtype == "float64" and b.dtype == "float64":
            an, bn = a.isna().to_numpy(), b.isna().to_numpy()
            assert (an == bn).all(), f"column {c}: NULL mismatch at rows {np.nonzero(an != bn)[0][:5]}"
            ok = np.isclose(a.to_numpy()[~an], b.to_numpy()[~bn], rtol=rtol, atol=atol)
            assert ok.all(), f"column {c}: {(~ok).sum()} values differ, e.g. {a.to_numpy()[~an][~ok][:3]} vs {b.to_numpy()[~bn][~ok][:3]}"
        else:
            bad = [(x, y) for x, y in zip(a.tolist(), b.tolist()) if not (x == y or (x is None and y is None))]
            assert not bad, f"column {c}: {len(bad)} values differ, e.g. {bad[:3]}"
