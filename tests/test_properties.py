"""Property checks on generated inputs: order and partitioning never change results, corrections
are idempotent, and stored features are finite and within their ranges."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import price_rows, prices_df
from tickline.operators import features

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

closes = st.lists(st.one_of(st.just(0.0), st.floats(0.5, 500.0)), min_size=1, max_size=45)
volumes = st.lists(st.one_of(st.just(0), st.integers(1, 10_000)), min_size=45, max_size=45)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(a=closes, b=closes, v=volumes)
def test_features_ignore_row_order_and_partitioning(spark, a, b, v):
    rows = price_rows("AAA", a, volumes=v[: len(a)]) + price_rows("BBB", b, volumes=v[: len(b)])
    df = prices_df(spark, rows)
    shuffled = prices_df(spark, list(reversed(rows))).repartition(7).orderBy(F.rand(seed=1))
    one = _rows(features.feature_table(df))
    two = _rows(features.feature_table(shuffled))
    assert len(one) == len(two)
    for x, y in zip(one, two):
        assert x[:2] == y[:2]
        for p, q in zip(x[2:], y[2:]):
            assert (p is None and q is None) or np.isclose(p, q, rtol=1e-9, atol=1e-12)


@SETTINGS
@given(a=closes, v=volumes)
def test_stored_features_are_finite_and_in_range(spark, a, v):
    out = features.feature_table(prices_df(spark, price_rows("AAA", a, volumes=v[: len(a)]))).toPandas()
    num = out.drop(columns=["ticker", "date"]).astype("float64").to_numpy()
    assert np.isfinite(num[~np.isnan(num)]).all()
    rsi = out["rsi_14"].dropna()
    assert ((rsi >= 0) & (rsi <= 100)).all()
    assert (out["drawdown"].dropna() <= 1e-15).all()
    assert out["streak_up"].notna().all() and (out["streak_up"] * out["streak_down"] == 0).all()


update = st.tuples(st.integers(1, 4), st.integers(0, 4), st.integers(0, 6),
                   st.one_of(st.none(), st.floats(-5.0, 50.0)))
