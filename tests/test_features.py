import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import price_rows, prices_df
from tickline.operators import features as fe
from tickline.sources.schemas import FEATURES


def _by_date(df):
    return df.orderBy("ticker", "date").toPandas()


def test_streaks_follow_the_sign_of_the_return(spark):
    p = prices_df(spark, price_rows("AAA", [100, 101, 102, 102, 101, 100, 101]))
    got = _by_date(fe.return_streaks(p))
    assert got["streak_up"].tolist() == [0, 1, 2, 0, 0, 0, 1]
    assert got["streak_down"].tolist() == [0, 0, 0, 0, 1, 2, 0]


def test_features_do_not_depend_on_other_tickers(spark):
    rng = np.random.default_rng(7)
    a = price_rows("AAA", list(100 + np.cumsum(rng.normal(size=60))))
    b = price_rows("BBB", list(50 + np.cumsum(rng.normal(size=45))), volumes=[0] * 10 + [500] * 35)
    alone = _by_date(fe.feature_table(prices_df(spark, a)))
    both = _by_date(fe.feature_table(prices_df(spark, a + b)))
    pd.testing.assert_frame_equal(alone, both[both["ticker"] == "AAA"].reset_index(drop=True))


def test_feature_table_schema_and_no_nan(spark):
    rng = np.random.default_rng(3)
    closes = list(np.maximum(0.0, 20 + np.cumsum(rng.normal(size=80))))
    closes[30] = 0.0  # a zero close
    vols = [0 if i % 7 == 0 else 100 + i for i in range(80)]
    out = fe.feature_table(prices_df(spark, price_rows("ZZZ", closes, volumes=vols)))
    assert out.schema == FEATURES
    pdf = out.toPandas()
    num = pdf.drop(columns=["ticker", "date"]).astype("float64").to_numpy()
    assert not np.isinf(num[~np.isnan(num)]).any()
    assert pdf["streak_up"].notna().all() and pdf["streak_down"].notna().all()
    rsi = pdf["rsi_14"].dropna()
    assert ((rsi >= 0) & (rsi <= 100)).all()
    assert (pdf["drawdown"].dropna() <= 0).all()


def test_rsi_flat_series_is_fifty_and_rising_is_hundred(spark):
    flat = prices_df(spark, price_rows("FLT", [10.0] * 20))
    up = prices_df(spark, price_rows("UPP", [10.0 + i for i in range(20)]))
    f = _by_date(fe.rsi_14(flat))["rsi_14"]
    u = _by_date(fe.rsi_14(up))["rsi_14"]
    assert f.iloc[:14].isna().all() and (f.iloc[14:] == 50.0).all()
    assert (u.iloc[14:] == 100.0).all()


def test_ema_matches_the_recurrence(spark):
    closes = [10.0, 11.0, 9.5, 12.0, 12.5, 11.0, 13.0]
    got = _by_date(fe.ema_and_macd(prices_df(spark, price_rows("EMA", closes))))
    a = 2 / 6
    e = closes[0]
    want = [e]
    for c in closes[1:]:
        e = (1 - a) * e + a * c
        want.append(e)
    assert np.allclose(got["ema_5"], want, rtol=1e-14)
    assert got["macd_line"].iloc[0] == 0.0 and got["macd_hist"].iloc[0] == 0.0


def test_clipping_handles_infinite_volume_change(spark):
    # Volume 0 followed by positive volume gives an infinite raw change; with many of them the
    # upper bound is infinite and those rows end as NULL, others keep their values.
    vols = [0, 100] * 30
    out = _by_date(fe.volume_features(prices_df(spark, price_rows("VOL", [10.0] * 60, volumes=vols))))
    vc = out["volume_change"]
    assert vc.iloc[1::2].isna().all()
    assert (vc.iloc[2::2] == -1.0).all()


def test_approx_winsor_bounds_rank_tolerance(spark):
    rng = np.random.default_rng(11)
    closes = list(100 * np.exp(np.cumsum(rng.normal(scale=0.02, size=3000))))
    p = prices_df(spark, price_rows("LNG", closes, start="2010-01-04"))
    got = fe.approx_winsor_bounds(p).first()
    c = np.array(closes)
    r = c[1:] / c[:-1] - 1
    r = np.sort(r)
    n = len(r)
    tol = math.ceil(0.001 * n)
    for value, q in ((got["lower"], 0.01), (got["upper"], 0.99)):
        ranks = np.nonzero(np.isclose(r, value, rtol=0, atol=1e-15))[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - q * n)) <= tol
    assert got["n"] == n


def test_exponential_averages_follow_their_recurrence_over_a_long_series_of_several_chunks(spark):
    closes = np.random.default_rng(5).lognormal(3, 0.5, 2600)
    rows = price_rows("LONG", list(closes), start="2012-01-02") + price_rows("ONE", [7.0])
    got = fe.ema_and_macd(prices_df(spark, rows))
    assert "Python" not in got._jdf.queryExecution().toString()
    got = got.toPandas().sort_values(["ticker", "date"])

    def average(values, span):
        kept = [values[0]]
        for value in values[1:]:
            kept.append(kept[-1] + (value - kept[-1]) * 2 / (span + 1))
        return np.array(kept)

    line = average(closes, 12) - average(closes, 26)
    want = {"ema_5": average(closes, 5), "ema_20": average(closes, 20), "macd_line": line, "macd_signal": average(line, 9)}
    long = got[got.ticker == "LONG"]
    for name, values in want.items():
        np.testing.assert_allclose(long[name], values, rtol=1e-9, atol=1e-11)
    assert got[got.ticker == "ONE"].iloc[0, 2:].tolist() == [7.0, 7.0, 7.0, 0.0, 0.0, 0.0]


def test_a_row_without_close_keeps_the_averages_before_it(spark):
    rows = price_rows("GAP", [1.0, 2.0, 3.0, 4.0])
    rows = [(*r[:6], None if n in (0, 2) else r[6], *r[7:]) for n, r in enumerate(rows)]
    schema = "ticker string, date date, t timestamp, o double, h double, l double, close double, a double, v long"
    got = [r.ema_5 for r in fe.ema_and_macd(spark.createDataFrame(rows, schema)).orderBy("date").collect()]
    assert got[0] is None and got[1] == got[2] == 2.0 and got[3] == pytest.approx(2 + 2 / 3)
