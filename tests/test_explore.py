import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import price_rows, prices_df
from tickline.operators import explore as ex


def _random_prices(spark, seed=5, tickers=("AAA", "BBB", "CCC", "DDD"), n=70):
    rng = np.random.default_rng(seed)
    rows = []
    for i, t in enumerate(tickers):
        closes = list(50 + np.cumsum(rng.normal(size=n - 5 * i)))
        if t == "CCC":
            closes[10:20] = [closes[10]] * 10  # a flat stretch: many zero returns
        rows += price_rows(t, closes, start=f"2020-01-{6 + i:02d}")
    return prices_df(spark, rows)


def test_qq_positions_are_a_sorted_permutation(spark):
    p = _random_prices(spark)
    got = ex.return_qq(p).orderBy("position").toPandas()
    vals = ex.enriched_prices(p).where(F.col("return_1d").isNotNull()).toPandas()["return_1d"]
    n = len(vals)
    assert got["position"].tolist() == list(range(1, n + 1))
    assert np.allclose(got["sample"], np.sort(vals))
    assert got["theoretical"].is_monotonic_increasing
    from statistics import NormalDist
    want = [NormalDist().inv_cdf((i - 0.5) / n) for i in range(1, n + 1)]
    assert np.allclose(got["theoretical"], want, rtol=1e-12, atol=1e-13)
    assert abs(got["theoretical"].iloc[n // 2] + got["theoretical"].iloc[n - 1 - n // 2]) < 1e-12


def test_histogram_counts_every_value_and_the_max_is_in_the_last_bin(spark):
    p = _random_prices(spark)
    h = ex.return_histogram(p).orderBy("bin").toPandas()
    vals = ex.enriched_prices(p).where(F.col("return_1d").isNotNull()).toPandas()["return_1d"]
    assert h["bin"].tolist() == list(range(1, 51))
    assert h["count"].sum() == len(vals)
    assert h["count"].iloc[-1] >= 1 and h["count"].iloc[0] >= 1


def test_histogram_of_a_constant_is_widened(spark):
    p = prices_df(spark, price_rows("CON", [10.0] * 5))
    h = ex.return_histogram(p).orderBy("bin").toPandas()
    assert h["lower"].iloc[0] == -0.5 and h["upper"].iloc[-1] == 0.5
    assert h["count"].sum() == 4 and h.loc[h["count"] > 0, "bin"].tolist() == [26]


def test_correlation_matches_numpy_over_shared_dates(spark):
    p = _random_prices(spark)
    got = ex.return_correlation(p, block_size=2).toPandas().set_index(["ticker_a", "ticker_b"])
    e = ex.enriched_prices(p).toPandas()
    wide = e.pivot(index="date", columns="ticker", values="return_1d")
    tickers = sorted(wide.columns)
    assert len(got) == len(tickers) * (len(tickers) - 1) // 2
    for i, a in enumerate(tickers):
        for b in tickers[i + 1:]:
            both = wide[[a, b]].dropna()
            want = np.corrcoef(both[a], both[b])[0, 1]
            row = got.loc[(a, b)]
            assert row["shared_dates"] == len(both)
            assert abs(row["correlation"] - want) < 1e-9


def test_correlations_in_small_tiles_are_complete(spark, monkeypatch):
    p = _random_prices(spark, tickers=tuple(f"T{n}" for n in range(9)), n=70)
    columns = ["ticker_a", "ticker_b"]
    whole = ex.return_correlation(p).toPandas().sort_values(columns, ignore_index=True)
    left, right = (ex._block_matrices(pd.DataFrame({
        "ticker": list(names), "block": 0, "year": 2020, "days": [np.array([1, 2, 3, 366])] * len(names),
        "returns": [np.array([1.0, n, 2.0, n * n]) for n in range(len(names))]}), [0])[0] for names in ("ACEGI", "BDFH"))
    monkeypatch.setattr(ex, "TILE", (2, 3))
    for a, b, count in ((left, left, 10), (left, right, 20)):
        pairs = pd.concat(ex._pair_rows("full", ex._corr_tiles(a, b)))
        assert len(pairs) == len(pairs[columns].drop_duplicates()) == count and (pairs["ticker_a"] < pairs["ticker_b"]).all()
    assert len(whole) == 36


def test_copies_of_returns_do_not_grow_with_the_tickers(spark):
    copies = {}
    for n in (2_000, 60_000):
        returns = spark.createDataFrame([("full", "AAA", dt.date(2020, 1, 2), 0.1)], "label string, ticker string, date date, r double")
        counted = ex._correlations(returns, n, ex.BLOCK_TICKERS, lambda label, tiles: iter([pd.DataFrame({"n": [1]})]), "n long")
        copies[n] = counted.count()
    assert copies[2_000] == copies[60_000] > 1


def test_correlation_of_a_constant_series_is_null(spark):
    rows = price_rows("AAA", [1.0, 2.0, 3.0, 2.0, 5.0]) + price_rows("FLT", [4.0] * 5)
    got = ex.return_correlation(prices_df(spark, rows)).first()
    assert got["shared_dates"] == 4 and got["correlation"] is None


def test_top_drawdowns_break_ties_by_ticker_then_date(spark):
    rows = price_rows("BBB", [10.0, 5.0, 5.0]) + price_rows("AAA", [10.0, 5.0, 8.0])
    got = ex.top_drawdowns(prices_df(spark, rows)).orderBy("rank").toPandas()
    assert got["ticker"].tolist()[:3] == ["AAA", "BBB", "BBB"]
    assert got["drawdown"].tolist()[:3] == [-0.5, -0.5, -0.5]


def test_trailing_windows_count_back_from_the_latest_date(spark):
    rows = price_rows("OLD", [1.0] * 5, start="2019-01-07") + price_rows("NEW", [1.0] * 300, start="2020-01-06")
    tw = ex.trailing_windows(prices_df(spark, rows)).toPandas()
    latest = tw["date"].max()
    for label, days in (("1m", 30), ("3m", 90), ("1y", 365)):
        kept = tw[tw["label"] == label]
        assert (kept["date"] >= latest - pd.Timedelta(days=days)).all()
        assert "OLD" not in set(kept["ticker"])
    assert len(tw[tw["label"] == "full"]) == 305


def test_windowed_qq_numbers_each_label_separately(spark):
    p = _random_prices(spark)
    got = ex.windowed_return_qq(p).toPandas()
    labeled = ex.labeled_enriched(p).where(F.col("return_1d").isNotNull()).toPandas()
    for label, g in got.groupby("label"):
        vals = np.sort(labeled.loc[labeled["label"] == label, "return_1d"].to_numpy())
        g = g.sort_values("position")
        assert g["position"].tolist() == list(range(1, len(vals) + 1))
        assert np.allclose(g["sample"], vals)


def test_windowed_correlation_full_label_equals_the_plain_report(spark):
    p = _random_prices(spark)
    full = ex.windowed_return_correlation(p, block_size=3).where(F.col("label") == "full").drop("label")
    plain = ex.return_correlation(p)
    a = full.orderBy("ticker_a", "ticker_b").toPandas()
    b = plain.orderBy("ticker_a", "ticker_b").toPandas()
    assert a[["ticker_a", "ticker_b", "shared_dates"]].equals(b[["ticker_a", "ticker_b", "shared_dates"]])
    assert np.allclose(a["correlation"], b["correlation"], rtol=1e-12, equal_nan=True)


def test_strongest_partners_are_the_best_of_all_pairs(spark):
    rng = np.random.default_rng(11)
    market = rng.normal(0, 0.01, 90)
    rows = [row for n in range(30) for row in price_rows(f"T{n:02d}", list(50 * np.cumprod(1 + n % 4 * market + rng.normal(0, 0.01, 90))))]
    rows += price_rows("SHORT", [1.0, 2.0, 3.0, 2.0]) + price_rows("FLAT", [5.0] * 90)
    prices = prices_df(spark, rows)
    pairs = ex.return_correlation(prices).where("shared_dates >= 60 AND correlation IS NOT NULL").collect()
    want = {}
    for p in pairs:
        want.setdefault(p.ticker_a, []).append((-p.correlation, p.ticker_b))
        want.setdefault(p.ticker_b, []).append((-p.correlation, p.ticker_a))
    want = {(t, n + 1): partner for t, own in want.items() for n, (_, partner) in enumerate(sorted(own)[:10])}
    for block_size in (256, 8):
        got = {(r.ticker, r.rank): r.partner for r in ex.strongest_return_partners(prices, block_size=block_size).collect()}
        assert got == want and len(got) == 300
