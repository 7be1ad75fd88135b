import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import price_rows, prices_df
from tickline.operators import datasets as ds
from tickline.operators import models as mo
from tickline.operators.mlp import MLP
from tickline.operators.trees import BoostedTrees
from tickline.sources.schemas import MODEL_INPUTS


def _prices(spark, n=120, tickers=("AAA", "BBB"), seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for t in tickers:
        rows += price_rows(t, list(100 + np.cumsum(rng.normal(size=n))),
                           volumes=list(rng.integers(1000, 5000, size=n)))
    return prices_df(spark, rows)


def test_split_sizes_follow_the_rule(spark):
    p = _prices(spark, n=40, tickers=("AAA",))
    rows = ds.regression_training_set(p).toPandas()
    n = len(rows)
    assert (rows["split"] == "train").sum() == max(1, min(int(n * 4 // 5), n - 1))
    assert rows.sort_values("date")["split"].tolist() == sorted(rows["split"].tolist(), key=lambda s: s != "train")


def test_standardized_train_rows_have_zero_mean_unit_deviation(spark):
    got = ds.standardized_inputs(_prices(spark)).toPandas()
    tr = got[got["split"] == "train"]
    for t, g in tr.groupby("ticker"):
        assert np.allclose(g[MODEL_INPUTS].mean(), 0, atol=1e-9)
        assert np.allclose(g[MODEL_INPUTS].std(ddof=0), 1, atol=1e-9)


def test_linear_model_matches_least_squares(spark):
    p = _prices(spark)
    preds = mo.train_linear_regression(p).toPandas()
    std = ds.standardized_inputs(p).toPandas()
    rows = ds.regression_training_set(p).toPandas()
    for t in ("AAA", "BBB"):
        s = std[std["ticker"] == t].sort_values("date")
        r = rows[rows["ticker"] == t].sort_values("date")
        tr = (s["split"] == "train").to_numpy()
        X = np.hstack([s[MODEL_INPUTS].to_numpy(), np.ones((len(s), 1))])
        beta = np.linalg.lstsq(X[tr], r["target_close_next_day"].to_numpy()[tr], rcond=None)[0]
        want = X @ beta
        got = preds[preds["ticker"] == t].sort_values("date")["predicted"].to_numpy()
        assert np.allclose(got, want, rtol=1e-8)


def test_logistic_model_is_at_the_optimum(spark):
    p = _prices(spark)
    preds = mo.train_logistic_regression(p).toPandas()
    models = mo.fit_logistic_models(ds.trainable_rows(p, "classification")).toPandas()
    rows = ds.trainable_rows(p, "classification").toPandas()
    for t in models["ticker"]:
        m = models[models["ticker"] == t].iloc[0]
        r = rows[(rows["ticker"] == t) & (rows["split"] == "train")]
        Z = (r[MODEL_INPUTS].to_numpy() - np.array(m["mean"])) / np.array(m["scale"])
        y = r["target_direction_next_day"].to_numpy()
        w, b = np.array(m["coef"]), m["intercept"]
        pr = 1 / (1 + np.exp(-(Z @ w + b)))
        c = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
        grad_w = w + Z.T @ (c * (pr - y))
        grad_b = np.sum(c * (pr - y))
        assert np.abs(grad_w).max() < 1e-6 and abs(grad_b) < 1e-6
    assert set(preds["predicted"]) <= {0, 1}
    assert ((preds["probability"] > 0.5).astype(int) == preds["predicted"]).all()


def test_classification_report_auc_matches_pair_counting(spark):
    preds = spark.createDataFrame(pd.DataFrame({
        "ticker": ["A"] * 6, "date": pd.date_range("2020-01-01", periods=6).date, "split": ["test"] * 6,
        "label": [1, 0, 1, 0, 1, 0], "probability": [0.9, 0.9, 0.6, 0.3, 0.2, 0.1],
        "predicted": [1, 1, 1, 0, 0, 0]}))
    r = mo.classification_report(preds).first()
    pos, neg = [0.9, 0.6, 0.2], [0.9, 0.3, 0.1]
    want = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg])
    assert abs(r["roc_auc"] - want) < 1e-12
    assert r["precision"] == 2 / 3 and r["recall"] == 2 / 3 and r["accuracy"] == 4 / 6
    roc = mo.roc_curve(preds).orderBy("point").toPandas()
    assert roc["point"].tolist() == [0, 1, 2, 3, 4, 5]
    assert (roc["fpr"].iloc[-1], roc["tpr"].iloc[-1]) == (1.0, 1.0)
    cm = {(x["actual"], x["predicted"]): x["count"] for x in mo.confusion_matrix(preds).collect()}
    assert cm == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 2}


def test_regression_report_r2_edge_cases(spark):
    preds = spark.createDataFrame(pd.DataFrame({
        "ticker": ["A", "A", "B", "C", "C"], "split": ["test"] * 5, "date": pd.date_range("2020-01-01", periods=5).date,
        "actual": [1.0, 1.0, 3.0, 1.0, 3.0], "predicted": [1.0, 1.0, 2.0, 2.0, 2.0]}))
    rep = {r["ticker"]: r for r in mo.regression_report(preds).collect()}
    assert rep["A"]["r2"] == 1.0 and rep["B"]["r2"] is None and rep["C"]["r2"] == 0.0
    assert rep["C"]["rmse"] == 1.0 and rep["C"]["median"] == 2.0


def test_boosted_trees_repeat_and_learn():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(200, 6))
    y = 3 * X[:, 0] + np.where(X[:, 1] > 0, 2.0, -2.0)
    a = BoostedTrees(n_trees=60).fit(X[:150], y[:150])
    b = BoostedTrees(n_trees=60).fit(X[:150], y[:150])
    assert np.array_equal(a.predict(X), b.predict(X))
    assert np.sqrt(np.mean((a.predict(X[150:]) - y[150:]) ** 2)) < 0.5 * y.std()
    assert np.array_equal(BoostedTrees.from_bytes(a.to_bytes()).predict(X), a.predict(X))


def test_trees_grown_side_by_side_equal_trees_grown_alone():
    rng = np.random.default_rng(3)
    sets = [(np.round(rng.normal(size=(n, 6)), 1), rng.normal(size=n)) for n in (150, 1, 40, 300, 2)]
    for (X, y), model in zip(sets, BoostedTrees.fit_each(sets, n_trees=20)):
        assert np.array_equal(model.predict(X), BoostedTrees(n_trees=20).fit(X, y).predict(X))


def test_frames_hold_whole_tickers(monkeypatch):
    monkeypatch.setattr(mo, "ROWS_TOGETHER", 5)
    rows = pd.DataFrame({"ticker": [None] * 3 + ["A"] * 7 + ["B"] + ["C"] * 4, "n": range(15)})
    frames = list(mo.whole_tickers(rows.iloc[i:i + 2] for i in range(0, 15, 2)))
    assert pd.concat(frames)["n"].tolist() == list(range(15)) and len(frames) > 2
    assert sum(f["ticker"].nunique(dropna=False) for f in frames) == 4


def test_training_history_trains_once_however_often_it_is_read(spark, tmp_path, monkeypatch):
    fits = tmp_path / "fits"
    fits.mkdir()
    fit = mo._fit_network

    def counted(pdf, task):
        (fits / f"{uuid.uuid4().hex}").touch()
        return fit(pdf, task)

    monkeypatch.setattr(mo, "_fit_network", counted)
    found = mo.training_history(_prices(spark, n=60, tickers=("AAA",)))
    assert found.count() == len(found.collect()) and len(list(fits.iterdir())) == 2


def test_networks_are_trained_in_single_precision_for_speed():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(400, 6))
    y = 5 * X[:, 0] - 3 * np.abs(X[:, 1])
    net = MLP([128, 64, 32, 16], "regression", max_epochs=60).fit(X[:320], y[:320], X[320:], y[320:])
    assert {p.dtype for p in net.params} == {np.dtype("float32")}
    assert [p.shape for p in net.params[:4]] == [(6, 128), (128,), (128, 64), (64,)]
    assert np.sqrt(np.mean((net.predict(X[320:]) - y[320:]) ** 2)) < 0.5 * y.std()


def test_networks_repeat_and_loss_falls():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(200, 6))
    y = (X[:, 0] > 0).astype(float)
    a = MLP([64, 32], "classification", max_epochs=30).fit(X[:150], y[:150], X[150:], y[150:])
    b = MLP([64, 32], "classification", max_epochs=30).fit(X[:150], y[:150], X[150:], y[150:])
    assert np.array_equal(a.predict(X), b.predict(X))
    assert a.history["loss"][-1] < a.history["loss"][0]
    assert np.mean((a.predict(X[150:]) >= 0.5) == y[150:]) > 0.8


def test_predictions_use_saved_models_and_null_inputs_give_null(spark):
    p = _prices(spark)
    out = mo.score_latest(p).toPandas()
    assert len(out) == 10
    assert out["predicted_next_close"].notna().all()
    latest = ds.latest_features(p).withColumn("rsi_14", F.lit(None).cast("double"))
    models = mo.fit_linear_models(ds.trainable_rows(p, "regression"))
    nulls = mo.predict_next_day(latest, models).toPandas()
    assert nulls["predicted_next_close"].isna().all() and nulls["predicted_up"].isna().all()


def test_backtest_equals_direct_fits_and_never_looks_ahead(spark):
    p = _prices(spark, n=260, tickers=("AAA",))
    found = mo.walk_forward_backtest(p).toPandas().sort_values("date")
    last = found[found["quarter_start"] == found["quarter_start"].max()]
    rows = ds.unclipped_model_frame(p).dropna().toPandas().sort_values("date")
    past = rows[rows["date"] < last["quarter_start"].iloc[0]]
    X = np.column_stack([np.ones(len(past)), past[MODEL_INPUTS]])
    beta = np.linalg.lstsq(X / X.std(axis=0).clip(1), past[mo.REG_TARGET], rcond=None)[0] / X.std(axis=0).clip(1)
    now = rows[rows["date"].isin(last["date"])]
    assert len(past) == last["train_rows"].iloc[0] >= 60
    assert np.allclose(last["predicted"], np.column_stack([np.ones(len(now)), now[MODEL_INPUTS]]) @ beta)
    day = found["date"].iloc[len(found) // 2]
    changed = p.withColumn("close", F.when(F.col("date") > F.lit(day), F.col("close") * 3).otherwise(F.col("close")))
    again = mo.walk_forward_backtest(changed).toPandas().sort_values("date")
    before = found["date"] <= day
    assert found[before]["predicted"].tolist() == again[before.to_numpy()]["predicted"].tolist()
