"""Per-ticker next-day models: fitting, the model table, scoring and evaluation reports.

Training data are partitioned by ticker and each ticker's model is fitted inside one grouped
pandas call (a ticker's history is bounded by the stored date span, so a group always fits a
task). Linear and logistic models are scored back in Spark from the model table: the table is
joined on ticker and the standardised dot product is a plain Column expression, so scoring
stays JVM-side. Tree and network models score inside their training call; trees of some tickers
grow side by side.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.operators.datasets import (
    TEST_SHARE, class_counts, describe, latest_from_frame, model_frame, trainable_from_frame, trainable_rows, unclipped_model_frame,
)
from tickline.operators.mlp import MLP
from tickline.operators.trees import BoostedTrees
from tickline.session import checkpointed
from tickline.sources.schemas import MODEL_INPUTS

TREES = 500
REG_TARGET, CLS_TARGET = "target_close_next_day", "target_direction_next_day"

MODEL_SCHEMA = (
    "model string, ticker string, features array<string>, mean array<double>, scale array<double>, "
    "intercept double, coef array<double>, params binary, history string, train_rows long")

# Columns of a grouped trainer's output: prediction rows and one model row per ticker.
TRAINED_SCHEMA = (
    "kind string, ticker string, date date, split string, actual double, predicted double, "
    "model_row struct<" + MODEL_SCHEMA.replace(" string", ":string").replace(" array", ":array")
    .replace(" double", ":double").replace(" binary", ":binary").replace(" long", ":long") + ">")


def model_struct() -> T.StructType:
    """The model table schema as a StructType."""
    return T._parse_datatype_string(MODEL_SCHEMA)


def _scaler(X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation per column; a constant column has its value and 1, free of rounding."""
    constant = X.min(axis=0) == X.max(axis=0)
    return np.where(constant, X[0], X.mean(axis=0)), np.where(constant, 1.0, X.std(axis=0))


def _train_arrays(pdf: pd.DataFrame, target: str, inputs: list[str] = MODEL_INPUTS):
    pdf = pdf.sort_values("date", kind="stable")
    train = (pdf["split"] == "train").to_numpy()
    X = pdf[inputs].to_numpy(dtype="float64")
    y = pdf[target].to_numpy(dtype="float64")
    m, s = _scaler(X[train])
    return pdf, train, (X - m) / s, y, m, s


def _model_row(model: str, ticker: str, m, s, n_train: int, intercept=None, coef=None,
               params: bytes | None = None, history: dict | None = None, inputs: list[str] = MODEL_INPUTS) -> dict:
    return {"model": model, "ticker": ticker, "features": list(inputs),
            "mean": [float(x) for x in m], "scale": [float(x) for x in s],
            "intercept": None if intercept is None else float(intercept),
            "coef": None if coef is None else [float(x) for x in coef],
            "params": params, "history": None if history is None else json.dumps(history),
            "train_rows": int(n_train)}


def _model_frame(rows: list[dict]) -> pd.DataFrame:
    cols = ["model", "ticker", "features", "mean", "scale", "intercept", "coef", "params", "history",
            "train_rows"]
    return pd.DataFrame(rows, columns=cols)


def _least_squares(Z: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and coefficients; of several equally good solutions the one with the smallest coefficients."""
    beta = np.linalg.lstsq(Z - Z.mean(axis=0), y - y.mean(), rcond=None)[0]
    return y.mean() - Z.mean(axis=0) @ beta, beta


def _fit_linear(pdf: pd.DataFrame, inputs: list[str]) -> pd.DataFrame:
    pdf, train, Z, y, m, s = _train_arrays(pdf, REG_TARGET, inputs)
    b, beta = _least_squares(Z[train], y[train])
    return _model_frame([_model_row("linear_regression", pdf["ticker"].iloc[0], m, s, train.sum(), b, beta, inputs=inputs)])


NEWTON_ITERATIONS = 100


def _fit_logistic(pdf: pd.DataFrame) -> pd.DataFrame:
    """Class-balanced L2 logistic regression (C = 1, intercept not penalised) by damped Newton."""
    pdf, train, Z, y, m, s = _train_arrays(pdf, CLS_TARGET)
    A = np.hstack([Z[train], np.ones((train.sum(), 1))])
    yt = y[train]
    n, pos = len(yt), yt.sum()
    c = np.where(yt == 1, n / (2.0 * pos), n / (2.0 * (n - pos)))
    reg = np.ones(A.shape[1])
    reg[-1] = 0.0

    def objective(th):
        z = A @ th
        return 0.5 * np.sum(reg * th * th) + np.sum(c * (np.logaddexp(0, z) - yt * z))

    theta = np.zeros(A.shape[1])
    f0 = objective(theta)
    for _ in range(NEWTON_ITERATIONS):
        p = 1.0 / (1.0 + np.exp(-(A @ theta)))
        grad = A.T @ (c * (p - yt)) + reg * theta
        hess = (A * (c * p * (1 - p))[:, None]).T @ A + np.diag(reg)
        step = np.linalg.solve(hess + 1e-12 * np.eye(len(theta)), grad)
        t = 1.0
        while t > 1e-8:
            cand = theta - t * step
            f1 = objective(cand)
            if f1 <= f0:
                break
            t *= 0.5
        theta, f0 = cand, f1
        if np.max(np.abs(t * step)) < 1e-12:
            break
    return _model_frame([_model_row("logistic_regression", pdf["ticker"].iloc[0], m, s, train.sum(),
                                    theta[-1], theta[:-1])])


def by_ticker(rows: DataFrame):
    """Spread training rows over the configured number of tasks, grouped per ticker.

    Fitting is compute-bound, not size-bound, so adaptive execution must not coalesce many small
    tickers into one Python task. It keeps an explicit repartition at the requested count, and
    the grouping reuses that partitioning.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "ticker").groupBy("ticker")


def fit_linear_models(rows: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """One least-squares model per ticker (scaler fitted on its train rows)."""
    return by_ticker(rows.select("ticker", "date", "split", *inputs, REG_TARGET)).applyInPandas(
        lambda pdf: _fit_linear(pdf, inputs), MODEL_SCHEMA)


def fit_logistic_models(rows: DataFrame) -> DataFrame:
    """One class-balanced L2 logistic model per ticker (scaler fitted on its train rows)."""
    return by_ticker(rows.select("ticker", "date", "split", *MODEL_INPUTS, CLS_TARGET)).applyInPandas(
        _fit_logistic, MODEL_SCHEMA)


def linear_score(inputs: list[str] = MODEL_INPUTS) -> F.Column:
    """intercept + sum(coef_i * (x_i - mean_i) / scale_i), with the inputs in the model's own order."""
    z = F.col("intercept")
    for i, c in enumerate(inputs):
        z = z + F.col("coef")[i] * (F.col(c) - F.col("mean")[i]) / F.col("scale")[i]
    return z


def score_rows(rows: DataFrame, models: DataFrame, kind: str, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """Join rows to their ticker's model and add ``score`` (prediction or probability).

    The model table has one row per ticker; adaptive execution broadcasts it when its measured
    size is small and falls back to a shuffle join otherwise.
    """
    m = models.select("ticker", "mean", "scale", "intercept", "coef")
    z = linear_score(inputs)
    score = z if kind == "linear" else 1.0 / (1.0 + F.exp(-z))
    return rows.join(m, "ticker").withColumn("score", score).drop("mean", "scale", "intercept", "coef")


def train_linear_regression(prices: DataFrame) -> DataFrame:
    rows = checkpointed(trainable_rows(prices, "regression"))
    scored = score_rows(rows, fit_linear_models(rows), "linear")
    return scored.select("ticker", "date", "split", F.col(REG_TARGET).alias("actual"),
                         F.col("score").alias("predicted"))


def _classified(scored: DataFrame, threshold_inclusive: bool) -> DataFrame:
    p = F.col("score")
    pred = (p >= 0.5) if threshold_inclusive else (p > 0.5)
    return scored.select("ticker", "date", "split", F.col(CLS_TARGET).cast("int").alias("label"),
                         p.alias("probability"), pred.cast("int").alias("predicted"))


def train_logistic_regression(prices: DataFrame) -> DataFrame:
    rows = checkpointed(trainable_rows(prices, "classification"))
    return _classified(score_rows(rows, fit_logistic_models(rows), "logistic"), False)


def regression_report(preds: DataFrame) -> DataFrame:
    """rmse, mae, r2 and statistics of the actual value per (ticker, split)."""
    err = F.col("actual") - F.col("predicted")
    agg = preds.groupBy("ticker", "split").agg(
        *describe(preds, "actual", []),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_ssres"), (F.var_pop("actual") * F.count("actual")).alias("_sstot"))
    r2 = (F.when(F.col("size") < 2, F.lit(None).cast("double"))
          .when(F.col("_sstot") == 0, F.when(F.col("_ssres") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("_ssres") / F.col("_sstot")))
    return agg.select("ticker", "split", "size", "rmse", "mae", r2.alias("r2"), "mean", "std", "min",
                      "max", "median")


HISTORY_SCHEMA = "struct<loss:array<double>,metric:array<double>,val_loss:array<double>,val_metric:array<double>>"


def nested_report(report: DataFrame, model: str) -> DataFrame:
    """One record per ticker: {model, ticker, splits: {split: {size, metrics..., statistics...}}}."""
    metrics = [c for c in report.columns if c not in ("ticker", "split")]
    per_split = F.struct(*[F.col(c) for c in metrics])
    return (report.groupBy("ticker")
            .agg(F.map_from_entries(F.collect_list(F.struct("split", per_split))).alias("splits"))
            .select(F.lit(model).alias("model"), "ticker", "splits"))


def _ratio(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(preds: DataFrame) -> DataFrame:
    """Precision, recall, F1, accuracy, exact ROC AUC and class balance per (ticker, split).

    The AUC is the Mann-Whitney statistic: probabilities are ranked within (ticker, split) with
    average ranks for ties, so it needs only window functions over bounded groups.
    """
    grp = Window.partitionBy("ticker", "split")
    rank = F.rank().over(grp.orderBy("probability"))
    ties = F.count("*").over(Window.partitionBy("ticker", "split", "probability"))
    ranked = preds.withColumn("_avg_rank", rank + (ties - 1) / 2.0)
    lab, pr = F.col("label"), F.col("predicted")
    agg = ranked.groupBy("ticker", "split").agg(
        F.count_if((lab == 1) & (pr == 1)).alias("tp"), F.count_if((lab == 0) & (pr == 1)).alias("fp"),
        F.count_if((lab == 1) & (pr == 0)).alias("fn"), F.count_if(lab == pr).alias("correct"),
        F.sum(F.when(lab == 1, F.col("_avg_rank"))).alias("_pos_rank_sum"),
        *class_counts("label"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    P, N = F.col("positives"), F.col("negatives")
    auc = F.when((P > 0) & (N > 0), (F.col("_pos_rank_sum") - P * (P + 1) / 2.0) / (P * N))
    out = agg.withColumns({"precision": precision, "recall": recall})
    return out.select(
        "ticker", "split", "size", "precision", "recall",
        _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
        _ratio(F.col("correct"), F.col("size")).alias("accuracy"), auc.alias("roc_auc"),
        "positives", "negatives", "positive_rate")


def roc_curve(preds: DataFrame) -> DataFrame:
    """ROC points per ticker on the test split: the origin, then one point per distinct score."""
    test = preds.where(F.col("split") == "test")
    per_score = test.groupBy("ticker", "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    whole = Window.partitionBy("ticker")
    desc = Window.partitionBy("ticker").orderBy(F.col("probability").desc())
    cum = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pts = per_score.select(
        "ticker", "probability",
        F.row_number().over(desc).alias("point"),
        F.sum("pos").over(cum).alias("cp"), F.sum("neg").over(cum).alias("cn"),
        F.sum("pos").over(whole).alias("P"), F.sum("neg").over(whole).alias("N"))
    pts = pts.where((F.col("P") > 0) & (F.col("N") > 0))
    curve = pts.select("ticker", F.col("point").cast("int"), F.col("probability").alias("threshold"),
                       (F.col("cn") / F.col("N")).alias("fpr"), (F.col("cp") / F.col("P")).alias("tpr"))
    origin = pts.select("ticker").distinct().select(
        "ticker", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Four (actual, predicted) cells per ticker with test rows, zero-filled."""
    test = preds.where(F.col("split") == "test")
    counts = test.groupBy("ticker", F.col("label").alias("actual"), F.col("predicted")).agg(
        F.count("*").alias("count"))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (0, 1) for p in (0, 1)])
    grid = test.select("ticker").distinct().select("ticker", F.explode(cells).alias("c"))
    grid = grid.select("ticker", F.col("c.actual").alias("actual"), F.col("c.predicted").alias("predicted"))
    out = grid.join(counts, ["ticker", "actual", "predicted"], "left")
    return out.select("ticker", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def linear_regression_report(prices: DataFrame) -> DataFrame:
    return regression_report(train_linear_regression(prices))


def logistic_regression_report(prices: DataFrame) -> DataFrame:
    return classification_report(train_logistic_regression(prices))


def logistic_roc_curve(prices: DataFrame) -> DataFrame:
    return roc_curve(train_logistic_regression(prices))


def logistic_confusion_matrix(prices: DataFrame) -> DataFrame:
    return confusion_matrix(train_logistic_regression(prices))


# ---- trees and networks: trained and scored inside one grouped call per ticker ----

def _trained_frame(pdf: pd.DataFrame, train: np.ndarray, actual: np.ndarray, predicted: np.ndarray,
                   model_row: dict) -> pd.DataFrame:
    preds = pd.DataFrame({"kind": "prediction", "ticker": pdf["ticker"].to_numpy(),
                          "date": pdf["date"].to_numpy(),
                          "split": np.where(train, "train", "test"),
                          "actual": actual.astype("float64"), "predicted": predicted.astype("float64"),
                          "model_row": None})
    model = pd.DataFrame({"kind": ["model"], "ticker": [model_row["ticker"]], "date": [None],
                          "split": [None], "actual": [np.nan], "predicted": [np.nan],
                          "model_row": [model_row]})
    return pd.concat([preds, model], ignore_index=True)


def _fit_trees(pdf: pd.DataFrame, n_trees: int) -> pd.DataFrame:
    """Fit and score the trees of every ticker in ``pdf``."""
    sets = [_train_arrays(own, REG_TARGET) for _, own in pdf.groupby("ticker", sort=False, dropna=False)]
    fitted = BoostedTrees.fit_each([(Z[train], y[train]) for _, train, Z, y, _, _ in sets], n_trees=n_trees)
    return pd.concat([
        _trained_frame(own, train, y, model.predict(Z),
                       _model_row("boosted_trees", own["ticker"].iloc[0], m, s, train.sum(), params=model.to_bytes()))
        for (own, train, Z, y, m, s), model in zip(sets, fitted)], ignore_index=True)


def _fit_network(pdf: pd.DataFrame, task: str) -> pd.DataFrame:
    target = CLS_TARGET if task == "classification" else REG_TARGET
    pdf, train, Z, y, m, s = _train_arrays(pdf, target)
    hidden = [64, 32] if task == "classification" else [128, 64, 32, 16]
    epochs = 100 if task == "classification" else 200
    net = MLP(hidden, task, max_epochs=epochs).fit(Z[train], y[train], Z[~train], y[~train])
    name = "mlp_classifier" if task == "classification" else "mlp_regressor"
    row = _model_row(name, pdf["ticker"].iloc[0], m, s, train.sum(), params=net.to_bytes(),
                     history=net.history)
    return _trained_frame(pdf, train, y, net.predict(Z), row)


def _train_grouped(rows: DataFrame, target: str, fn) -> DataFrame:
    return by_ticker(rows.select("ticker", "date", "split", *MODEL_INPUTS, target)).applyInPandas(
        fn, TRAINED_SCHEMA)


ROWS_TOGETHER = 10_000


def whole_tickers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ticker, joined or cut so that each frame has about ``ROWS_TOGETHER`` rows and only whole tickers."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_TOGETHER:
            rows = pd.concat(held, ignore_index=True)
            last = rows["ticker"].iloc[-1]
            unfinished = rows["ticker"].isna() if last is None else rows["ticker"] == last
            held = [rows[unfinished]]
            if not unfinished.all():
                yield rows[~unfinished]
    if any(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def _train_together(rows: DataFrame, target: str, fn: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Like ``_train_grouped``, for an ``fn`` that takes the rows of several tickers at once."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.select("ticker", "date", "split", *MODEL_INPUTS, target).repartition(n, "ticker").sortWithinPartitions("ticker")
    return spread.mapInPandas(lambda batches: map(fn, whole_tickers(batches)), TRAINED_SCHEMA)


def boosted_trees_trained(prices: DataFrame, n_trees: int = TREES, tickers: list[str] | None = None) -> DataFrame:
    rows = trainable_rows(prices, "regression")
    if tickers:
        rows = rows.where(F.col("ticker").isin(list(tickers)))
    return _train_together(rows, REG_TARGET, lambda pdf: _fit_trees(pdf, n_trees))


def mlp_trained(prices: DataFrame, task: str, tickers: list[str] | None = None) -> DataFrame:
    rows = trainable_rows(prices, task)
    if tickers:
        rows = rows.where(F.col("ticker").isin(list(tickers)))
    return _fit_networks(rows, task)


def _fit_networks(rows: DataFrame, task: str) -> DataFrame:
    target = CLS_TARGET if task == "classification" else REG_TARGET
    return _train_grouped(rows, target, lambda pdf: _fit_network(pdf, task))


def predictions_of(trained: DataFrame) -> DataFrame:
    return trained.where(F.col("kind") == "prediction").select("ticker", "date", "split", "actual", "predicted")


def models_of(trained: DataFrame) -> DataFrame:
    return trained.where(F.col("kind") == "model").select("model_row.*")


def train_boosted_trees(prices: DataFrame, n_trees: int = TREES) -> DataFrame:
    return predictions_of(boosted_trees_trained(prices, n_trees))


def boosted_trees_report(prices: DataFrame, n_trees: int = TREES) -> DataFrame:
    return regression_report(train_boosted_trees(prices, n_trees))


def train_mlp_classifier(prices: DataFrame) -> DataFrame:
    return _network_classes(predictions_of(mlp_trained(prices, "classification")))


def _network_classes(p: DataFrame) -> DataFrame:
    return p.select("ticker", "date", "split", F.col("actual").cast("int").alias("label"),
                    F.col("predicted").alias("probability"),
                    (F.col("predicted") >= 0.5).cast("int").alias("predicted"))


def mlp_classifier_report(prices: DataFrame) -> DataFrame:
    return classification_report(train_mlp_classifier(prices))


def train_mlp_regressor(prices: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    return predictions_of(mlp_trained(prices, "regression", tickers))


def mlp_regressor_report(prices: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    return regression_report(train_mlp_regressor(prices, tickers))


def history_rows(models: DataFrame) -> DataFrame:
    """One row per (model, ticker, epoch) from the per-epoch arrays kept in the model table."""
    h = models.where(F.col("history").isNotNull()).select(
        "model", "ticker", F.from_json("history", HISTORY_SCHEMA).alias("h"))
    z = h.select("model", "ticker", F.posexplode(F.arrays_zip(
        F.col("h.loss").alias("loss"), F.col("h.metric").alias("metric"),
        F.col("h.val_loss").alias("val_loss"), F.col("h.val_metric").alias("val_metric"))).alias("i", "e"))
    return z.select("model", "ticker", (F.col("i") + 1).cast("int").alias("epoch"),
                    F.col("e.loss").alias("loss"), F.col("e.metric").alias("metric"),
                    F.col("e.val_loss").alias("val_loss"), F.col("e.val_metric").alias("val_metric"))


def training_history(prices: DataFrame) -> DataFrame:
    """The epochs of both kinds of network. They are materialised, so no use of the result trains the networks again."""
    frame = checkpointed(model_frame(prices))
    cls, reg = (models_of(_fit_networks(trainable_from_frame(frame, task), task)) for task in ("classification", "regression"))
    return checkpointed(history_rows(cls.unionByName(reg)))


# Every kind of model and the task that it is trained for.
TASKS = {"linear_regression": "regression", "boosted_trees": "regression", "mlp_regressor": "regression",
         "logistic_regression": "classification", "mlp_classifier": "classification"}


def train(frame: DataFrame, kind: str, inputs: list[str] = MODEL_INPUTS, test_share: float = TEST_SHARE,
          tickers: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit one ``kind`` of model for every trainable ticker: its model rows, and its predictions of both splits.

    ``frame`` has ``ticker date``, the inputs and the task's target. Linear models take any inputs, the others
    those of ``model_frame``. Both results are materialised, so nothing is fitted twice.
    """
    if tickers:
        frame = frame.where(F.col("ticker").isin(list(tickers)))
    if inputs != MODEL_INPUTS and kind != "linear_regression":
        raise ValueError(f"{kind} takes the inputs {MODEL_INPUTS}")
    rows = checkpointed(trainable_from_frame(frame, TASKS[kind], inputs, test_share))
    if kind == "linear_regression":
        fitted = checkpointed(fit_linear_models(rows, inputs))
        scored = score_rows(rows, fitted, "linear", inputs)
        return fitted, checkpointed(scored.select("ticker", "date", "split", F.col(REG_TARGET).alias("actual"), F.col("score").alias("predicted")))
    if kind == "logistic_regression":
        fitted = checkpointed(fit_logistic_models(rows))
        return fitted, checkpointed(_classified(score_rows(rows, fitted, "logistic"), False))
    if kind == "boosted_trees":
        n_trees = TREES
        trained = checkpointed(_train_together(rows, REG_TARGET, lambda pdf: _fit_trees(pdf, n_trees)))
    else:
        trained = checkpointed(_fit_networks(rows, TASKS[kind]))
    predicted = predictions_of(trained)
    return models_of(trained), _network_classes(predicted) if kind == "mlp_classifier" else predicted


def report_of(kind: str, predictions: DataFrame) -> DataFrame:
    """The metrics of a kind's predictions per ticker and split."""
    return regression_report(predictions) if TASKS[kind] == "regression" else classification_report(predictions)


def rank_models(reports: dict[str, DataFrame]) -> DataFrame:
    """All kinds' test results per ticker, ranked within each task: lowest rmse, or highest accuracy, first."""
    metrics = {"regression": ["rmse", "mae", "r2"], "classification": ["accuracy", "f1", "roc_auc"]}
    rows = None
    for kind, report in reports.items():
        def on(split: str, name: str) -> F.Column:
            return F.max(F.when(F.col("split") == split, F.col(name)))
        own = report.groupBy("ticker").agg(
            F.lit(TASKS[kind]).alias("task"), F.lit(kind).alias("model"), on("train", "size").alias("train_rows"), on("test", "size").alias("test_rows"),
            *[(on("test", name) if task == TASKS[kind] else F.lit(None).cast("double")).alias(name) for task in metrics for name in metrics[task]])
        rows = own if rows is None else rows.unionByName(own)
    best_first = Window.partitionBy("ticker", "task").orderBy(F.coalesce("rmse", -F.col("accuracy")), "model")
    return rows.withColumn("rank", F.row_number().over(best_first))


def _backtest_ticker(pdf: pd.DataFrame, min_train_rows: int) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
    X, y = pdf[MODEL_INPUTS].to_numpy(dtype="float64"), pdf[REG_TARGET].to_numpy(dtype="float64")
    starts = np.flatnonzero(pdf["quarter_start"] != pdf["quarter_start"].shift())
    pdf["train_rows"], pdf["predicted"] = 0, np.nan
    for start, end in zip(starts, [*starts[1:], len(pdf)]):
        if start >= max(min_train_rows, 1):
            m, s = _scaler(X[:start])
            b, beta = _least_squares((X[:start] - m) / s, y[:start])
            pdf.loc[start:end - 1, "train_rows"] = start
            pdf.loc[start:end - 1, "predicted"] = b + (X[start:end] - m) / s @ beta
    return pdf[pdf["train_rows"] > 0].rename(columns={REG_TARGET: "actual"})[
        ["ticker", "date", "quarter_start", "train_rows", "close", "actual", "predicted"]]


def walk_forward_backtest(prices: DataFrame, min_train_rows: int = 60) -> DataFrame:
    """Predictions of the linear next-close model as it would have been at the time.

    For every calendar quarter the model is fitted anew on the ticker's rows before it. The inputs are free of
    look-ahead, so later prices never change a prediction. Quarters with fewer than ``min_train_rows`` earlier
    rows are left out. A ticker's history is bounded by the stored date span, so it fits a task.
    """
    rows = unclipped_model_frame(prices).dropna(subset=[*MODEL_INPUTS, REG_TARGET])
    rows = rows.withColumn("quarter_start", F.trunc("date", "quarter"))
    return by_ticker(rows).applyInPandas(
        lambda pdf: _backtest_ticker(pdf, min_train_rows),
        "ticker string, date date, quarter_start date, train_rows long, close double, actual double, predicted double")


def validate_models(models: DataFrame) -> DataFrame:
    """Fail when a stored linear or logistic model is malformed (wrong sizes, NULL or zero scale)."""
    n = len(MODEL_INPUTS)
    bad = models.where(
        F.col("model").isin("linear_regression", "logistic_regression")
        & (F.col("coef").isNull() | (F.size("coef") != n) | (F.size("mean") != n) | (F.size("scale") != n)
           | F.col("intercept").isNull() | ~F.forall("scale", lambda s: s.isNotNull() & (s != 0))
           | ~F.forall("coef", lambda c: c.isNotNull()) | (F.col("features") != F.array(*[F.lit(c) for c in MODEL_INPUTS]))))
    if bad.limit(1).count() > 0:
        raise ValueError("malformed model in the model store")
    return models


def predict_next_day(latest: DataFrame, models: DataFrame) -> DataFrame:
    """Score the latest feature rows with each ticker's linear and logistic model.

    A NULL input or a ticker without a model gives NULL for that model's outputs.
    """
    lin = models.where(F.col("model") == "linear_regression")
    log = models.where(F.col("model") == "logistic_regression")
    nulls = F.lit(False)
    for c in MODEL_INPUTS:
        nulls = nulls | F.col(c).isNull()

    def scored(m: DataFrame, name: str, transform) -> DataFrame:
        mm = m.select("ticker", "mean", "scale", "intercept", "coef")
        return (latest.join(mm, "ticker")
                .select("ticker", "date", F.when(~nulls, transform(linear_score())).alias(name)))

    p_lin = scored(lin, "predicted_next_close", lambda z: z)
    p_log = scored(log, "predicted_up_probability", lambda z: 1.0 / (1.0 + F.exp(-z)))
    base = latest.select("ticker", "date")
    out = base.join(p_lin, ["ticker", "date"], "left").join(p_log, ["ticker", "date"], "left")
    return out.select("ticker", "date", "predicted_next_close",
                      F.when(F.col("predicted_up_probability").isNotNull(),
                             (F.col("predicted_up_probability") > 0.5).cast("int")).alias("predicted_up"),
                      "predicted_up_probability")


def score_latest(prices: DataFrame, rows: int = 5) -> DataFrame:
    """Train linear and logistic models on ``prices`` and score each ticker's latest rows.

    The model inputs are derived once and checkpointed; both trainers and the latest-row
    selection read that narrow table instead of recomputing the windows three times.
    """
    frame = checkpointed(model_frame(prices))
    lin = fit_linear_models(trainable_from_frame(frame, "regression"))
    log = fit_logistic_models(trainable_from_frame(frame, "classification"))
    models = checkpointed(lin.unionByName(log))
    tickers = models.select("ticker").distinct()
    latest = latest_from_frame(frame, rows).join(tickers, "ticker", "left_semi")
    return predict_next_day(latest, models)
