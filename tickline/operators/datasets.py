"""Model datasets: next-day targets, training sets with a chronological split, trainability,
standardisation and descriptive statistics.

Inputs, targets, split and scaler statistics are all window expressions over the same
per-ticker partitioning as the features, so building a training set costs one shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import finite_or_null, rolling, running, series_window
from tickline.operators.features import window_features
from tickline.sources.schemas import MODEL_INPUTS

TEST_SHARE = 0.2


def _w():
    return series_window("ticker", "date")


def next_close_target(prices: DataFrame) -> DataFrame:
    return prices.select("ticker", "date", "close",
                         F.lead("close", 1).over(_w()).alias("target_close_next_day"))


def _direction(close: F.Column, nxt: F.Column) -> F.Column:
    return F.when(nxt > close, F.lit(1)).otherwise(F.lit(0)).cast("int")


def direction_target(prices: DataFrame) -> DataFrame:
    nxt = F.lead("close", 1).over(_w())
    return prices.select("ticker", "date", "close", _direction(F.col("close"), nxt).alias("target_direction_next_day"))


def model_frame(prices: DataFrame) -> DataFrame:
    """Key, close, the six model inputs (as stored features, volume as double) and both targets."""
    wf = window_features(prices)
    nxt = F.lead("close", 1).over(_w())
    inputs = [finite_or_null(F.col(c).cast("double")).alias(c) for c in MODEL_INPUTS]
    return wf.select("ticker", "date", "close", *inputs,
                     nxt.alias("target_close_next_day"),
                     _direction(F.col("close"), nxt).alias("target_direction_next_day"))


def unclipped_model_frame(prices: DataFrame) -> DataFrame:
    """Like ``model_frame``, with inputs that depend on no later row: returns are not clipped at whole-history bounds."""
    wf = window_features(prices).withColumn("return_1d", F.col("_raw_return_1d"))
    wf = wf.withColumn("rolling_mean_return_5d", rolling(F.avg, "return_1d", 5, _w()))
    return wf.select("ticker", "date", "close", *[finite_or_null(F.col(c).cast("double")).alias(c) for c in MODEL_INPUTS],
                     F.lead("close", 1).over(_w()).alias("target_close_next_day"))


def train_size(n: F.Column, test_share: float = TEST_SHARE) -> F.Column:
    """Of ``n`` rows, max(1, min(floor((1 - test_share) n), n - 1)) train; the share is taken as the exact decimal."""
    share = 1 - Fraction(str(test_share))
    return F.greatest(F.lit(1), F.least(F.floor(n * share.numerator / share.denominator).cast("long"), n - 1))


def _split(df: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Per ticker, the earlier rows train and the later ones test."""
    n = F.count("*").over(Window.partitionBy("ticker"))
    rn = F.row_number().over(_w())
    train = train_size(n, test_share)
    return df.withColumn("split", F.when(rn <= train, F.lit("train")).otherwise(F.lit("test")))


def training_set(prices: DataFrame, task: str) -> DataFrame:
    """Rows with all inputs and the task's target non-NULL, split chronologically 80/20."""
    return training_from_frame(model_frame(prices), task)


def training_from_frame(frame: DataFrame, task: str, inputs: list[str] = MODEL_INPUTS, test_share: float = TEST_SHARE) -> DataFrame:
    target = "target_close_next_day" if task == "regression" else "target_direction_next_day"
    kept = frame.select("ticker", "date", *inputs, target).dropna(subset=[*inputs, target])
    return _split(kept, test_share)


def regression_training_set(prices: DataFrame) -> DataFrame:
    return training_set(prices, "regression")


def classification_training_set(prices: DataFrame) -> DataFrame:
    return training_set(prices, "classification")


def _with_trainability(rows: DataFrame, task: str) -> DataFrame:
    whole = Window.partitionBy("ticker")
    is_train = F.col("split") == "train"
    df = rows.withColumns({
        "_train_rows": F.count_if(is_train).over(whole),
        "_test_rows": F.count_if(~is_train).over(whole),
    })
    reason = (F.when(F.col("_train_rows") + F.col("_test_rows") < 2, F.lit("too_few_rows"))
              .when((F.col("_train_rows") == 0) | (F.col("_test_rows") == 0), F.lit("empty_split")))
    if task == "classification":
        label = F.when(is_train, F.col("target_direction_next_day"))
        one_class = F.min(label).over(whole) == F.max(label).over(whole)
        reason = reason.when(one_class, F.lit("one_class"))
    return df.withColumn("_reason", reason)


def trainable_rows(prices: DataFrame, task: str) -> DataFrame:
    """Training rows of tickers that can be trained for ``task``."""
    return trainable_from_frame(model_frame(prices), task)


def trainable_from_frame(frame: DataFrame, task: str, inputs: list[str] = MODEL_INPUTS, test_share: float = TEST_SHARE) -> DataFrame:
    rows = _with_trainability(training_from_frame(frame, task, inputs, test_share), task)
    return rows.where(F.col("_reason").isNull()).drop("_train_rows", "_test_rows", "_reason")


def trainable_tickers(prices: DataFrame) -> DataFrame:
    """Per (task, ticker in prices): split sizes, trainable flag and the reason when not.

    Both tasks are judged in one pass over the model inputs: a running count of kept rows gives
    each row's position in its task's training set, so no training set is materialised.
    """
    frame = model_frame(prices)
    whole = Window.partitionBy("ticker")
    cum = running(_w())
    inputs_ok = F.lit(True)
    for c in MODEL_INPUTS:
        inputs_ok = inputs_ok & F.col(c).isNotNull()
    flags = {}
    for task, target in (("regression", "target_close_next_day"), ("classification", "target_direction_next_day")):
        kept = inputs_ok & F.col(target).isNotNull()
        n = F.count_if(kept).over(whole)
        pos = F.sum(kept.cast("int")).over(cum)
        n_train = train_size(n)
        flags[f"_{task}_kept"] = kept
        flags[f"_{task}_train"] = kept & (pos <= n_train)
    per_row = frame.withColumns(flags)
    label = F.when(F.col("_classification_train"), F.col("target_direction_next_day"))
    per_ticker = per_row.groupBy("ticker").agg(
        *[F.count_if(F.col(f"_{t}_train")).alias(f"{t}_train") for t in ("regression", "classification")],
        *[F.count_if(F.col(f"_{t}_kept") & ~F.col(f"_{t}_train")).alias(f"{t}_test")
          for t in ("regression", "classification")],
        (F.min(label) == F.max(label)).alias("_one_class"))
    tasks = F.array(*[F.struct(F.lit(t).alias("task"), F.col(f"{t}_train").alias("train_rows"),
                               F.col(f"{t}_test").alias("test_rows")) for t in ("regression", "classification")])
    out = per_ticker.select("ticker", "_one_class", F.explode(tasks).alias("t"))
    tr, te = F.col("t.train_rows").cast("long"), F.col("t.test_rows").cast("long")
    reason = (F.when(tr + te < 2, F.lit("too_few_rows"))
              .when((tr == 0) | (te == 0), F.lit("empty_split"))
              .when((F.col("t.task") == "classification") & F.col("_one_class"), F.lit("one_class")))
    return out.select(F.col("t.task").alias("task"), "ticker", tr.alias("train_rows"), te.alias("test_rows"),
                      reason.isNull().alias("trainable"), reason.alias("reason"))


def standardize(rows: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """(x - m) / s per ticker with m, s = mean and population deviation of the train rows (s=0 -> 1)."""
    whole = Window.partitionBy("ticker")
    train = F.col("split") == "train"
    cols = {}
    for c in inputs:
        x = F.when(train, F.col(c))
        m = F.avg(x).over(whole)
        s = F.stddev_pop(x).over(whole)
        s = F.when(s == 0, F.lit(1.0)).otherwise(s)
        cols[c] = (F.col(c) - m) / s
    return rows.withColumns(cols)


def standardized_inputs(prices: DataFrame) -> DataFrame:
    rows = trainable_rows(prices, "regression")
    return standardize(rows).select("ticker", "date", "split", *MODEL_INPUTS)


def describe(df: DataFrame, value: str, keys: list[str]) -> list[F.Column]:
    """size, mean, sample std (NULL for one row), min, max and exact median of ``value``."""
    v = F.col(value)
    return [F.count(v).cast("long").alias("size"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.median(v).alias("median")]


def target_stats(prices: DataFrame) -> DataFrame:
    rows = trainable_rows(prices, "regression")
    return rows.groupBy("ticker", "split").agg(*describe(rows, "target_close_next_day", []))


def class_counts(label: str) -> list[F.Column]:
    return [F.count("*").cast("long").alias("size"),
            F.count_if(F.col(label) == 1).cast("long").alias("positives"),
            F.count_if(F.col(label) == 0).cast("long").alias("negatives"),
            (F.count_if(F.col(label) == 1) / F.count("*")).alias("positive_rate")]


def class_distribution(prices: DataFrame) -> DataFrame:
    rows = trainable_rows(prices, "classification")
    return rows.groupBy("ticker", "split").agg(*class_counts("target_direction_next_day"))


def latest_features(prices: DataFrame, rows: int = 5) -> DataFrame:
    """Each ticker's latest ``rows`` rows of the six model inputs, numbered oldest first."""
    return latest_from_frame(model_frame(prices), rows)


def latest_from_frame(frame: DataFrame, rows: int = 5) -> DataFrame:
    if rows < 1:
        raise ValueError("rows must be positive")
    frame = frame.select("ticker", "date", *MODEL_INPUTS)
    desc = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    last = frame.withColumn("_rd", desc).where(F.col("_rd") <= rows)
    cnt = F.count("*").over(Window.partitionBy("ticker"))
    return last.select("ticker", "date", (cnt - F.col("_rd") + 1).cast("int").alias("position"), *MODEL_INPUTS)
