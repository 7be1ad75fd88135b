"""Technical features per ticker, derived from stored prices.

All windows count rows, not days, in each ticker's date order. Every window here shares one
partitioning (by ticker), so the whole feature set costs a single shuffle, and all of it runs
in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.columns import (
    INF, clip, finite_or_null, quantile_bounds, rolling, running, safe_div, series_window,
)
from tickline.sources.schemas import FEATURE_NAMES, FEATURES, INTEGER_FEATURES


def _w():
    """Each ticker's rows in date order (built on call: a window needs a session)."""
    return series_window("ticker", "date")


RETURN_HORIZONS = (1, 5, 10)
CLIPPED = [f"return_{k}d" for k in RETURN_HORIZONS] + [f"log_return_{k}d" for k in RETURN_HORIZONS] \
    + ["volume_change"]


def _raw_layer(prices: DataFrame) -> DataFrame:
    """Lags, raw (unclipped) returns and everything computed straight from prices.

    Lags are materialised once as columns and reused; Spark does not merge repeated window
    expressions, so referencing a lag twice would evaluate it twice.
    """
    c, v = F.col("close"), F.col("_v")
    df = prices.select("ticker", "date", "open", "high", "low", "close", "volume", *[c for c in prices.columns if c in EXPONENTIAL])
    df = df.withColumn("_v", F.when(F.col("volume") < 0, F.lit(0).cast("long")).otherwise(F.col("volume")))
    df = df.withColumns({
        "_c1": F.lag(c, 1).over(_w()), "_c3": F.lag(c, 3).over(_w()), "_c5": F.lag(c, 5).over(_w()),
        "_c10": F.lag(c, 10).over(_w()), "_v1": F.lag(v, 1).over(_w()), "_v3": F.lag(v, 3).over(_w()),
        "_peak": F.max(c).over(running(_w())),
        "_rn": F.row_number().over(_w()),
        "sma_5": rolling(F.avg, c, 5, _w()),
        "sma_10": rolling(F.avg, c, 10, _w()),
        "sma_20": rolling(F.avg, c, 20, _w()),
        "rolling_std_close_5d": rolling(F.stddev_samp, c, 5, _w()),
        "rolling_std_close_10d": rolling(F.stddev_samp, c, 10, _w()),
        "rolling_std_close_20d": rolling(F.stddev_samp, c, 20, _w()),
        "true_range": F.col("high") - F.col("low"),
        "avg_true_range_5d": rolling(F.avg, F.col("high") - F.col("low"), 5, _w()),
        "volume_sma_5": rolling(F.avg, v, 5, _w()),
        "volume_sma_10": rolling(F.avg, v, 10, _w()),
        "_vstd5": rolling(F.stddev_samp, v, 5, _w()),
        "rolling_high_20d": rolling(F.max, F.col("high"), 20, _w()),
        "rolling_low_20d": rolling(F.min, F.col("low"), 20, _w()),
        "price_change": c - F.col("open"),
        "high_low_spread": safe_div(F.col("high") - F.col("low"), c),
        "close_position_in_range": safe_div(c - F.col("low"), F.col("high") - F.col("low")),
    })
    cols = {
        "close_lag_1": F.col("_c1"), "close_lag_3": F.col("_c3"), "close_lag_5": F.col("_c5"),
        "volume_lag_1": F.col("_v1"), "volume_lag_3": F.col("_v3"), "_prev_v": F.col("_v1"),
        "_vmean5": F.col("volume_sma_5"),
        "_diff": c - F.col("_c1"),
        "momentum_5d": safe_div(c, "_c5"),
    }
    for k in RETURN_HORIZONS:
        cols[f"_ratio_{k}"] = safe_div(c, f"_c{k}")
    df = df.withColumns(cols)
    for k in RETURN_HORIZONS:
        ratio = F.col(f"_ratio_{k}")
        df = df.withColumns({
            f"_raw_return_{k}d": ratio - 1,
            f"_raw_log_return_{k}d": F.when(ratio == 0, F.lit(-INF)).otherwise(F.log(ratio)),
        })
    return df


def _raw_volume_change(df: DataFrame) -> DataFrame:
    v, p = F.col("_v"), F.col("_prev_v")
    return df.withColumn(
        "_raw_volume_change",
        F.when((p == 0) & (v > 0), F.lit(INF)).when(p == 0, F.lit(None).cast("double"))
        .otherwise(v / p - 1))


def window_features(prices: DataFrame) -> DataFrame:
    """All features except the exponential ones, one row per prices row (NaN/inf not yet nulled)."""
    df = _raw_volume_change(_raw_layer(prices))
    df = df.withColumns({f"_q_{name}": quantile_bounds(f"_raw_{name}") for name in CLIPPED})
    df = df.withColumns({f"_c_{name}": clip(f"_raw_{name}", f"_q_{name}") for name in CLIPPED})
    df = df.withColumns({name: finite_or_null(f"_c_{name}") for name in CLIPPED})
    r = F.col("return_1d")
    gain = F.when(F.col("_diff") > 0, F.col("_diff")).when(F.col("_diff").isNotNull(), F.lit(0.0))
    loss = F.when(F.col("_diff") < 0, -F.col("_diff")).when(F.col("_diff").isNotNull(), F.lit(0.0))
    rn = F.col("_rn")
    df = df.withColumns({
        "rolling_mean_return_5d": rolling(F.avg, r, 5, _w()),
        "rolling_std_return_5d": rolling(F.stddev_samp, r, 5, _w()),
        "price_volume_trend": F.sum(F.coalesce(r, F.lit(0.0)) * F.coalesce(F.col("_v"), F.lit(0))).over(running(_w())),
        "_gain": rolling(F.avg, gain, 14, _w()),
        "_loss": rolling(F.avg, loss, 14, _w()),
        "drawdown": safe_div(F.col("close"), F.col("_peak")) - 1,
        "streak_up": rn - F.max(F.when(r > 0, F.lit(0)).otherwise(rn)).over(running(_w())),
        "streak_down": rn - F.max(F.when(r < 0, F.lit(0)).otherwise(rn)).over(running(_w())),
    })
    g, lo = F.col("_gain"), F.col("_loss")
    df = df.withColumns({
        "max_drawdown_20d": rolling(F.min, F.col("drawdown"), 20, _w()),
        "rolling_sharpe_5d": safe_div("rolling_mean_return_5d", "rolling_std_return_5d"),
        "rsi_14": F.when(lo == 0, F.when(g == 0, F.lit(50.0)).otherwise(F.lit(100.0)))
                   .otherwise(100 - 100 / (1 + g / lo)),
        "close_to_sma_5": safe_div("close", "sma_5") - 1,
        "sma_ratio_5_20": safe_div("sma_5", "sma_20"),
        "bollinger_upper_20d": F.col("sma_20") + 2 * F.col("rolling_std_close_20d"),
        "bollinger_lower_20d": F.col("sma_20") - 2 * F.col("rolling_std_close_20d"),
                "volatility_ratio": safe_div("rolling_std_close_5d", "sma_5"),
        "volume_zscore_5d": safe_div(F.col("_v") - F.col("_vmean5"), "_vstd5"),
        "close_to_rolling_high_20d": safe_div("close", "rolling_high_20d"),
    })
    return df.withColumn("bollinger_bandwidth_20d", safe_div(
        F.col("bollinger_upper_20d") - F.col("bollinger_lower_20d"), "sma_20"))


# Exponential averages kept as features: (output column, span).
EMA_SPANS = [("ema_5", 5), ("ema_10", 10), ("ema_20", 20)]
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
EXPONENTIAL = [n for n, _ in EMA_SPANS] + ["macd_line", "macd_signal", "macd_hist"]

# Rows per chunk of a series. In a span of 26, a value from a whole chunk ago weighs 1e-34, far below double precision.
EMA_CHUNK = 1024


def _smoothing(span: int) -> float:
    return 2 / (span + 1)


def _average_of_average(fast: F.Column, slow: F.Column, fast_span: int, slow_span: int) -> F.Column:
    """The ``fast_span`` average of a ``slow_span`` average, given both averages of the series itself."""
    a, b = _smoothing(fast_span), _smoothing(slow_span)
    return slow + (fast - slow) * (b * (1 - a) / (b - a))


def with_exponential(df: DataFrame) -> DataFrame:
    """Add EMA 5/10/20 and MACD line, signal and histogram of ``close`` as running sums, without Python.

    Dividing the recurrence by the powers of its decay turns it into a sum. The powers would overflow on a long
    series, so each chunk of rows has its own sum, and takes over the average that the chunk before ended with.
    The signal line is a mixture of averages of ``close``, so it needs no second pass. A row without ``close``
    keeps the averages before it.
    """
    spans = {span: 1 - _smoothing(span) for span in (*(n for _, n in EMA_SPANS), MACD_FAST, MACD_SLOW, MACD_SIGNAL)}
    row, place = F.col("_row"), F.col("_place")
    chunk = series_window(["ticker", "_chunk"], "date")
    series = Window.partitionBy("ticker").orderBy("_chunk", "date")
    placed = df.withColumn("_row", F.count("close").over(running(_w())) - 1)
    placed = placed.withColumns({"_chunk": F.floor(row / EMA_CHUNK), "_place": F.pmod(row, F.lit(EMA_CHUNK)).cast("double")})
    own = placed.withColumns({
        f"_own_{span}": F.sum(F.col("close") * F.when(row == 0, 1.0).otherwise(1 - decay) / F.pow(F.lit(decay), place)).over(running(chunk))
        * F.pow(F.lit(decay), place) for span, decay in spans.items()})
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    carried = own.withColumns({
        f"_carry_{span}": F.last(F.when(place == EMA_CHUNK - 1, F.col(f"_own_{span}")), ignorenulls=True).over(before) for span in spans})
    averages = carried.withColumns({
        f"_ema_{span}": F.col(f"_own_{span}") + F.when(row < EMA_CHUNK, 0.0).otherwise(F.col(f"_carry_{span}") * F.pow(F.lit(decay), place + 1))
        for span, decay in spans.items()})
    fast, slow, signal = (F.col(f"_ema_{span}") for span in (MACD_FAST, MACD_SLOW, MACD_SIGNAL))
    line = fast - slow
    smoothed = _average_of_average(signal, fast, MACD_SIGNAL, MACD_FAST) - _average_of_average(signal, slow, MACD_SIGNAL, MACD_SLOW)
    return averages.select(*df.columns, *[F.col(f"_ema_{span}").alias(name) for name, span in EMA_SPANS],
                           line.alias("macd_line"), smoothed.alias("macd_signal"), (line - smoothed).alias("macd_hist"))


def ema_and_macd(prices: DataFrame) -> DataFrame:
    base = prices.select("ticker", "date", "close")
    out = with_exponential(base)
    return out.select("ticker", "date", *[finite_or_null(n).alias(n) for n in EXPONENTIAL])


def _sanitized(name: str) -> F.Column:
    if name in INTEGER_FEATURES:
        return F.col(name).cast("long").alias(name)
    return finite_or_null(F.col(name).cast("double")).alias(name)


def feature_table(prices: DataFrame) -> DataFrame:
    """All 51 features in declared order; NaN and infinity stored as NULL."""
    # The averages come first, while rows are narrow: they need an order of their own.
    full = window_features(with_exponential(prices))
    return full.select("ticker", "date", *[_sanitized(n) for n in FEATURE_NAMES])


def feature_subset(prices: DataFrame, names: list[str]) -> DataFrame:
    """Selected non-exponential features; unused windows are pruned by the optimizer."""
    return window_features(prices).select("ticker", "date", *[_sanitized(n) for n in names])


def lag_features(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, ["close_lag_1", "close_lag_3", "close_lag_5", "volume_lag_1",
                                   "volume_lag_3", "momentum_5d", "price_change"])


def clipped_returns(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, CLIPPED[:-1])


def rolling_return_stats(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, ["rolling_mean_return_5d", "rolling_std_return_5d",
                                   "rolling_sharpe_5d"])


def moving_averages(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, ["sma_5", "sma_10", "sma_20", "close_to_sma_5", "sma_ratio_5_20"])


def volatility_bands(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, [
        "rolling_std_close_5d", "rolling_std_close_10d", "rolling_std_close_20d",
        "bollinger_upper_20d", "bollinger_lower_20d", "bollinger_bandwidth_20d", "true_range",
        "avg_true_range_5d", "volatility_ratio"])


def volume_features(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, ["volume_change", "volume_sma_5", "volume_sma_10",
                                   "volume_zscore_5d", "price_volume_trend"])


def range_features(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, ["high_low_spread", "close_position_in_range", "rolling_high_20d",
                                   "rolling_low_20d", "close_to_rolling_high_20d"])


def rsi_14(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, ["rsi_14"])


def drawdown_features(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, ["drawdown", "max_drawdown_20d"])


def return_streaks(prices: DataFrame) -> DataFrame:
    return feature_subset(prices, ["streak_up", "streak_down"])


def approx_winsor_bounds(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-ticker approximate 1st/99th percentiles of the finite raw one-day return.

    ``percentile_approx`` merges fixed-size sketches map-side, so a ticker with a very long history
    never has to be gathered in one place; relative rank error is 1/accuracy.
    """
    raw = _raw_layer(prices).select("ticker", F.col("_raw_return_1d").alias("r"))
    raw = raw.where(F.col("r").isNotNull() & ~F.isnan("r") & (F.abs("r") != F.lit(INF)))
    q = F.percentile_approx("r", F.array(F.lit(0.01), F.lit(0.99)), accuracy)
    return (raw.groupBy("ticker").agg(F.count("r").alias("n"), q.alias("q"))
            .select("ticker", "n", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper")))


def empty_features_schema() -> T.StructType:
    return FEATURES
