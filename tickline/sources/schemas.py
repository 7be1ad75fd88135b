"""Declared Spark schemas of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

D, L, S = T.DoubleType(), T.LongType(), T.StringType()
PRICE_NUMBERS = ["open", "high", "low", "close", "adj_close"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_BARS = _struct([
    ("ticker", S), ("ts", T.TimestampType()), ("open", D), ("high", D), ("low", D), ("close", D),
    ("adj_close", D), ("volume", L), ("dividends", D), ("stock_splits", D), ("run_id", L),
    ("fetched_at", T.TimestampType()),
])

RAW_BARS_BASIC = _struct([
    ("ticker", S), ("ts", T.TimestampNTZType()), ("Open", D), ("High", D), ("Low", D), ("Close", D),
    ("run_id", L), ("fetched_at", T.TimestampType()),
])

INGEST_RUNS = _struct([
    ("run_id", L), ("feed", S), ("requested_at", T.TimestampType()), ("tickers", T.ArrayType(S)),
    ("start_date", T.DateType()), ("end_date", T.DateType()), ("interval", S),
])

PRICES = _struct([
    ("ticker", S), ("date", T.DateType()), ("timestamp_utc", T.TimestampType()),
    ("open", D), ("high", D), ("low", D), ("close", D), ("adj_close", D), ("volume", L),
])
PRICE_COLUMNS = [f.name for f in PRICES.fields]

PRICE_UPDATES = _struct([
    ("update_id", L), ("batch_id", L), ("loaded_at", T.TimestampType()),
] + [(f.name, f.dataType) for f in PRICES.fields])

LEGACY_PRICES = _struct([
    ("ticker", S), ("date", S), ("open", D), ("high", D), ("low", D), ("close", D),
    ("adj_close", D), ("volume", L),
])

FEATURES_V1 = _struct([
    ("ticker", S), ("date", S), ("close_lag_1", D), ("close_lag_3", D), ("close_lag_5", D),
    ("volume_lag_1", L), ("volume_lag_3", L),
])

# The 51 stored features in their declared order; the four integer columns are bigint.
FEATURE_NAMES = [
    "close_lag_1", "close_lag_3", "close_lag_5", "volume_lag_1", "volume_lag_3",
    "return_1d", "return_5d", "return_10d", "log_return_1d", "log_return_5d", "log_return_10d",
    "rolling_mean_return_5d", "rolling_std_return_5d", "rolling_sharpe_5d", "momentum_5d",
    "price_change", "sma_5", "sma_10", "sma_20", "ema_5", "ema_10", "ema_20", "close_to_sma_5",
    "sma_ratio_5_20", "rolling_std_close_5d", "rolling_std_close_10d", "rolling_std_close_20d",
    "bollinger_upper_20d", "bollinger_lower_20d", "bollinger_bandwidth_20d", "macd_line",
    "macd_signal", "macd_hist", "true_range", "avg_true_range_5d", "volatility_ratio",
    "volume_change", "volume_sma_5", "volume_sma_10", "volume_zscore_5d", "price_volume_trend",
    "high_low_spread", "close_position_in_range", "rolling_high_20d", "rolling_low_20d",
    "close_to_rolling_high_20d", "drawdown", "max_drawdown_20d", "rsi_14", "streak_up",
    "streak_down",
]
INTEGER_FEATURES = {"volume_lag_1", "volume_lag_3", "streak_up", "streak_down"}

FEATURES = _struct([("ticker", S), ("date", T.DateType())] + [
    (n, L if n in INTEGER_FEATURES else D) for n in FEATURE_NAMES
])

# Inputs of every next-day model, in model order.
MODEL_INPUTS = ["close_lag_1", "close_lag_3", "return_1d", "rolling_mean_return_5d", "rsi_14",
                "volume_lag_1"]

TABLE_SCHEMAS = {
    "raw_bars": RAW_BARS,
    "raw_bars_basic": RAW_BARS_BASIC,
    "ingest_runs": INGEST_RUNS,
    "prices": PRICES,
    "price_updates": PRICE_UPDATES,
    "legacy_prices": LEGACY_PRICES,
    "features_v1": FEATURES_V1,
}
