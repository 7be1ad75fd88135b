-- continues _features
, s AS (
  SELECT ticker, date, close,
    list(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cl
  FROM prices
), e AS (
  SELECT ticker, date, close,
    list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 6) + x * (2.0 / 6)) / ((1 - 2.0 / 6) + 2.0 / 6) END) AS ema_5,
    list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 11) + x * (2.0 / 11)) / ((1 - 2.0 / 11) + 2.0 / 11) END) AS ema_10,
    list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 21) + x * (2.0 / 21)) / ((1 - 2.0 / 21) + 2.0 / 21) END) AS ema_20,
    list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 13) + x * (2.0 / 13)) / ((1 - 2.0 / 13) + 2.0 / 13) END)
      - list_reduce(cl, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 27) + x * (2.0 / 27)) / ((1 - 2.0 / 27) + 2.0 / 27) END) AS macd_line
  FROM s
), m AS (
  SELECT *,
    list(macd_line) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ml
  FROM e
), ema AS (
  SELECT ticker, date, ema_5, ema_10, ema_20, macd_line,
    list_reduce(ml, lambda acc, x: CASE WHEN acc = x THEN acc ELSE (acc * (1 - 2.0 / 10) + x * (2.0 / 10)) / ((1 - 2.0 / 10) + 2.0 / 10) END) AS macd_signal
  FROM m
)
, emah AS (SELECT ticker, date, ema_5, ema_10, ema_20, macd_line, macd_signal, macd_line - macd_signal AS macd_hist FROM ema)
SELECT f.ticker, f.date,
  CASE WHEN isfinite(CAST(close_lag_1 AS DOUBLE)) THEN CAST(close_lag_1 AS DOUBLE) END AS close_lag_1,
  CASE WHEN isfinite(CAST(close_lag_3 AS DOUBLE)) THEN CAST(close_lag_3 AS DOUBLE) END AS close_lag_3,
  CASE WHEN isfinite(CAST(close_lag_5 AS DOUBLE)) THEN CAST(close_lag_5 AS DOUBLE) END AS close_lag_5,
  CAST(volume_lag_1 AS BIGINT) AS volume_lag_1,
  CAST(volume_lag_3 AS BIGINT) AS volume_lag_3,
  CASE WHEN isfinite(CAST(return_1d AS DOUBLE)) THEN CAST(return_1d AS DOUBLE) END AS return_1d,
  CASE WHEN isfinite(CAST(return_5d AS DOUBLE)) THEN CAST(return_5d AS DOUBLE) END AS return_5d,
  CASE WHEN isfinite(CAST(return_10d AS DOUBLE)) THEN CAST(return_10d AS DOUBLE) END AS return_10d,
  CASE WHEN isfinite(CAST(log_return_1d AS DOUBLE)) THEN CAST(log_return_1d AS DOUBLE) END AS log_return_1d,
  CASE WHEN isfinite(CAST(log_return_5d AS DOUBLE)) THEN CAST(log_return_5d AS DOUBLE) END AS log_return_5d,
  CASE WHEN isfinite(CAST(log_return_10d AS DOUBLE)) THEN CAST(log_return_10d AS DOUBLE) END AS log_return_10d,
  CASE WHEN isfinite(CAST(rolling_mean_return_5d AS DOUBLE)) THEN CAST(rolling_mean_return_5d AS DOUBLE) END AS rolling_mean_return_5d,
  CASE WHEN isfinite(CAST(rolling_std_return_5d AS DOUBLE)) THEN CAST(rolling_std_return_5d AS DOUBLE) END AS rolling_std_return_5d,
  CASE WHEN isfinite(CAST(rolling_sharpe_5d AS DOUBLE)) THEN CAST(rolling_sharpe_5d AS DOUBLE) END AS rolling_sharpe_5d,
  CASE WHEN isfinite(CAST(momentum_5d AS DOUBLE)) THEN CAST(momentum_5d AS DOUBLE) END AS momentum_5d,
  CASE WHEN isfinite(CAST(price_change AS DOUBLE)) THEN CAST(price_change AS DOUBLE) END AS price_change,
  CASE WHEN isfinite(CAST(sma_5 AS DOUBLE)) THEN CAST(sma_5 AS DOUBLE) END AS sma_5,
  CASE WHEN isfinite(CAST(sma_10 AS DOUBLE)) THEN CAST(sma_10 AS DOUBLE) END AS sma_10,
  CASE WHEN isfinite(CAST(sma_20 AS DOUBLE)) THEN CAST(sma_20 AS DOUBLE) END AS sma_20,
  CASE WHEN isfinite(CAST(h.ema_5 AS DOUBLE)) THEN CAST(h.ema_5 AS DOUBLE) END AS ema_5,
  CASE WHEN isfinite(CAST(h.ema_10 AS DOUBLE)) THEN CAST(h.ema_10 AS DOUBLE) END AS ema_10,
  CASE WHEN isfinite(CAST(h.ema_20 AS DOUBLE)) THEN CAST(h.ema_20 AS DOUBLE) END AS ema_20,
  CASE WHEN isfinite(CAST(close_to_sma_5 AS DOUBLE)) THEN CAST(close_to_sma_5 AS DOUBLE) END AS close_to_sma_5,
  CASE WHEN isfinite(CAST(sma_ratio_5_20 AS DOUBLE)) THEN CAST(sma_ratio_5_20 AS DOUBLE) END AS sma_ratio_5_20,
  CASE WHEN isfinite(CAST(rolling_std_close_5d AS DOUBLE)) THEN CAST(rolling_std_close_5d AS DOUBLE) END AS rolling_std_close_5d,
  CASE WHEN isfinite(CAST(rolling_std_close_10d AS DOUBLE)) THEN CAST(rolling_std_close_10d AS DOUBLE) END AS rolling_std_close_10d,
  CASE WHEN isfinite(CAST(rolling_std_close_20d AS DOUBLE)) THEN CAST(rolling_std_close_20d AS DOUBLE) END AS rolling_std_close_20d,
  CASE WHEN isfinite(CAST(bollinger_upper_20d AS DOUBLE)) THEN CAST(bollinger_upper_20d AS DOUBLE) END AS bollinger_upper_20d,
  CASE WHEN isfinite(CAST(bollinger_lower_20d AS DOUBLE)) THEN CAST(bollinger_lower_20d AS DOUBLE) END AS bollinger_lower_20d,
  CASE WHEN isfinite(CAST(bollinger_bandwidth_20d AS DOUBLE)) THEN CAST(bollinger_bandwidth_20d AS DOUBLE) END AS bollinger_bandwidth_20d,
  CASE WHEN isfinite(CAST(h.macd_line AS DOUBLE)) THEN CAST(h.macd_line AS DOUBLE) END AS macd_line,
  CASE WHEN isfinite(CAST(h.macd_signal AS DOUBLE)) THEN CAST(h.macd_signal AS DOUBLE) END AS macd_signal,
  CASE WHEN isfinite(CAST(h.macd_hist AS DOUBLE)) THEN CAST(h.macd_hist AS DOUBLE) END AS macd_hist,
  CASE WHEN isfinite(CAST(true_range AS DOUBLE)) THEN CAST(true_range AS DOUBLE) END AS true_range,
  CASE WHEN isfinite(CAST(avg_true_range_5d AS DOUBLE)) THEN CAST(avg_true_range_5d AS DOUBLE) END AS avg_true_range_5d,
  CASE WHEN isfinite(CAST(volatility_ratio AS DOUBLE)) THEN CAST(volatility_ratio AS DOUBLE) END AS volatility_ratio,
  CASE WHEN isfinite(CAST(volume_change AS DOUBLE)) THEN CAST(volume_change AS DOUBLE) END AS volume_change,
  CASE WHEN isfinite(CAST(volume_sma_5 AS DOUBLE)) THEN CAST(volume_sma_5 AS DOUBLE) END AS volume_sma_5,
  CASE WHEN isfinite(CAST(volume_sma_10 AS DOUBLE)) THEN CAST(volume_sma_10 AS DOUBLE) END AS volume_sma_10,
  CASE WHEN isfinite(CAST(volume_zscore_5d AS DOUBLE)) THEN CAST(volume_zscore_5d AS DOUBLE) END AS volume_zscore_5d,
  CASE WHEN isfinite(CAST(price_volume_trend AS DOUBLE)) THEN CAST(price_volume_trend AS DOUBLE) END AS price_volume_trend,
  CASE WHEN isfinite(CAST(high_low_spread AS DOUBLE)) THEN CAST(high_low_spread AS DOUBLE) END AS high_low_spread,
  CASE WHEN isfinite(CAST(close_position_in_range AS DOUBLE)) THEN CAST(close_position_in_range AS DOUBLE) END AS close_position_in_range,
  CASE WHEN isfinite(CAST(rolling_high_20d AS DOUBLE)) THEN CAST(rolling_high_20d AS DOUBLE) END AS rolling_high_20d,
  CASE WHEN isfinite(CAST(rolling_low_20d AS DOUBLE)) THEN CAST(rolling_low_20d AS DOUBLE) END AS rolling_low_20d,
  CASE WHEN isfinite(CAST(close_to_rolling_high_20d AS DOUBLE)) THEN CAST(close_to_rolling_high_20d AS DOUBLE) END AS close_to_rolling_high_20d,
  CASE WHEN isfinite(CAST(drawdown AS DOUBLE)) THEN CAST(drawdown AS DOUBLE) END AS drawdown,
  CASE WHEN isfinite(CAST(max_drawdown_20d AS DOUBLE)) THEN CAST(max_drawdown_20d AS DOUBLE) END AS max_drawdown_20d,
  CASE WHEN isfinite(CAST(rsi_14 AS DOUBLE)) THEN CAST(rsi_14 AS DOUBLE) END AS rsi_14,
  CAST(streak_up AS BIGINT) AS streak_up,
  CAST(streak_down AS BIGINT) AS streak_down
FROM feats f JOIN emah h ON f.ticker = h.ticker AND f.date = h.date
