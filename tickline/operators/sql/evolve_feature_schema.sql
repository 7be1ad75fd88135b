-- evolve_feature_schema: reference result over the tables as views (DuckDB).
SELECT ticker, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS date,
  CAST(close_lag_1 AS DOUBLE) AS close_lag_1, CAST(close_lag_3 AS DOUBLE) AS close_lag_3, CAST(close_lag_5 AS DOUBLE) AS close_lag_5, CAST(volume_lag_1 AS BIGINT) AS volume_lag_1, CAST(volume_lag_3 AS BIGINT) AS volume_lag_3, CAST(NULL AS DOUBLE) AS return_1d, CAST(NULL AS DOUBLE) AS return_5d, CAST(NULL AS DOUBLE) AS return_10d, CAST(NULL AS DOUBLE) AS log_return_1d, CAST(NULL AS DOUBLE) AS log_return_5d, CAST(NULL AS DOUBLE) AS log_return_10d, CAST(NULL AS DOUBLE) AS rolling_mean_return_5d, CAST(NULL AS DOUBLE) AS rolling_std_return_5d, CAST(NULL AS DOUBLE) AS rolling_sharpe_5d, CAST(NULL AS DOUBLE) AS momentum_5d, CAST(NULL AS DOUBLE) AS price_change, CAST(NULL AS DOUBLE) AS sma_5, CAST(NULL AS DOUBLE) AS sma_10, CAST(NULL AS DOUBLE) AS sma_20, CAST(NULL AS DOUBLE) AS ema_5, CAST(NULL AS DOUBLE) AS ema_10, CAST(NULL AS DOUBLE) AS ema_20, CAST(NULL AS DOUBLE) AS close_to_sma_5, CAST(NULL AS DOUBLE) AS sma_ratio_5_20, CAST(NULL AS DOUBLE) AS rolling_std_close_5d, CAST(NULL AS DOUBLE) AS rolling_std_close_10d, CAST(NULL AS DOUBLE) AS rolling_std_close_20d, CAST(NULL AS DOUBLE) AS bollinger_upper_20d, CAST(NULL AS DOUBLE) AS bollinger_lower_20d, CAST(NULL AS DOUBLE) AS bollinger_bandwidth_20d, CAST(NULL AS DOUBLE) AS macd_line, CAST(NULL AS DOUBLE) AS macd_signal, CAST(NULL AS DOUBLE) AS macd_hist, CAST(NULL AS DOUBLE) AS true_range, CAST(NULL AS DOUBLE) AS avg_true_range_5d, CAST(NULL AS DOUBLE) AS volatility_ratio, CAST(NULL AS DOUBLE) AS volume_change, CAST(NULL AS DOUBLE) AS volume_sma_5, CAST(NULL AS DOUBLE) AS volume_sma_10, CAST(NULL AS DOUBLE) AS volume_zscore_5d, CAST(NULL AS DOUBLE) AS price_volume_trend, CAST(NULL AS DOUBLE) AS high_low_spread, CAST(NULL AS DOUBLE) AS close_position_in_range, CAST(NULL AS DOUBLE) AS rolling_high_20d, CAST(NULL AS DOUBLE) AS rolling_low_20d, CAST(NULL AS DOUBLE) AS close_to_rolling_high_20d, CAST(NULL AS DOUBLE) AS drawdown, CAST(NULL AS DOUBLE) AS max_drawdown_20d, CAST(NULL AS DOUBLE) AS rsi_14, CAST(NULL AS BIGINT) AS streak_up, CAST(NULL AS BIGINT) AS streak_down
FROM features_v1 WHERE CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END IS NOT NULL
