-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(rolling_std_close_5d AS DOUBLE)) THEN CAST(rolling_std_close_5d AS DOUBLE) END AS rolling_std_close_5d,
  CASE WHEN isfinite(CAST(rolling_std_close_10d AS DOUBLE)) THEN CAST(rolling_std_close_10d AS DOUBLE) END AS rolling_std_close_10d,
  CASE WHEN isfinite(CAST(rolling_std_close_20d AS DOUBLE)) THEN CAST(rolling_std_close_20d AS DOUBLE) END AS rolling_std_close_20d,
  CASE WHEN isfinite(CAST(bollinger_upper_20d AS DOUBLE)) THEN CAST(bollinger_upper_20d AS DOUBLE) END AS bollinger_upper_20d,
  CASE WHEN isfinite(CAST(bollinger_lower_20d AS DOUBLE)) THEN CAST(bollinger_lower_20d AS DOUBLE) END AS bollinger_lower_20d,
  CASE WHEN isfinite(CAST(bollinger_bandwidth_20d AS DOUBLE)) THEN CAST(bollinger_bandwidth_20d AS DOUBLE) END AS bollinger_bandwidth_20d,
  CASE WHEN isfinite(CAST(true_range AS DOUBLE)) THEN CAST(true_range AS DOUBLE) END AS true_range,
  CASE WHEN isfinite(CAST(avg_true_range_5d AS DOUBLE)) THEN CAST(avg_true_range_5d AS DOUBLE) END AS avg_true_range_5d,
  CASE WHEN isfinite(CAST(volatility_ratio AS DOUBLE)) THEN CAST(volatility_ratio AS DOUBLE) END AS volatility_ratio
FROM feats
