-- continues _features
, mf AS (
  SELECT ticker, date, close,
    CASE WHEN isfinite(CAST(close_lag_1 AS DOUBLE)) THEN CAST(close_lag_1 AS DOUBLE) END AS close_lag_1,
    CASE WHEN isfinite(CAST(close_lag_3 AS DOUBLE)) THEN CAST(close_lag_3 AS DOUBLE) END AS close_lag_3,
    CASE WHEN isfinite(CAST(return_1d AS DOUBLE)) THEN CAST(return_1d AS DOUBLE) END AS return_1d,
    CASE WHEN isfinite(CAST(rolling_mean_return_5d AS DOUBLE)) THEN CAST(rolling_mean_return_5d AS DOUBLE) END AS rolling_mean_return_5d,
    CASE WHEN isfinite(CAST(rsi_14 AS DOUBLE)) THEN CAST(rsi_14 AS DOUBLE) END AS rsi_14,
    CASE WHEN isfinite(CAST(volume_lag_1 AS DOUBLE)) THEN CAST(volume_lag_1 AS DOUBLE) END AS volume_lag_1,
    lead(close) OVER (PARTITION BY ticker ORDER BY date) AS target_close_next_day,
    CASE WHEN lead(close) OVER (PARTITION BY ticker ORDER BY date) > close THEN 1 ELSE 0 END AS target_direction_next_day
  FROM feats
)
