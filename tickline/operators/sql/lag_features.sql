-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(close_lag_1 AS DOUBLE)) THEN CAST(close_lag_1 AS DOUBLE) END AS close_lag_1,
  CASE WHEN isfinite(CAST(close_lag_3 AS DOUBLE)) THEN CAST(close_lag_3 AS DOUBLE) END AS close_lag_3,
  CASE WHEN isfinite(CAST(close_lag_5 AS DOUBLE)) THEN CAST(close_lag_5 AS DOUBLE) END AS close_lag_5,
  CAST(volume_lag_1 AS BIGINT) AS volume_lag_1,
  CAST(volume_lag_3 AS BIGINT) AS volume_lag_3,
  CASE WHEN isfinite(CAST(momentum_5d AS DOUBLE)) THEN CAST(momentum_5d AS DOUBLE) END AS momentum_5d,
  CASE WHEN isfinite(CAST(price_change AS DOUBLE)) THEN CAST(price_change AS DOUBLE) END AS price_change
FROM feats
