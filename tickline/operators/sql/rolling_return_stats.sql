-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(rolling_mean_return_5d AS DOUBLE)) THEN CAST(rolling_mean_return_5d AS DOUBLE) END AS rolling_mean_return_5d,
  CASE WHEN isfinite(CAST(rolling_std_return_5d AS DOUBLE)) THEN CAST(rolling_std_return_5d AS DOUBLE) END AS rolling_std_return_5d,
  CASE WHEN isfinite(CAST(rolling_sharpe_5d AS DOUBLE)) THEN CAST(rolling_sharpe_5d AS DOUBLE) END AS rolling_sharpe_5d
FROM feats
