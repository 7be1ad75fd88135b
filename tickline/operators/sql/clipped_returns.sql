-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(return_1d AS DOUBLE)) THEN CAST(return_1d AS DOUBLE) END AS return_1d,
  CASE WHEN isfinite(CAST(return_5d AS DOUBLE)) THEN CAST(return_5d AS DOUBLE) END AS return_5d,
  CASE WHEN isfinite(CAST(return_10d AS DOUBLE)) THEN CAST(return_10d AS DOUBLE) END AS return_10d,
  CASE WHEN isfinite(CAST(log_return_1d AS DOUBLE)) THEN CAST(log_return_1d AS DOUBLE) END AS log_return_1d,
  CASE WHEN isfinite(CAST(log_return_5d AS DOUBLE)) THEN CAST(log_return_5d AS DOUBLE) END AS log_return_5d,
  CASE WHEN isfinite(CAST(log_return_10d AS DOUBLE)) THEN CAST(log_return_10d AS DOUBLE) END AS log_return_10d
FROM feats
