-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(rsi_14 AS DOUBLE)) THEN CAST(rsi_14 AS DOUBLE) END AS rsi_14
FROM feats
