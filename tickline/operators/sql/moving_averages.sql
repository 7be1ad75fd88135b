-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(sma_5 AS DOUBLE)) THEN CAST(sma_5 AS DOUBLE) END AS sma_5,
  CASE WHEN isfinite(CAST(sma_10 AS DOUBLE)) THEN CAST(sma_10 AS DOUBLE) END AS sma_10,
  CASE WHEN isfinite(CAST(sma_20 AS DOUBLE)) THEN CAST(sma_20 AS DOUBLE) END AS sma_20,
  CASE WHEN isfinite(CAST(close_to_sma_5 AS DOUBLE)) THEN CAST(close_to_sma_5 AS DOUBLE) END AS close_to_sma_5,
  CASE WHEN isfinite(CAST(sma_ratio_5_20 AS DOUBLE)) THEN CAST(sma_ratio_5_20 AS DOUBLE) END AS sma_ratio_5_20
FROM feats
