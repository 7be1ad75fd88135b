-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(volume_change AS DOUBLE)) THEN CAST(volume_change AS DOUBLE) END AS volume_change,
  CASE WHEN isfinite(CAST(volume_sma_5 AS DOUBLE)) THEN CAST(volume_sma_5 AS DOUBLE) END AS volume_sma_5,
  CASE WHEN isfinite(CAST(volume_sma_10 AS DOUBLE)) THEN CAST(volume_sma_10 AS DOUBLE) END AS volume_sma_10,
  CASE WHEN isfinite(CAST(volume_zscore_5d AS DOUBLE)) THEN CAST(volume_zscore_5d AS DOUBLE) END AS volume_zscore_5d,
  CASE WHEN isfinite(CAST(price_volume_trend AS DOUBLE)) THEN CAST(price_volume_trend AS DOUBLE) END AS price_volume_trend
FROM feats
