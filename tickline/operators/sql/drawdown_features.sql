-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(drawdown AS DOUBLE)) THEN CAST(drawdown AS DOUBLE) END AS drawdown,
  CASE WHEN isfinite(CAST(max_drawdown_20d AS DOUBLE)) THEN CAST(max_drawdown_20d AS DOUBLE) END AS max_drawdown_20d
FROM feats
