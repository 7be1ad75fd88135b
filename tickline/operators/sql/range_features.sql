-- continues _features
SELECT ticker, date,
  CASE WHEN isfinite(CAST(high_low_spread AS DOUBLE)) THEN CAST(high_low_spread AS DOUBLE) END AS high_low_spread,
  CASE WHEN isfinite(CAST(close_position_in_range AS DOUBLE)) THEN CAST(close_position_in_range AS DOUBLE) END AS close_position_in_range,
  CASE WHEN isfinite(CAST(rolling_high_20d AS DOUBLE)) THEN CAST(rolling_high_20d AS DOUBLE) END AS rolling_high_20d,
  CASE WHEN isfinite(CAST(rolling_low_20d AS DOUBLE)) THEN CAST(rolling_low_20d AS DOUBLE) END AS rolling_low_20d,
  CASE WHEN isfinite(CAST(close_to_rolling_high_20d AS DOUBLE)) THEN CAST(close_to_rolling_high_20d AS DOUBLE) END AS close_to_rolling_high_20d
FROM feats
