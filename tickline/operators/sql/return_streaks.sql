-- continues _features
SELECT ticker, date,
  CAST(streak_up AS BIGINT) AS streak_up,
  CAST(streak_down AS BIGINT) AS streak_down
FROM feats
