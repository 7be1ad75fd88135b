-- continues _model_inputs
, kept AS (
  SELECT ticker, date, close_lag_1, close_lag_3, return_1d, rolling_mean_return_5d, rsi_14, volume_lag_1, target_direction_next_day FROM mf WHERE close_lag_1 IS NOT NULL AND close_lag_3 IS NOT NULL AND return_1d IS NOT NULL AND rolling_mean_return_5d IS NOT NULL AND rsi_14 IS NOT NULL AND volume_lag_1 IS NOT NULL AND target_direction_next_day IS NOT NULL
), split AS (
  SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date)
              <= greatest(1, least((count(*) OVER (PARTITION BY ticker) * 4) // 5, count(*) OVER (PARTITION BY ticker) - 1))
         THEN 'train' ELSE 'test' END AS split
  FROM kept
)
, sized AS (
  SELECT *, count(*) FILTER (WHERE split = 'train') OVER (PARTITION BY ticker) AS ntr,
            count(*) FILTER (WHERE split = 'test') OVER (PARTITION BY ticker) AS nte,
            min(target_direction_next_day) FILTER (WHERE split = 'train') OVER (PARTITION BY ticker) AS lo,
            max(target_direction_next_day) FILTER (WHERE split = 'train') OVER (PARTITION BY ticker) AS hi
  FROM split
), ok AS (SELECT * FROM sized WHERE ntr + nte >= 2 AND ntr > 0 AND nte > 0 AND lo <> hi)
SELECT ticker, split, count(*) AS size,
  count(*) FILTER (WHERE target_direction_next_day = 1) AS positives,
  count(*) FILTER (WHERE target_direction_next_day = 0) AS negatives,
  (count(*) FILTER (WHERE target_direction_next_day = 1)) / count(*) AS positive_rate
FROM ok GROUP BY ticker, split
