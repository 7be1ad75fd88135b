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
SELECT ticker, date, close_lag_1, close_lag_3, return_1d, rolling_mean_return_5d, rsi_14, volume_lag_1, CAST(target_direction_next_day AS INTEGER) AS target_direction_next_day, split FROM split
