-- continues _model_inputs
, kept AS (
  SELECT ticker, date, close_lag_1, close_lag_3, return_1d, rolling_mean_return_5d, rsi_14, volume_lag_1, target_close_next_day FROM mf WHERE close_lag_1 IS NOT NULL AND close_lag_3 IS NOT NULL AND return_1d IS NOT NULL AND rolling_mean_return_5d IS NOT NULL AND rsi_14 IS NOT NULL AND volume_lag_1 IS NOT NULL AND target_close_next_day IS NOT NULL
), split AS (
  SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date)
              <= greatest(1, least((count(*) OVER (PARTITION BY ticker) * 4) // 5, count(*) OVER (PARTITION BY ticker) - 1))
         THEN 'train' ELSE 'test' END AS split
  FROM kept
)
, sized AS (
  SELECT *, count(*) FILTER (WHERE split = 'train') OVER (PARTITION BY ticker) AS ntr,
            count(*) FILTER (WHERE split = 'test') OVER (PARTITION BY ticker) AS nte
  FROM split
), ok AS (SELECT * FROM sized WHERE ntr + nte >= 2 AND ntr > 0 AND nte > 0)
SELECT ticker, date, split,
  (close_lag_1 - avg(close_lag_1) FILTER (WHERE split = 'train') OVER t) / CASE WHEN stddev_pop(close_lag_1) FILTER (WHERE split = 'train') OVER t = 0 THEN 1 ELSE stddev_pop(close_lag_1) FILTER (WHERE split = 'train') OVER t END AS close_lag_1,
  (close_lag_3 - avg(close_lag_3) FILTER (WHERE split = 'train') OVER t) / CASE WHEN stddev_pop(close_lag_3) FILTER (WHERE split = 'train') OVER t = 0 THEN 1 ELSE stddev_pop(close_lag_3) FILTER (WHERE split = 'train') OVER t END AS close_lag_3,
  (return_1d - avg(return_1d) FILTER (WHERE split = 'train') OVER t) / CASE WHEN stddev_pop(return_1d) FILTER (WHERE split = 'train') OVER t = 0 THEN 1 ELSE stddev_pop(return_1d) FILTER (WHERE split = 'train') OVER t END AS return_1d,
  (rolling_mean_return_5d - avg(rolling_mean_return_5d) FILTER (WHERE split = 'train') OVER t) / CASE WHEN stddev_pop(rolling_mean_return_5d) FILTER (WHERE split = 'train') OVER t = 0 THEN 1 ELSE stddev_pop(rolling_mean_return_5d) FILTER (WHERE split = 'train') OVER t END AS rolling_mean_return_5d,
  (rsi_14 - avg(rsi_14) FILTER (WHERE split = 'train') OVER t) / CASE WHEN stddev_pop(rsi_14) FILTER (WHERE split = 'train') OVER t = 0 THEN 1 ELSE stddev_pop(rsi_14) FILTER (WHERE split = 'train') OVER t END AS rsi_14,
  (volume_lag_1 - avg(volume_lag_1) FILTER (WHERE split = 'train') OVER t) / CASE WHEN stddev_pop(volume_lag_1) FILTER (WHERE split = 'train') OVER t = 0 THEN 1 ELSE stddev_pop(volume_lag_1) FILTER (WHERE split = 'train') OVER t END AS volume_lag_1
FROM ok WINDOW t AS (PARTITION BY ticker)
