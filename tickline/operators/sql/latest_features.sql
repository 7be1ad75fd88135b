-- continues _model_inputs
, ranked AS (
  SELECT ticker, date, close_lag_1, close_lag_3, return_1d, rolling_mean_return_5d, rsi_14, volume_lag_1,
    row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rd,
    count(*) OVER (PARTITION BY ticker) AS n
  FROM mf
)
SELECT ticker, date, CAST(least(n, 5) - rd + 1 AS INTEGER) AS position, close_lag_1, close_lag_3, return_1d, rolling_mean_return_5d, rsi_14, volume_lag_1
FROM ranked WHERE rd <= 5
