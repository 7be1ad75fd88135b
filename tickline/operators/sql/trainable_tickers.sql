-- continues _model_inputs
, r_kept AS (
  SELECT ticker, date, close_lag_1, close_lag_3, return_1d, rolling_mean_return_5d, rsi_14, volume_lag_1, target_close_next_day FROM mf WHERE close_lag_1 IS NOT NULL AND close_lag_3 IS NOT NULL AND return_1d IS NOT NULL AND rolling_mean_return_5d IS NOT NULL AND rsi_14 IS NOT NULL AND volume_lag_1 IS NOT NULL AND target_close_next_day IS NOT NULL
), r_split AS (
  SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date)
              <= greatest(1, least((count(*) OVER (PARTITION BY ticker) * 4) // 5, count(*) OVER (PARTITION BY ticker) - 1))
         THEN 'train' ELSE 'test' END AS r_split
  FROM r_kept
)
, c_kept AS (
  SELECT ticker, date, close_lag_1, close_lag_3, return_1d, rolling_mean_return_5d, rsi_14, volume_lag_1, target_direction_next_day FROM mf WHERE close_lag_1 IS NOT NULL AND close_lag_3 IS NOT NULL AND return_1d IS NOT NULL AND rolling_mean_return_5d IS NOT NULL AND rsi_14 IS NOT NULL AND volume_lag_1 IS NOT NULL AND target_direction_next_day IS NOT NULL
), c_split AS (
  SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date)
              <= greatest(1, least((count(*) OVER (PARTITION BY ticker) * 4) // 5, count(*) OVER (PARTITION BY ticker) - 1))
         THEN 'train' ELSE 'test' END AS c_split
  FROM c_kept
)
, tickers AS (SELECT DISTINCT ticker FROM prices)
, r_counts AS (SELECT ticker, count(*) FILTER (WHERE r_split = 'train') AS train_rows, count(*) FILTER (WHERE r_split = 'test') AS test_rows
  FROM r_split GROUP BY ticker)
, c_counts AS (SELECT ticker, count(*) FILTER (WHERE c_split = 'train') AS train_rows, count(*) FILTER (WHERE c_split = 'test') AS test_rows,
    min(target_direction_next_day) FILTER (WHERE c_split = 'train') AS lo, max(target_direction_next_day) FILTER (WHERE c_split = 'train') AS hi
  FROM c_split GROUP BY ticker)
, both_tasks AS (
  SELECT 'regression' AS task, t.ticker, coalesce(k.train_rows, 0) AS train_rows, coalesce(k.test_rows, 0) AS test_rows,
    CASE WHEN coalesce(k.train_rows, 0) + coalesce(k.test_rows, 0) < 2 THEN 'too_few_rows'
         WHEN k.train_rows = 0 OR k.test_rows = 0 THEN 'empty_split' END AS reason
  FROM tickers t LEFT JOIN r_counts k ON t.ticker = k.ticker
  UNION ALL
  SELECT 'classification', t.ticker, coalesce(k.train_rows, 0), coalesce(k.test_rows, 0),
    CASE WHEN coalesce(k.train_rows, 0) + coalesce(k.test_rows, 0) < 2 THEN 'too_few_rows'
         WHEN k.train_rows = 0 OR k.test_rows = 0 THEN 'empty_split'
         WHEN k.lo = k.hi THEN 'one_class' END
  FROM tickers t LEFT JOIN c_counts k ON t.ticker = k.ticker
)
SELECT task, ticker, CAST(train_rows AS BIGINT) AS train_rows, CAST(test_rows AS BIGINT) AS test_rows,
  reason IS NULL AS trainable, reason
FROM both_tasks
