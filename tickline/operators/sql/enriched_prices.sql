-- enriched_prices: reference result over the tables as views (DuckDB).
WITH l AS (
  SELECT ticker, date, close, volume,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS return_1d,
    max(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS roll_max,
    CASE WHEN count(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vmean,
    CASE WHEN count(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vstd
  FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
), enriched AS (
  SELECT ticker, date, close, volume, return_1d, roll_max,
    CASE WHEN roll_max <> 0 THEN close / roll_max - 1 END AS drawdown,
    CASE WHEN vstd <> 0 THEN (volume - vmean) / vstd END AS volume_zscore,
    CASE WHEN count(return_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(return_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS rolling_vol_20d
  FROM l
)
SELECT * FROM enriched
