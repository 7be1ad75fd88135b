-- Every feature of every price row, as feats, for the queries that continue from here.
WITH base AS (
  SELECT ticker, date, open, high, low, close, volume,
         CASE WHEN volume < 0 THEN 0 ELSE volume END AS v
  FROM prices
), l1 AS (
  SELECT *,
    lag(close, 1) OVER w AS c1, lag(close, 3) OVER w AS c3, lag(close, 5) OVER w AS c5,
    lag(close, 10) OVER w AS c10, lag(v, 1) OVER w AS v1, lag(v, 3) OVER w AS v3,
    close - lag(close, 1) OVER w AS d,
    max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
    row_number() OVER w AS rn
  FROM base WINDOW w AS (PARTITION BY ticker ORDER BY date)
), raw AS (
  SELECT *,
    CASE WHEN c1 <> 0 THEN close / c1 - 1 END AS r1_raw,
    CASE WHEN c5 <> 0 THEN close / c5 - 1 END AS r5_raw,
    CASE WHEN c10 <> 0 THEN close / c10 - 1 END AS r10_raw,
    CASE WHEN c1 <> 0 THEN ln(close / c1) END AS l1_raw,
    CASE WHEN c5 <> 0 THEN ln(close / c5) END AS l5_raw,
    CASE WHEN c10 <> 0 THEN ln(close / c10) END AS l10_raw,
    CASE WHEN v1 = 0 AND v > 0 THEN 'inf'::DOUBLE WHEN v1 = 0 THEN NULL ELSE v / v1 - 1 END AS vc_raw,
    CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0.0 END AS gain,
    CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0.0 END AS loss
  FROM l1
), q AS (
  SELECT *,
    quantile_cont(r1_raw, 0.01) OVER t AS r1_lo, quantile_cont(r1_raw, 0.99) OVER t AS r1_hi,
    quantile_cont(r5_raw, 0.01) OVER t AS r5_lo, quantile_cont(r5_raw, 0.99) OVER t AS r5_hi,
    quantile_cont(r10_raw, 0.01) OVER t AS r10_lo, quantile_cont(r10_raw, 0.99) OVER t AS r10_hi,
    quantile_cont(l1_raw, 0.01) OVER t AS l1_lo, quantile_cont(l1_raw, 0.99) OVER t AS l1_hi,
    quantile_cont(l5_raw, 0.01) OVER t AS l5_lo, quantile_cont(l5_raw, 0.99) OVER t AS l5_hi,
    quantile_cont(l10_raw, 0.01) OVER t AS l10_lo, quantile_cont(l10_raw, 0.99) OVER t AS l10_hi,
    quantile_cont(vc_raw, 0.01) OVER t AS vc_lo, quantile_cont(vc_raw, 0.99) OVER t AS vc_hi
  FROM raw WINDOW t AS (PARTITION BY ticker)
), clipped AS (
  SELECT *,
    CASE WHEN isfinite(c) THEN c END AS return_1d FROM (
    SELECT *, CASE WHEN r1_raw IS NULL THEN NULL WHEN isfinite(r1_lo) AND r1_raw < r1_lo THEN r1_lo
                   WHEN isfinite(r1_hi) AND r1_raw > r1_hi THEN r1_hi ELSE r1_raw END AS c FROM q) x
), clipped2 AS (
  SELECT * EXCLUDE (c),
    CASE WHEN isfinite(r5c) THEN r5c END AS return_5d,
    CASE WHEN isfinite(r10c) THEN r10c END AS return_10d,
    CASE WHEN isfinite(l1c) THEN l1c END AS log_return_1d,
    CASE WHEN isfinite(l5c) THEN l5c END AS log_return_5d,
    CASE WHEN isfinite(l10c) THEN l10c END AS log_return_10d,
    CASE WHEN isfinite(vcc) THEN vcc END AS volume_change
  FROM (SELECT *,
    CASE WHEN r5_raw IS NULL THEN NULL WHEN isfinite(r5_lo) AND r5_raw < r5_lo THEN r5_lo WHEN isfinite(r5_hi) AND r5_raw > r5_hi THEN r5_hi ELSE r5_raw END AS r5c,
    CASE WHEN r10_raw IS NULL THEN NULL WHEN isfinite(r10_lo) AND r10_raw < r10_lo THEN r10_lo WHEN isfinite(r10_hi) AND r10_raw > r10_hi THEN r10_hi ELSE r10_raw END AS r10c,
    CASE WHEN l1_raw IS NULL THEN NULL WHEN isfinite(l1_lo) AND l1_raw < l1_lo THEN l1_lo WHEN isfinite(l1_hi) AND l1_raw > l1_hi THEN l1_hi ELSE l1_raw END AS l1c,
    CASE WHEN l5_raw IS NULL THEN NULL WHEN isfinite(l5_lo) AND l5_raw < l5_lo THEN l5_lo WHEN isfinite(l5_hi) AND l5_raw > l5_hi THEN l5_hi ELSE l5_raw END AS l5c,
    CASE WHEN l10_raw IS NULL THEN NULL WHEN isfinite(l10_lo) AND l10_raw < l10_lo THEN l10_lo WHEN isfinite(l10_hi) AND l10_raw > l10_hi THEN l10_hi ELSE l10_raw END AS l10c,
    CASE WHEN vc_raw IS NULL THEN NULL WHEN isfinite(vc_lo) AND vc_raw < vc_lo THEN vc_lo WHEN isfinite(vc_hi) AND vc_raw > vc_hi THEN vc_hi ELSE vc_raw END AS vcc
  FROM clipped) y
), f1 AS (
  SELECT *,
    CASE WHEN count(return_1d) OVER r5 = 5 THEN avg(return_1d) OVER r5 END AS rolling_mean_return_5d,
    CASE WHEN count(return_1d) OVER r5 = 5 THEN stddev_samp(return_1d) OVER r5 END AS rolling_std_return_5d,
    CASE WHEN count(close) OVER r5 = 5 THEN avg(close) OVER r5 END AS sma_5,
    CASE WHEN count(close) OVER r10 = 10 THEN avg(close) OVER r10 END AS sma_10,
    CASE WHEN count(close) OVER r20 = 20 THEN avg(close) OVER r20 END AS sma_20,
    CASE WHEN count(close) OVER r5 = 5 THEN stddev_samp(close) OVER r5 END AS rolling_std_close_5d,
    CASE WHEN count(close) OVER r10 = 10 THEN stddev_samp(close) OVER r10 END AS rolling_std_close_10d,
    CASE WHEN count(close) OVER r20 = 20 THEN stddev_samp(close) OVER r20 END AS rolling_std_close_20d,
    high - low AS true_range,
    CASE WHEN count(high - low) OVER r5 = 5 THEN avg(high - low) OVER r5 END AS avg_true_range_5d,
    CASE WHEN count(v) OVER r5 = 5 THEN avg(v) OVER r5 END AS volume_sma_5,
    CASE WHEN count(v) OVER r10 = 10 THEN avg(v) OVER r10 END AS volume_sma_10,
    CASE WHEN count(v) OVER r5 = 5 THEN stddev_samp(v) OVER r5 END AS vstd5,
    CASE WHEN count(high) OVER r20 = 20 THEN max(high) OVER r20 END AS rolling_high_20d,
    CASE WHEN count(low) OVER r20 = 20 THEN min(low) OVER r20 END AS rolling_low_20d,
    CASE WHEN count(gain) OVER r14 = 14 THEN avg(gain) OVER r14 END AS g14,
    CASE WHEN count(loss) OVER r14 = 14 THEN avg(loss) OVER r14 END AS l14,
    sum(coalesce(return_1d, 0) * coalesce(v, 0)) OVER cum AS price_volume_trend,
    CASE WHEN peak <> 0 THEN close / peak - 1 END AS drawdown,
    rn - max(CASE WHEN return_1d > 0 THEN 0 ELSE rn END) OVER cum AS streak_up,
    rn - max(CASE WHEN return_1d < 0 THEN 0 ELSE rn END) OVER cum AS streak_down
  FROM clipped2
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
    r5 AS (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    r10 AS (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
    r14 AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
    r20 AS (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
    cum AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), feats AS (
  SELECT *,
    c1 AS close_lag_1, c3 AS close_lag_3, c5 AS close_lag_5, v1 AS volume_lag_1, v3 AS volume_lag_3,
    CASE WHEN c5 <> 0 THEN close / c5 END AS momentum_5d,
    close - open AS price_change,
    CASE WHEN rolling_std_return_5d <> 0 THEN rolling_mean_return_5d / rolling_std_return_5d END AS rolling_sharpe_5d,
    CASE WHEN sma_5 <> 0 THEN close / sma_5 - 1 END AS close_to_sma_5,
    CASE WHEN sma_20 <> 0 THEN sma_5 / sma_20 END AS sma_ratio_5_20,
    sma_20 + 2 * rolling_std_close_20d AS bollinger_upper_20d,
    sma_20 - 2 * rolling_std_close_20d AS bollinger_lower_20d,
    CASE WHEN sma_20 <> 0 THEN ((sma_20 + 2 * rolling_std_close_20d) - (sma_20 - 2 * rolling_std_close_20d)) / sma_20 END AS bollinger_bandwidth_20d,
    CASE WHEN sma_5 <> 0 THEN rolling_std_close_5d / sma_5 END AS volatility_ratio,
    CASE WHEN vstd5 <> 0 THEN (v - volume_sma_5) / vstd5 END AS volume_zscore_5d,
    CASE WHEN close <> 0 THEN (high - low) / close END AS high_low_spread,
    CASE WHEN high - low <> 0 THEN (close - low) / (high - low) END AS close_position_in_range,
    CASE WHEN rolling_high_20d <> 0 THEN close / rolling_high_20d END AS close_to_rolling_high_20d,
    CASE WHEN count(drawdown) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN min(drawdown) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS max_drawdown_20d,
    CASE WHEN l14 = 0 THEN CASE WHEN g14 = 0 THEN 50.0 ELSE 100.0 END ELSE 100 - 100 / (1 + g14 / l14) END AS rsi_14
  FROM f1
)
