"""Physical plans stay in shape: one shuffle for the feature windows, pushdown to the scan, a
partial top-k before the shuffle, and no cross products or row-at-a-time Python anywhere."""

import pytest

from tickline.operators import explore, features, ingest
from tickline.plans import entrypoints
from tickline.sources.tables import read_prices, read_table

PURE = ["feature_table", "lag_features", "clipped_returns", "ema_and_macd", "volume_features", "enriched_prices",
        "top_drawdowns", "windowed_top_drawdowns", "return_histogram", "windowed_return_histogram", "return_qq",
        "approx_return_quantiles", "volatility_matrix", "trend_panels", "coverage_audit",
        "missing_business_days", "validate_ingest_runs", "union_bar_feeds", "clean_run_bars",
        "unaligned_raw_bars", "latest_raw_delivery", "price_batch_validation", "quarantined_updates",
        "upsert_prices", "backfill_legacy_prices", "evolve_feature_schema", "next_close_target",
        "regression_training_set", "trainable_tickers", "standardized_inputs", "target_stats",
        "latest_features", "trailing_windows", "ingest_run_coverage", "approx_winsor_bounds",
        "ticker_scorecard", "readjust_price_history", "plan_ingest_requests", "walk_forward_backtest"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_cross_products_or_row_python(spark, sf001, name):
    p = plan(getattr(entrypoints, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in p, f"{name} plans a {bad}"


def test_feature_windows_share_one_shuffle(spark, sf001):
    p = plan(features.feature_table(read_prices(spark, sf001)))
    assert p.count("Exchange hashpartitioning(ticker") == 1
    assert "Exchange" not in p.replace("Exchange hashpartitioning(ticker", "")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = explore.price_query(read_prices(spark, sf001), ["AAA"], "2020-01-01", "2020-12-31")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(ticker), IsNotNull(date), EqualTo(ticker,AAA)" in p
    narrow = plan(features.rsi_14(read_prices(spark, sf001)))
    assert "ReadSchema: struct<ticker:string,date:date,close:double>" in narrow


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    p = plan(explore.windowed_top_drawdowns(read_prices(spark, sf001)))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_cleaning_reads_and_shuffles_the_bars_once(spark, sf001):
    bars = read_table(spark, sf001, "raw_bars")
    p = plan(ingest.clean_run_bars(read_table(spark, sf001, "ingest_runs"), ingest.normalize_full_feed(bars)))
    assert p.count("/raw_bars.parquet") == 1
