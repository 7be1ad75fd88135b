"""One function per named query: read the inputs from a data folder, run the operators.

Every function takes ``(spark, root)`` where ``root`` holds the tables as ``<name>.parquet``, and returns
a DataFrame over the whole tables. Those that produce a table, models or reports write them into a fresh
store in the shared checkpoint folder, and what they return is read back from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import corrections, datasets, explore, features, history, ingest, migrations, models, portfolio, quality, summaries, versions
from tickline.plans import jobs
from tickline.plans.landing import Landing
from tickline.session import checkpointed
from tickline.sources.tables import read_prices, read_table


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_prices(spark, root)


def _written(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    return jobs.stored(jobs.scratch_store(spark, name), name, rows)


def _trained(spark: SparkSession, root: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Predictions and metrics report of one kind of model, which are saved with the models."""
    return jobs.train_and_save(jobs.scratch_store(spark, kind), checkpointed(models.model_frame(_prices(spark, root))), kind)


def _runs_and_bars(spark: SparkSession, root: str):
    return read_table(spark, root, "ingest_runs"), ingest.read_landed_bars(spark, root)


# ---- features ----
def feature_table(spark, root):
    return _written(spark, "features", features.feature_table(_prices(spark, root)))


def lag_features(spark, root):
    return features.lag_features(_prices(spark, root))


def clipped_returns(spark, root):
    return features.clipped_returns(_prices(spark, root))


def rolling_return_stats(spark, root):
    return features.rolling_return_stats(_prices(spark, root))


def moving_averages(spark, root):
    return features.moving_averages(_prices(spark, root))


def ema_and_macd(spark, root):
    return features.ema_and_macd(_prices(spark, root))


def volatility_bands(spark, root):
    return features.volatility_bands(_prices(spark, root))


def volume_features(spark, root):
    return features.volume_features(_prices(spark, root))


def range_features(spark, root):
    return features.range_features(_prices(spark, root))


def rsi_14(spark, root):
    return features.rsi_14(_prices(spark, root))


def drawdown_features(spark, root):
    return features.drawdown_features(_prices(spark, root))


def return_streaks(spark, root):
    return features.return_streaks(_prices(spark, root))


def approx_winsor_bounds(spark, root):
    return features.approx_winsor_bounds(_prices(spark, root))


def latest_features(spark, root):
    return datasets.latest_features(_prices(spark, root))


# ---- exploration and audits ----
def price_query(spark, root):
    return explore.price_query(_prices(spark, root))


def trailing_windows(spark, root):
    return explore.trailing_windows(_prices(spark, root))


def enriched_prices(spark, root):
    return explore.enriched_prices(_prices(spark, root))


def top_drawdowns(spark, root):
    return explore.top_drawdowns(_prices(spark, root))


def windowed_top_drawdowns(spark, root):
    return explore.windowed_top_drawdowns(_prices(spark, root))


def return_histogram(spark, root):
    return explore.return_histogram(_prices(spark, root))


def windowed_return_histogram(spark, root):
    return explore.windowed_return_histogram(_prices(spark, root))


def return_qq(spark, root):
    return explore.return_qq(_prices(spark, root))


def approx_return_quantiles(spark, root):
    return explore.approx_return_quantiles(_prices(spark, root))


def return_quantiles_for_ranges(spark, root):
    return summaries.return_quantiles(jobs.summarize_returns(jobs.scratch_store(spark, "return-summaries"), _prices(spark, root)))


def volatility_matrix(spark, root):
    return explore.volatility_matrix(_prices(spark, root))


def trend_panels(spark, root):
    return explore.trend_panels(_prices(spark, root))


def return_correlation(spark, root):
    return explore.return_correlation(_prices(spark, root))


def strongest_return_partners(spark, root):
    return explore.strongest_return_partners(_prices(spark, root))


def coverage_audit(spark, root):
    return quality.coverage_audit(_prices(spark, root))


def missing_business_days(spark, root):
    return quality.missing_business_days(_prices(spark, root))


# ---- ingest ----
def validate_ingest_runs(spark, root):
    return ingest.validate_ingest_runs(read_table(spark, root, "ingest_runs"))


def union_bar_feeds(spark, root):
    return ingest.read_landed_bars(spark, root)


def clean_run_bars(spark, root):
    runs, bars = _runs_and_bars(spark, root)
    return ingest.clean_run_bars(runs, bars)


def unaligned_raw_bars(spark, root):
    runs, bars = _runs_and_bars(spark, root)
    return ingest.unaligned_raw_bars(runs, bars)


def latest_raw_delivery(spark, root):
    return ingest.latest_raw_delivery(ingest.read_landed_bars(spark, root))


def ingest_prices(spark, root):
    runs, bars = _runs_and_bars(spark, root)
    return _written(spark, "prices", ingest.ingest_prices(runs, bars, _prices(spark, root)))


def switch_to_exchange_calendar(spark, root):
    runs, bars = _runs_and_bars(spark, root)
    return _written(spark, "prices", ingest.switch_calendar(runs, bars, _prices(spark, root)))


def price_row_history(spark, root):
    runs, bars = _runs_and_bars(spark, root)
    return _written(spark, "price_versions",
                    versions.price_row_history(runs, bars, _prices(spark, root), read_table(spark, root, "price_updates")))


# ---- corrections and migrations ----
def price_batch_validation(spark, root):
    return corrections.price_batch_validation(read_table(spark, root, "price_updates"))


def quarantined_updates(spark, root):
    rows = corrections.quarantined_updates(read_table(spark, root, "price_updates"))
    return _written(spark, "quarantined_updates", rows)


def upsert_prices(spark, root):
    store = jobs.scratch_store(spark, "upsert-prices")
    jobs.seed_prices(store, _prices(spark, root))
    jobs.apply_corrections(store, read_table(spark, root, "price_updates"))
    return store.read("prices", jobs.PRICES)


def backfill_legacy_prices(spark, root):
    store, legacy = jobs.scratch_store(spark, "backfill"), read_table(spark, root, "legacy_prices")
    jobs.stored(store, "legacy_quarantine", migrations.quarantined_legacy_prices(legacy))
    return jobs.stored(store, "prices", migrations.backfill_legacy_prices(legacy))


def evolve_feature_schema(spark, root):
    return migrations.evolve_feature_schema(read_table(spark, root, "features_v1"))


# ---- datasets ----
def next_close_target(spark, root):
    return datasets.next_close_target(_prices(spark, root))


def direction_target(spark, root):
    return datasets.direction_target(_prices(spark, root))


def regression_training_set(spark, root):
    return datasets.regression_training_set(_prices(spark, root))


def classification_training_set(spark, root):
    return datasets.classification_training_set(_prices(spark, root))


def trainable_tickers(spark, root):
    return datasets.trainable_tickers(_prices(spark, root))


def standardized_inputs(spark, root):
    return datasets.standardized_inputs(_prices(spark, root))


def target_stats(spark, root):
    return datasets.target_stats(_prices(spark, root))


def class_distribution(spark, root):
    return datasets.class_distribution(_prices(spark, root))


# ---- models ----
def train_linear_regression(spark, root):
    return _trained(spark, root, "linear_regression")[0]


def linear_regression_report(spark, root):
    return _trained(spark, root, "linear_regression")[1]


def train_logistic_regression(spark, root):
    return _trained(spark, root, "logistic_regression")[0]


def logistic_regression_report(spark, root):
    return _trained(spark, root, "logistic_regression")[1]


def roc_curve(spark, root):
    return models.logistic_roc_curve(_prices(spark, root))


def confusion_matrix(spark, root):
    return models.logistic_confusion_matrix(_prices(spark, root))


def train_boosted_trees(spark, root):
    return _trained(spark, root, "boosted_trees")[0]


def boosted_trees_report(spark, root):
    return _trained(spark, root, "boosted_trees")[1]


def train_mlp_classifier(spark, root):
    return _trained(spark, root, "mlp_classifier")[0]


def mlp_classifier_report(spark, root):
    return _trained(spark, root, "mlp_classifier")[1]


def train_mlp_regressor(spark, root):
    return _trained(spark, root, "mlp_regressor")[0]


def mlp_regressor_report(spark, root):
    return _trained(spark, root, "mlp_regressor")[1]


def training_history(spark, root):
    return models.training_history(_prices(spark, root))


def model_table(spark, root):
    store = jobs.scratch_store(spark, "models")
    jobs.compare_models(store, _prices(spark, root))
    return store.read("models", models.model_struct())


def compare_models(spark, root):
    return jobs.compare_models(jobs.scratch_store(spark, "compare-models"), _prices(spark, root))


def train_from_stored_features(spark, root):
    stored = migrations.evolve_feature_schema(read_table(spark, root, "features_v1"))
    inputs = ["close_lag_1", "close_lag_3", "close_lag_5", "volume_lag_1", "volume_lag_3"]
    return jobs.train_from_stored_features(jobs.scratch_store(spark, "stored-features"), stored, _prices(spark, root), inputs)


def walk_forward_backtest(spark, root):
    return models.walk_forward_backtest(_prices(spark, root))


def backtest_portfolio(spark, root):
    return jobs.backtest_portfolio(jobs.scratch_store(spark, "portfolio"), _prices(spark, root))


def predict_next_day(spark, root):
    store = jobs.scratch_store(spark, "predict-next-day")
    frame = checkpointed(models.model_frame(_prices(spark, root)))
    for kind in ("linear_regression", "logistic_regression"):
        jobs.train_and_save(store, frame, kind)
    return jobs.predict_from_saved(store, frame)


# ---- whole jobs, each writing into a fresh store in the shared checkpoint folder ----
def default_run(spark, root):
    return jobs.default_run(spark, root, jobs.scratch_store(spark, "default-run"))


def daily_refresh(spark, root):
    return jobs.daily_refresh(spark, root, jobs.scratch_store(spark, "daily-refresh"))


def resume_interrupted_ingest(spark, root):
    return jobs.resume_interrupted_ingest(spark, root, jobs.scratch_store(spark, "resume-ingest"))


def ingest_new_runs(spark, root):
    since = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    return jobs.ingest_new_runs(jobs.scratch_store(spark, "new-runs"), read_table(spark, root, "ingest_runs"), Landing.under(root),
                                _prices(spark, root), since)


def refresh_features_after_upsert(spark, root):
    return jobs.refresh_features_after_upsert(jobs.scratch_store(spark, "refresh-features"), _prices(spark, root),
                                              read_table(spark, root, "price_updates"))


def windowed_reports(spark, root):
    return jobs.windowed_reports(jobs.scratch_store(spark, "reports"), _prices(spark, root))


def explore_prices(spark, root):
    return jobs.explore_prices(jobs.scratch_store(spark, "explore"), _prices(spark, root))


# ---- further reports of the same pipeline ----
def ticker_scorecard(spark, root):
    return explore.ticker_scorecard(_prices(spark, root))


def readjust_price_history(spark, root):
    return _written(spark, "price_history", history.readjust_price_history(read_table(spark, root, "raw_bars")))


def plan_ingest_requests(spark, root):
    runs, bars = _runs_and_bars(spark, root)
    return history.plan_ingest_requests(ingest.ingest_prices(runs, bars, _prices(spark, root)))


def legacy_price_quarantine(spark, root):
    return migrations.quarantined_legacy_prices(read_table(spark, root, "legacy_prices"))


def windowed_return_qq(spark, root):
    return explore.windowed_return_qq(_prices(spark, root))


def windowed_return_correlation(spark, root):
    return explore.windowed_return_correlation(_prices(spark, root))


def ingest_run_coverage(spark, root):
    runs, bars = _runs_and_bars(spark, root)
    return ingest.run_coverage(runs, bars)
