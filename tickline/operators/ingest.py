"""Ingest of landed vendor bars: run validation, feed normalisation, calendar alignment,
split/dividend adjustment, forward fill and the keyed merge into the stored prices table.

Skew: one ticker may be fetched by thousands of overlapping runs. Every step here is keyed by
(run_id, ticker) or pre-aggregated per (ticker, date) before shuffling, so a hot ticker is spread
over its runs and collapsed map-side, never gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.calendar import is_business_day, is_exchange_day
from tickline.session import checkpointed
from tickline.functions.columns import is_utc_midnight, running, series_window, utc_date, utc_midnight
from tickline.sources.schemas import PRICE_COLUMNS, PRICE_NUMBERS
from tickline.sources.tables import read_table

BAR_COLUMNS = ["feed", "run_id", "ticker", "ts", "open", "high", "low", "close", "adj_close", "volume",
               "fetched_at"]


def validate_ingest_runs(runs: DataFrame) -> DataFrame:
    """Resolve each request's [start, end] and decide whether it may run.

    NULL end means the UTC day of the request; NULL start means end minus 365 days. A run is
    rejected when start is not before end, else when its ticker list is empty.
    """
    end = F.coalesce(F.col("end_date"), utc_date("requested_at"))
    df = runs.withColumn("_end", end)
    df = df.withColumn("_start", F.coalesce(F.col("start_date"), F.date_sub("_end", 365)))
    count = F.coalesce(F.size(F.array_distinct("tickers")), F.lit(0))
    df = df.withColumn("ticker_count", F.when(count < 0, 0).otherwise(count).cast("int"))
    bad_range = ~(F.col("_start") < F.col("_end"))
    reason = (F.when(bad_range, F.lit("start_not_before_end"))
              .when(F.col("ticker_count") == 0, F.lit("no_tickers")))
    return df.select("run_id", "feed", F.col("_start").alias("start_date"),
                     F.col("_end").alias("end_date"), "ticker_count",
                     F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
                     reason.alias("reason"))


def normalize_full_feed(bars: DataFrame) -> DataFrame:
    """Full feed: lower-case names, drop corporate-action columns, ts is already an instant."""
    return bars.select(F.lit("full").alias("feed"), "run_id", "ticker", "ts", "open", "high", "low",
                       "close", "adj_close", F.col("volume").cast("long"), "fetched_at")


def normalize_basic_feed(bars: DataFrame) -> DataFrame:
    """Basic feed: naive ts read as UTC; adj_close copies close, volume defaults to 0."""
    ts = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("ts")).cast("timestamp")
    return bars.select(F.lit("basic").alias("feed"), "run_id", "ticker", ts.alias("ts"),
                       F.col("Open").alias("open"), F.col("High").alias("high"),
                       F.col("Low").alias("low"), F.col("Close").alias("close"),
                       F.col("Close").alias("adj_close"), F.lit(0).cast("long").alias("volume"),
                       "fetched_at")


def union_bar_feeds(full: DataFrame, basic: DataFrame) -> DataFrame:
    """Both feeds in one normalized bar schema; exact repeats and dirty values pass through."""
    return normalize_full_feed(full).unionByName(normalize_basic_feed(basic))


def read_landed_bars(spark: SparkSession, root: str, tickers: list[str] | None = None,
                     start=None, end=None) -> DataFrame:
    """Both landed feeds, normalised; optional tickers and a [start, end) date range.

    The filters are applied to each feed before normalisation so that they reach the Parquet
    scans (the basic feed's naive timestamps are compared as UTC wall-clock values).
    """
    full = read_table(spark, root, "raw_bars")
    basic = read_table(spark, root, "raw_bars_basic")
    if tickers:
        full = full.where(F.col("ticker").isin(list(tickers)))
        basic = basic.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        full = full.where(F.col("ts") >= utc_midnight(F.lit(start).cast("date")))
        basic = basic.where(F.col("ts") >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        full = full.where(F.col("ts") < utc_midnight(F.lit(end).cast("date")))
        basic = basic.where(F.col("ts") < F.lit(end).cast("date").cast("timestamp_ntz"))
    return union_bar_feeds(full, basic)


def run_tickers(runs: DataFrame) -> DataFrame:
    """(run_id, feed, ticker, start_date, end_date, requested_at) for every distinct ticker of a valid run.

    Rejected runs are removed here, before any bar is read for them.
    """
    status = validate_ingest_runs(runs)
    ok = status.where(F.col("status") == "ok").select("run_id", "start_date", "end_date")
    listed = runs.select("run_id", "feed", "requested_at",
                         F.explode(F.array_distinct("tickers")).alias("ticker"))
    return listed.where(F.col("ticker").isNotNull()).join(ok, "run_id")


def _run_bars(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of valid runs, in the run's own feed, for tickers the run listed.

    The feed is no join key, so the bars stay where the next steps need them: together by run and ticker.
    """
    rt = run_tickers(runs).withColumnRenamed("feed", "_run_feed")
    return bars.join(rt, ["run_id", "ticker"]).where(F.array_contains(F.array("_run_feed"), F.col("feed"))).drop("_run_feed")


def clean_run_bars(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Nine-column price rows per (run_id, ticker, business day) of every valid run."""
    return clean_rows(runs, bars).drop("requested_at")


def clean_rows(runs: DataFrame, bars: DataFrame, is_open: Callable[[str], Column] = is_business_day) -> DataFrame:
    """Clean rows of every valid run, carrying the run's requested_at for merge ordering.

    The bars are read and shuffled once, by (run_id, ticker). Each day on which ``is_open`` is true keeps its best bar,
    missing prices are filled from earlier days, and every bar then stands for the open days up to the
    next one, or to the end of the run.
    """
    day = utc_date("ts")
    in_range = _run_bars(runs, bars).withColumn("date", day).where(
        is_utc_midnight("ts") & (F.col("date") >= F.col("start_date")) & (F.col("date") <= F.col("end_date"))
        & is_open("date"))
    best = F.struct("fetched_at", "close", "volume", "open", "high", "low", "adj_close")
    daily = (in_range.repartition("run_id", "ticker").groupBy("run_id", "ticker", "date")
             .agg(F.max(best).alias("bar"), F.max("end_date").alias("end_date"), F.max("requested_at").alias("requested_at")))
    b = F.col("bar")
    close, adj = b["close"], b["adj_close"]
    f = F.when(close.isNotNull() & adj.isNotNull() & (close != 0), adj / close).otherwise(F.lit(1.0))
    vol_div = F.when(f == 0, F.lit(1.0)).otherwise(f)
    vol = F.bround(F.greatest(b["volume"] / vol_div, F.lit(0.0)), 0)
    adjusted = daily.select(
        "run_id", "ticker", "date", "end_date", "requested_at",
        (b["open"] * f).alias("open"), (b["high"] * f).alias("high"), (b["low"] * f).alias("low"),
        adj.alias("close"), adj.alias("adj_close"),
        F.coalesce(vol, F.lit(0.0)).cast("long").alias("volume"))
    series = series_window(["run_id", "ticker"], "date")
    last_day = F.coalesce(F.date_sub(F.lead("date").over(series), 1), F.col("end_date"))
    priced = adjusted.select("run_id", "ticker", "requested_at", F.col("date").alias("_bar_date"), last_day.alias("_last_day"),
                             *[F.last(c, ignorenulls=True).over(running(series)).alias(c) for c in PRICE_NUMBERS],
                             F.col("volume").alias("_volume"))
    filled = (priced.withColumn("date", F.explode(F.sequence("_bar_date", "_last_day")))
              .where((F.col("date") == F.col("_bar_date")) | is_open("date"))
              .withColumn("volume", F.when(F.col("date") == F.col("_bar_date"), F.col("_volume")).otherwise(F.lit(0).cast("long"))))
    cond = F.lit(True)
    for c in PRICE_NUMBERS:
        cond = cond & F.col(c).isNotNull()
    return filled.where(cond).select(
        "run_id", "ticker", "date", utc_midnight("date").alias("timestamp_utc"), *PRICE_NUMBERS, "volume",
        "requested_at")


def unaligned_raw_bars(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of valid runs that calendar alignment discards, with the reason and row count."""
    rb = _run_bars(runs, bars)
    d = utc_date("ts")
    reason = (F.when(~is_utc_midnight("ts"), F.lit("not_midnight_utc"))
              .when((d < F.col("start_date")) | (d > F.col("end_date")), F.lit("outside_range"))
              .when(~is_business_day(d), F.lit("not_business_day")))
    return (rb.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("run_id", "ticker", "ts", "reason").agg(F.count("*").alias("rows"))
            .select("run_id", "ticker", "ts", "reason", "rows"))


def run_coverage(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Per valid run: listed tickers, tickers with landed bars, landed bar rows and clean days.

    Shows which requested symbols never delivered anything, the common case for long lists.
    """
    rt = run_tickers(runs)
    listed = rt.groupBy("run_id").agg(F.count("*").alias("listed_tickers"))
    landed = _run_bars(runs, bars).groupBy("run_id").agg(
        F.count_distinct("ticker").alias("tickers_with_bars"), F.count("*").alias("bar_rows"))
    days = clean_rows(runs, bars).groupBy("run_id").agg(F.count("*").alias("clean_rows"))
    out = listed.join(landed, "run_id", "left").join(days, "run_id", "left")
    return out.select("run_id", F.col("listed_tickers").cast("long"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                        ["tickers_with_bars", "bar_rows", "clean_rows"]])


def latest_raw_delivery(bars: DataFrame) -> DataFrame:
    """Most recent delivery per (ticker, ts) across runs and feeds, with the delivery count.

    The struct max is a partial aggregate: duplicates of a hot bar collapse before the shuffle.
    """
    best = F.max(F.struct("fetched_at", "run_id", "close", "volume", "feed", "open", "high", "low",
                          "adj_close")).alias("b")
    agg = bars.groupBy("ticker", "ts").agg(best, F.count("*").alias("deliveries"))
    return agg.select("ticker", "ts", *[F.col("b")[c].alias(c) for c in
                                        ["feed", "run_id", "fetched_at", "open", "high", "low", "close",
                                         "adj_close", "volume"]], "deliveries")


def latest_run_rows(clean: DataFrame, keep: list[str] = ()) -> DataFrame:
    """For each (ticker, date), the clean row of the last run in (requested_at, run_id) order.

    A partial aggregate: each map task keeps one candidate per key before the shuffle. In a clean row, the time follows
    from the date and the adjusted close is the close, so neither is needed or shuffled. ``keep`` may name
    ``run_id`` and ``requested_at``, to have them beside the prices.
    """
    best = F.max(F.struct("requested_at", "run_id", "open", "high", "low", "close", "volume")).alias("b")
    b = F.col("b")
    found = clean.groupBy("ticker", "date").agg(best).withColumns({"timestamp_utc": utc_midnight("date"), "adj_close": b["close"]})
    return found.select("ticker", "date", *[(F.col(c) if c in found.columns else b[c]).alias(c) for c in [*PRICE_COLUMNS[2:], *keep]])


def constraint_violations(batch: DataFrame) -> F.Column:
    """Row predicate: a NULL in any price column or a negative number."""
    null = F.lit(False)
    for c in PRICE_COLUMNS:
        null = null | F.col(c).isNull()
    neg = F.lit(False)
    for c in PRICE_NUMBERS + ["volume"]:
        neg = neg | F.coalesce(F.col(c) < 0, F.lit(False))
    return null | neg


def replace_by_key(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Keyed upsert: keys present in ``new_rows`` take the new row, the rest keep the stored row."""
    kept = stored.join(new_rows.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return kept.select(*PRICE_COLUMNS).unionByName(new_rows.select(*PRICE_COLUMNS))


def batch_is_valid(batch: DataFrame) -> bool:
    """True when no row of the batch breaks the prices constraints (one small aggregate job)."""
    bad = batch.agg(F.count_if(constraint_violations(batch)).alias("bad")).first()["bad"]
    return bad == 0


def ingest_prices(runs: DataFrame, bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Clean all valid runs and merge them into ``prices`` by key; last requested run wins.

    The merged batch is validated first: a NULL or negative value anywhere rejects the whole batch,
    and the stored table comes back unchanged.
    """
    merged = _merged(runs, bars, prices, is_business_day)
    return prices.select(*PRICE_COLUMNS) if merged is None else merged


def _merged(runs: DataFrame, bars: DataFrame, prices: DataFrame, is_open: Callable[[str], Column]) -> DataFrame | None:
    new_rows = checkpointed(latest_run_rows(clean_rows(runs, bars, is_open)))
    return replace_by_key(prices, new_rows) if batch_is_valid(new_rows) else None


def switch_calendar(runs: DataFrame, bars: DataFrame, prices: DataFrame,
                    is_open: Callable[[str], Column] = is_exchange_day) -> DataFrame:
    """Rebuild the price table on another calendar, by default the exchange's own trading days.

    All runs are cleaned anew with the days of ``is_open`` (see ``calendar_of`` for a list of days) and merged into
    ``prices``; stored rows of other days are dropped. If the batch has a NULL or negative value, the table comes back
    unchanged, days included. Days that neither a run nor the table covers stay absent.
    """
    merged = _merged(runs, bars, prices, is_open)
    return prices.select(*PRICE_COLUMNS) if merged is None else merged.where(is_open("date"))
