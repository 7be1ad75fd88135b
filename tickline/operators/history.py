"""Price histories as a whole: one adjustment basis per ticker, and the days still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.calendar import is_business_day
from tickline.functions.columns import series_window, utc_date
from tickline.session import checkpointed


def readjust_price_history(bars: DataFrame) -> DataFrame:
    """Every ticker's history on the split and dividend basis of its latest day, from unadjusted full-feed bars.

    Runs that were fetched at different times carry adjusted prices of different bases, which leaves false
    jumps where they meet. So the adjustment is rebuilt from the splits and dividends themselves. Of a
    day's bars the one fetched last counts. ``factor`` is the product of all later corporate actions; prices
    are multiplied and volumes divided by it. Repeated deliveries collapse before the shuffle.
    """
    numbers = ["open", "high", "low", "close", "adj_close", "volume", "dividends", "stock_splits"]
    latest = F.max(F.struct("fetched_at", "run_id", "ts", *numbers)).alias("bar")
    daily = (bars.groupBy("ticker", utc_date("ts").alias("date")).agg(latest)
             .select("ticker", "date", *[F.col("bar")[c].alias(c) for c in numbers]))
    before = series_window("ticker", "date").rowsBetween(Window.unboundedPreceding, -1)
    later = series_window("ticker", F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    price = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(before)
    split = F.when(F.col("stock_splits") > 0, 1 / F.col("stock_splits")).otherwise(F.lit(1.0))
    payout = F.when((F.col("dividends") > 0) & (F.col("dividends") < F.col("_price")), 1 - F.col("dividends") / F.col("_price")).otherwise(F.lit(1.0))
    factored = (daily.withColumn("_price", price).withColumn("_action", split * payout)
                .withColumn("factor", F.coalesce(F.product("_action").over(later), F.lit(1.0))))
    volume = F.greatest(F.coalesce("volume", F.lit(0)), F.lit(0)) / F.col("factor")
    return factored.select("ticker", "date", *[(F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low", "close")],
                           volume.alias("volume"), "factor")


def plan_ingest_requests(prices: DataFrame) -> DataFrame:
    """Date ranges still to be fetched so that every ticker has all business days up to the latest stored one.

    One row per range, with all tickers that lack exactly it; ``end_date`` is exclusive, as in a request.
    A range ends only at a business day that is stored, so weekends and holidays do not split it.
    """
    keys = checkpointed(prices.select("ticker", "date").distinct())
    series = series_window("ticker", "date")
    # Rows on days without trading fill nothing; a series' first row still marks where it begins.
    marks = keys.withColumn("_first", F.row_number().over(series) == 1).where(F.col("_first") | is_business_day("date"))
    after_last = F.date_add(keys.agg(F.max("date")).scalar(), 1)
    gaps = (marks.select("ticker", F.date_add("date", 1).alias("_from"), F.lead("date").over(series).alias("_next"))
            .select("ticker", "_from", F.coalesce("_next", after_last).alias("_next")).where(F.col("_from") < F.col("_next")))
    missing = gaps.select("ticker", F.filter(F.sequence("_from", F.date_sub("_next", 1)), is_business_day).alias("days")).where(F.size("days") > 0)
    ranges = missing.select("ticker", F.element_at("days", 1).alias("start_date"), F.date_add(F.element_at("days", -1), 1).alias("end_date"),
                            F.size("days").cast("long").alias("missing_days"))
    return (ranges.groupBy("start_date", "end_date", "missing_days").agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
            .select("start_date", "end_date", "tickers", "missing_days"))
