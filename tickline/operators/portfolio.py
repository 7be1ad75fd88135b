"""What a portfolio that trades on next-close predictions would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import running


def expected_gains(predictions: DataFrame) -> DataFrame:
    """Expected and real gain until the next close, for predicted rows (``close``, ``predicted``, ``actual``) with a price."""
    return predictions.where("close > 0").select(
        "date", "ticker", (F.col("predicted") / F.col("close") - 1).alias("expected"), (F.col("actual") / F.col("close") - 1).alias("gain"))


def holdings(gains: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Per date, the tickers expected to gain more than ``min_gain``, with equal weights that sum to 1."""
    held = gains.where(F.col("expected") > min_gain)
    return held.join(held.groupBy("date").agg((1 / F.count("*")).alias("weight")), "date").select("date", "ticker", "weight", "gain")


def daily_results(gains: DataFrame, held: DataFrame, cost: float = 0.001) -> DataFrame:
    """Returns, turnover, costs and equity per date; a date without holdings is spent in cash.

    Everything per ticker is summed up by date first. The windows without a partition see one row per date.
    """
    by_date = Window.orderBy("date")
    market = gains.groupBy("date").agg(F.count("*").alias("predicted_tickers"), F.avg("gain").alias("market_return"))
    dates = market.select("date", F.lead("date").over(by_date).alias("next_date"))
    own = held.groupBy("date").agg(F.count("*").alias("holdings"), F.avg("gain").alias("gross_return"))
    # A weight is bought on its date and sold on the next one; what is held on both cancels out.
    sold = held.join(dates, "date").where("next_date IS NOT NULL").select(F.col("next_date").alias("date"), "ticker", -F.col("weight"))
    traded = (held.select("date", "ticker", "weight").union(sold).groupBy("date", "ticker").agg(F.abs(F.sum("weight")).alias("change"))
              .groupBy("date").agg(F.sum("change").alias("turnover")))
    days = market.join(own, "date", "left").join(traded, "date", "left").fillna(0, ["holdings", "gross_return", "turnover"])
    days = days.withColumn("net_return", F.col("gross_return") - cost * F.col("turnover"))
    days = days.withColumn("equity", F.product(1 + F.col("net_return")).over(running(by_date)))
    peak = F.greatest(F.lit(1.0), F.max("equity").over(running(by_date)))
    return days.withColumn("drawdown", F.col("equity") / peak - 1).select(
        "date", "predicted_tickers", "holdings", "gross_return", "turnover", "net_return", "market_return", "equity", "drawdown")
