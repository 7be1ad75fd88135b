"""Percentiles of pooled daily returns for any date ranges, from one small summary per date.

A summary is a mergeable quantile sketch of fixed accuracy, so its size does not grow with the tickers, and a
question about a range reads summaries only. Whole years are merged once and shared by all ranges that hold them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.explore import enriched_prices

SUMMARIES = "date date, n long, sketch binary"
PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# At 800, ranks are off by under 0.4% of the values in 99 of 100 cases.
ACCURACY = 800


def daily_return_summaries(prices: DataFrame) -> DataFrame:
    """``date n sketch`` for every stored date: the number of returns and their sketch, null where there are none."""
    found = enriched_prices(prices).groupBy("date").agg(
        F.count("return_1d").alias("n"), F.kll_sketch_agg_double("return_1d", ACCURACY).alias("sketch"))
    return found.withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch")))


def whole_year_ranges(summaries: DataFrame) -> DataFrame:
    """``start_date end_date``: from the start of any year to the end of the same or a later one."""
    years = summaries.agg(F.year(F.min("date")).alias("first"), F.year(F.max("date")).alias("last")).where("first IS NOT NULL")
    starts = years.select(F.explode(F.sequence("first", "last")).alias("start"), "last")
    return starts.select("start", F.explode(F.sequence("start", "last")).alias("end")).select(
        F.make_date("start", F.lit(1), F.lit(1)).alias("start_date"), F.make_date("end", F.lit(12), F.lit(31)).alias("end_date"))


def return_quantiles(summaries: DataFrame, ranges: DataFrame | list[tuple[dt.date, dt.date]] | None = None,
                     probabilities: tuple[float, ...] = PROBABILITIES) -> DataFrame:
    """``start_date end_date probability n value`` for each range (both ends included) that holds returns.

    ``n`` is exact and ``value`` is one of the returns, about ``probability * n`` from below. Without ``ranges``, all
    ranges of whole years are answered. Repeated ranges count once; a range that ends before it starts has no rows.
    """
    if ranges is None:
        ranges = whole_year_ranges(summaries)
    elif not isinstance(ranges, DataFrame):
        ranges = summaries.sparkSession.createDataFrame(ranges, "start_date date, end_date date")
    filled = summaries.where("n > 0")
    merged = [F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")]
    years = filled.groupBy(F.trunc("date", "year").alias("date")).agg(*merged).withColumn("whole_year", F.lit(True))
    pieces = years.unionByName(filled.withColumn("whole_year", F.lit(False)))
    # A range is made of the whole years in it and the single days around them.
    days = (ranges.where("start_date <= end_date").distinct()
            .withColumn("day", F.explode(F.sequence("start_date", "end_date"))).withColumn("year", F.trunc("day", "year")))
    inside = (F.col("year") >= F.col("start_date")) & (F.add_months("year", 12) <= F.date_add("end_date", 1))
    parts = days.select("start_date", "end_date", inside.alias("whole_year"), F.when(inside, F.col("year")).otherwise(F.col("day")).alias("date"))
    answers = parts.distinct().join(pieces, ["whole_year", "date"]).groupBy("start_date", "end_date").agg(*merged)
    asked = [F.struct(F.lit(p).alias("probability"), F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias("value"))
             for p in sorted({float(p) for p in probabilities})]
    return (answers.select("start_date", "end_date", "n", F.explode(F.array(*asked)).alias("answer"))
            .select("start_date", "end_date", "answer.probability", "n", "answer.value"))
