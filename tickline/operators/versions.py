"""Every version that each price row has had, so that any past state of the price table can be rebuilt."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.columns import series_window, utc_midnight
from tickline.operators.corrections import accepted_updates
from tickline.operators.ingest import clean_rows
from tickline.session import checkpointed
from tickline.sources.schemas import PRICE_NUMBERS

NUMBERS = [*PRICE_NUMBERS, "volume"]
KEY = ["ticker", "date"]


def _candidates(runs: DataFrame, bars: DataFrame, prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Everything that a price row has been: as stored, as each run delivered it, and as corrections set it."""
    cleaned = checkpointed(clean_rows(runs, bars))
    negative = F.lit(False)
    for name in NUMBERS:
        negative = negative | (F.col(name) < 0)
    refused = cleaned.where(negative).select("run_id").distinct()

    def of(rows: DataFrame, source: str, source_id: Column, known_from: Column) -> DataFrame:
        return rows.select(*KEY, known_from.cast("timestamp").alias("known_from"), F.lit(source).alias("source"),
                           source_id.cast("long").alias("source_id"), *NUMBERS)

    return (of(prices, "stored", F.lit(None), F.lit(None))
            .unionByName(of(cleaned.join(refused, "run_id", "left_anti"), "run", F.col("run_id"), F.col("requested_at")))
            .unionByName(of(accepted_updates(updates), "update", F.col("update_id"), F.col("loaded_at"))))


def _same(a: Column, b: Column, tolerance: float) -> Column:
    same = a["volume"] == b["volume"]
    for name in PRICE_NUMBERS:
        same = same & (F.abs(a[name] - b[name]) <= tolerance * F.greatest(F.abs(a[name]), F.abs(b[name])))
    return same


def price_row_history(runs: DataFrame, bars: DataFrame, prices: DataFrame, updates: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Numbered versions of each (ticker, date), with the time from which and until which each was the known one.

    Stored rows were known from the start (null). A clean row of a run counts from the run's request on, unless the run has a
    negative number anywhere; a correction counts from its load on, if its batch was accepted. Of versions with one time
    only the last counts, in the order of runs before corrections, then ids. A version that repeats the one kept before it,
    prices within ``tolerance`` of each other, is left out.

    Many runs deliver the same row again. Exact repeats go in a window that can spill, so only real changes of one key
    meet in an array, where each is compared with the last one kept.
    """
    rest = ["source", "source_id", *NUMBERS]
    last = (_candidates(runs, bars, prices, updates).groupBy(*KEY, "known_from").agg(F.max(F.struct(*rest)).alias("v"))
            .select(*KEY, "known_from", *[F.col("v")[name].alias(name) for name in rest]))
    order = series_window(KEY, "known_from")
    values = F.struct(*NUMBERS)
    changed = (last.withColumn("_before", F.lag(values).over(order))
               .where(F.col("_before").isNull() | (F.col("_before") != values)))
    # Nulls come first in a sorted array of structs, as stored versions should.
    versions = changed.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("known_from", *rest))).alias("versions"))
    kept = F.aggregate(
        F.slice("versions", 2, F.size("versions")), F.slice("versions", 1, 1),
        lambda kept, v: F.when(_same(F.element_at(kept, -1), v, tolerance), kept).otherwise(F.concat(kept, F.array(v))))
    numbered = versions.select(*KEY, kept.alias("kept")).select(*KEY, F.inline(F.transform("kept", lambda v, n: F.struct(
        (n + 1).cast("int").alias("version"), v.alias("v"), F.get("kept", n + 1)["known_from"].alias("known_to")))))
    v = F.col("v")
    return numbered.select(*KEY, "version", v["source"].alias("source"), v["source_id"].alias("source_id"),
                           v["known_from"].alias("known_from"), "known_to", *[v[name].alias(name) for name in NUMBERS])


def prices_known_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The price table as it was known at a time, one row per key."""
    known = ((F.col("known_from").isNull() | (F.col("known_from") <= F.lit(time)))
             & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(time))))
    return history.where(known).select(*KEY, utc_midnight("date").alias("timestamp_utc"), *NUMBERS)
