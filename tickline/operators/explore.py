"""Exploration reports over stored prices: enrichment, trailing windows, pooled distributions,
volatility and trend panels, pairwise correlation and the deepest drawdowns.

Reports that pool all tickers never gather the data in one task: ranks come from a range
partitioning plus per-partition offsets, quantiles from mergeable sketches, and the histogram from
a grouped count against bin edges derived from one global min/max row.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.columns import rolling, running, safe_div, series_window
from tickline.functions.normal import normal_quantile
from tickline.session import checkpointed



def _w():
    """Each ticker's rows in date order (built lazily: Python workers have no session)."""
    return series_window("ticker", "date")


# Report windows: label and look-back in calendar days before the latest stored date (None = all).
REPORT_WINDOWS = [("full", None), ("1m", 30), ("3m", 90), ("1y", 365)]
HISTOGRAM_BINS = 50


def price_query(prices: DataFrame, tickers: list[str] | None = None, start=None, end=None) -> DataFrame:
    """Stored prices filtered by optional tickers and inclusive dates, ordered by date, ticker."""
    return filtered_prices(prices, tickers, start, end).orderBy("date", "ticker")


def filtered_prices(prices: DataFrame, tickers: list[str] | None = None, start=None, end=None) -> DataFrame:
    df = prices
    if tickers:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df


def enriched_prices(prices: DataFrame) -> DataFrame:
    """Prices with the unclipped return, running peak, drawdown, volume z-score and volatility."""
    c = F.col("close")
    df = prices.select("ticker", "date", "close", "volume")
    df = df.withColumns({
        "return_1d": safe_div(c, F.lag(c, 1).over(_w())) - 1,
        "roll_max": F.max(c).over(running(_w())),
        "_vmean": rolling(F.avg, "volume", 20, _w()),
        "_vstd": rolling(F.stddev_samp, "volume", 20, _w()),
    })
    df = df.withColumns({
        "drawdown": safe_div(c, "roll_max") - 1,
        "volume_zscore": safe_div(F.col("volume") - F.col("_vmean"), "_vstd"),
        "rolling_vol_20d": rolling(F.stddev_samp, "return_1d", 20, _w()),
    })
    return df.select("ticker", "date", "close", "volume", "return_1d", "roll_max", "drawdown",
                     "volume_zscore", "rolling_vol_20d")


def with_window_labels(df: DataFrame, latest_date_source: DataFrame,
                       windows: list[tuple[str, int | None]] = REPORT_WINDOWS) -> DataFrame:
    """One row per (label, row kept by that window); cutoffs count back from the latest date.

    The latest date is a scalar subquery over ``latest_date_source``, so no join is needed; each
    row is replicated at most once per window label.
    """
    latest = latest_date_source.agg(F.max("date")).scalar()
    df = df.withColumn("_latest", latest)
    labels = F.array(*[
        F.lit(label) if days is None else F.when(F.col("date") >= F.date_sub("_latest", days), F.lit(label))
        for label, days in windows
    ])
    return df.select(F.explode(F.array_compact(labels)).alias("label"), "*").drop("_latest")


def parse_windows(text: str) -> list[tuple[str, int | None]]:
    """Report windows from comma-separated ``label:days``, after the full history.

    White space around either is ignored. Parts without a colon, a label or a whole number are
    skipped, a repeated label keeps its last days, and if nothing is left the default windows apply.
    """
    found: dict[str, int] = {}
    for part in text.split(","):
        label, _, days = part.partition(":")
        if label.strip() and re.fullmatch(r"[+-]?[0-9]+", days.strip()):
            found[label.strip()] = int(days)
    if not found:
        return REPORT_WINDOWS
    return [("full", None), *((label, days) for label, days in found.items() if label != "full")]


def trailing_windows(prices: DataFrame) -> DataFrame:
    out = with_window_labels(prices.select("ticker", "date", "close", "volume"), prices)
    return out.select("label", "ticker", "date", "close", "volume")


def _top_drawdowns(df: DataFrame, n: int, by_label: bool) -> DataFrame:
    df = df.where(F.col("drawdown").isNotNull())
    order = [F.col("drawdown").asc(), F.col("ticker").asc(), F.col("date").asc()]
    if not by_label:
        top = df.select("ticker", "date", "close", "drawdown").orderBy(*order).limit(n)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select("label", "rank", "ticker", "date", "close", "drawdown")


def top_drawdowns(prices: DataFrame, n: int = 5) -> DataFrame:
    """The n lowest drawdown rows over all tickers (ties: smaller ticker, then earlier date)."""
    return _top_drawdowns(enriched_prices(prices), n, by_label=False)


def labeled_enriched(prices: DataFrame, windows: list[tuple[str, int | None]] = REPORT_WINDOWS) -> DataFrame:
    """Enriched prices (computed over all rows first) with one row per window label kept."""
    return with_window_labels(enriched_prices(prices), prices, windows)


def ticker_scorecard(prices: DataFrame, windows: str = "") -> DataFrame:
    """Return, volatility, worst drawdown and mean volume of every ticker, per report window.

    ``windows`` is read by ``parse_windows``. The values of single days are computed before slicing.
    """
    labeled = with_window_labels(enriched_prices(prices), prices, parse_windows(windows))
    worst = F.min(F.when(F.col("drawdown").isNotNull(), F.struct("drawdown", "date")))
    found = labeled.groupBy("label", "ticker").agg(
        F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("_first"), F.max_by("close", "date").alias("_last"),
        F.stddev_samp("return_1d").alias("volatility"), worst.alias("_worst"), F.avg("volume").alias("mean_volume"))
    return found.select("label", "ticker", "rows", "first_date", "last_date", (safe_div("_last", "_first") - 1).alias("total_return"),
                        "volatility", F.col("_worst.drawdown").alias("worst_drawdown"), F.col("_worst.date").alias("worst_date"), "mean_volume")


def windowed_top_drawdowns(prices: DataFrame, n: int = 5, labeled: DataFrame | None = None) -> DataFrame:
    labeled = labeled if labeled is not None else labeled_enriched(prices)
    return _top_drawdowns(labeled, n, by_label=True)


def _histogram(values: DataFrame, group: list[str], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of ``value`` per group; the maximum falls in the last bin.

    Bin edges come from one min/max row per group. Grouped (per window label), that row is
    joined back as a broadcast bounded by the number of labels; ungrouped, it is a scalar
    subquery, so no join is planned at all.
    """
    def widened(lo0: F.Column, hi0: F.Column) -> tuple[F.Column, F.Column]:
        same = lo0 == hi0
        return F.when(same, lo0 - 0.5).otherwise(lo0), F.when(same, hi0 + 0.5).otherwise(hi0)

    if group:
        stats = values.groupBy(*group).agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
        lo, hi = widened(F.col("_lo0"), F.col("_hi0"))
        stats = stats.select(*group, lo.alias("_lo"), hi.alias("_hi"))
        stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
        edges_src = stats
        joined = values.join(F.broadcast(stats), group)
    else:
        mm = values.agg(F.struct(F.min("value").alias("lo"), F.max("value").alias("hi"))).scalar()
        lo, hi = widened(mm["lo"], mm["hi"])
        cols = {"_lo": lo, "_hi": hi}
        edges_src = (values.sparkSession.range(1).withColumns(cols).where(F.col("_lo").isNotNull())
                     .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins))
        joined = values.withColumns(cols).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    edges = edges_src.select(*group, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_w")
    edges = edges.select(*group, "bin",
                         (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                         (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"))
    v, lo_c, w = F.col("value"), F.col("_lo"), F.col("_w")
    guess = F.floor((v - lo_c) / w).cast("int") + 1
    joined = joined.withColumn("_g", F.least(F.greatest(guess, F.lit(1)), F.lit(bins)))
    # Correct floating error so that lower <= value < upper with lower/upper as reported.
    g = F.col("_g")
    fixed = (F.when(v == F.col("_hi"), F.lit(bins))
             .when((g > 1) & (v < lo_c + (g - 1) * w), g - 1)
             .when((g < bins) & (v >= lo_c + g * w), g + 1)
             .otherwise(g))
    counts = joined.select(*group, fixed.alias("bin")).groupBy(*group, "bin").agg(F.count("*").alias("count"))
    out = edges.join(counts, group + ["bin"], "left").fillna(0, subset=["count"])
    return out.select(*group, F.col("bin").cast("int"), "lower", "upper", F.col("count").cast("long"))


def return_histogram(prices: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    vals = enriched_prices(prices).where(F.col("return_1d").isNotNull()).select(F.col("return_1d").alias("value"))
    return _histogram(vals, [], bins)


def windowed_return_histogram(prices: DataFrame, bins: int = HISTOGRAM_BINS,
                              labeled: DataFrame | None = None) -> DataFrame:
    labeled = labeled if labeled is not None else labeled_enriched(prices)
    vals = labeled.select("label", F.col("return_1d").alias("value")).where(F.col("value").isNotNull())
    return _histogram(vals, ["label"], bins)


def _number_partition(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number rows 1.. per group within this (sorted) partition, continuing across batches."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    seen: dict = {}
    for pdf in it:
        n = len(pdf)
        groups = pdf["_group"].to_numpy()
        within = pdf.groupby("_group", sort=False).cumcount().to_numpy() + 1
        base = np.array([seen.get(g, 0) for g in groups], dtype="int64")
        local = base + within
        for g, c in pdf["_group"].value_counts().items():
            seen[g] = seen.get(g, 0) + int(c)
        yield pd.DataFrame({"_part": np.full(n, part, dtype="int32"), "_group": groups,
                            "_local": local.astype("int64"), "value": pdf["value"].to_numpy()})


def global_positions(values: DataFrame, order: list[str], group: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """1-based ascending position of every row by ``value`` within ``group`` (ties by ``order``).

    Range partitioning on (group, value, *order) spreads even a heavily repeated value over many
    tasks; each task numbers its sorted rows, and a table of per-partition offsets (one row per
    partition and group, so its size is fixed by the partition count and the few groups) turns
    local numbers into positions. Output columns: group, position, value, _n (group size).
    """
    spark = values.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = F.col(group).cast("string") if group else F.lit("")
    vals = values.withColumn("_group", g)
    keys = ["_group", "value", *order]
    ranged = vals.repartitionByRange(p, *keys).sortWithinPartitions(*keys)
    # Range boundaries are sampled, so positions and offsets must come from one evaluation.
    numbered = checkpointed(ranged.select("_group", "value").mapInPandas(
        _number_partition, "_part int, _group string, _local long, value double"))
    counts = numbered.groupBy("_part", "_group").agg(F.max("_local").alias("count"))
    by_part = Window.partitionBy("_group").orderBy("_part")
    offsets = counts.select(
        "_part", "_group",
        F.coalesce(F.sum("count").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("count").over(Window.partitionBy("_group")).alias("_n"))
    out = numbered.join(F.broadcast(offsets), ["_part", "_group"])
    return out.select(F.col("_group").alias("group"), (F.col("_offset") + F.col("_local")).alias("position"),
                      "value", "_n")


def _qq(pos: DataFrame) -> list:
    return [F.col("position").cast("long"),
            normal_quantile((F.col("position") - 0.5) / F.col("_n")).alias("theoretical"),
            F.col("value").alias("sample")]


def return_qq(prices: DataFrame) -> DataFrame:
    """Pairs of (i-th smallest pooled return, normal quantile of (i - 0.5)/n)."""
    vals = (enriched_prices(prices).where(F.col("return_1d").isNotNull())
            .select(F.col("return_1d").alias("value"), "ticker", "date"))
    pos = global_positions(vals, ["ticker", "date"])
    return pos.select(*_qq(pos))


def windowed_return_qq(prices: DataFrame, labeled: DataFrame | None = None) -> DataFrame:
    labeled = labeled if labeled is not None else labeled_enriched(prices)
    vals = labeled.where(F.col("return_1d").isNotNull()).select("label", F.col("return_1d").alias("value"), "ticker", "date")
    pos = global_positions(vals, ["ticker", "date"], group="label")
    return pos.select(F.col("group").alias("label"), *_qq(pos))


def approx_return_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles 1..99 of pooled returns from a mergeable sketch (rank error <= n/accuracy)."""
    probs = [round(i / 100, 2) for i in range(1, 100)]
    vals = enriched_prices(prices).where(F.col("return_1d").isNotNull())
    q = vals.agg(F.percentile_approx("return_1d", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"))
    out = q.select(F.posexplode("q").alias("i", "value"))
    return out.select(((F.col("i") + 1) / F.lit(100.0)).alias("probability"), "value")


def volatility_matrix(prices: DataFrame) -> DataFrame:
    e = enriched_prices(prices)
    return e.where(F.col("rolling_vol_20d").isNotNull()).select("date", "ticker", "rolling_vol_20d")


def trend_panels(prices: DataFrame) -> DataFrame:
    return enriched_prices(prices).select("date", "ticker", "close", "return_1d", "volume_zscore")


CORR_SCHEMA = "label string, ticker_a string, ticker_b string, shared_dates long, correlation double"
# Tickers are dealt into about so many blocks, whatever their number, and a block has BLOCK_TICKERS at most.
BLOCKS, BLOCK_TICKERS = 12, 8192
TILE = (256, 2048)


def _block_matrices(series: pd.DataFrame, blocks: list[int]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block its sorted tickers, their centred returns by date, and which of these there are."""
    first = int(series["year"].min())
    cells = [(year - first) * 366 + days.astype("int64") - 1 for year, days in zip(series["year"], series["days"])]
    used = np.zeros((int(series["year"].max()) - first + 1) * 366, dtype=bool)
    for at in cells:
        used[at] = True
    column = np.cumsum(used) - 1
    found = []
    for block in blocks:
        rows = np.flatnonzero(series["block"] == block)
        names, line = np.unique(series["ticker"].to_numpy(dtype=object)[rows], return_inverse=True)
        x, has = np.zeros((len(names), int(used.sum()))), np.zeros((len(names), int(used.sum())), dtype=bool)
        for i, own in zip(line, rows):
            at = column[cells[own]]
            x[i, at[::-1]] = series["returns"].iat[own][::-1]  # of a repeated date the first row counts
            has[i, at] = True
        # Centre each ticker on its own mean to keep the one-pass sums well conditioned.
        x -= (x.sum(axis=1) / has.sum(axis=1))[:, None]
        has &= ~np.isnan(x)
        x[~has] = 0.0
        found.append((names, x, has))
    return found


def _corr_tiles(left: tuple, right: tuple) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tickers, tickers, shared dates and Pearson correlations of all pairs of two blocks, by masked matrix products.

    A pair within one block comes once, the smaller name first; its mirror image has no shared dates.
    """
    (names_a, all_a, has_a), (names_b, all_b, has_b) = left, right
    for i in range(0, len(names_a), TILE[0]):
        xa, fa = all_a[i:i + TILE[0]], has_a[i:i + TILE[0]].astype("float64")
        for j in range(i // TILE[1] * TILE[1] if left is right else 0, len(names_b), TILE[1]):
            xb, fb = all_b[j:j + TILE[1]].T, has_b[j:j + TILE[1]].astype("float64").T
            n = fa @ fb
            sa, sb = xa @ fb, fa @ xb
            saa, sbb = (xa * xa) @ fb, fa @ (xb * xb)
            with np.errstate(divide="ignore", invalid="ignore"):
                va = saa - sa * sa / n
                vb = sbb - sb * sb / n
                corr = (xa @ xb - sa * sb / n) / np.sqrt(va * vb)
            # A series that is constant over the shared dates has (numerically) zero variance there.
            flat = (va <= 1e-12 * np.maximum(saa, 1e-300)) | (vb <= 1e-12 * np.maximum(sbb, 1e-300))
            corr = np.where(flat | (n < 2), np.nan, np.clip(corr, -1.0, 1.0))
            yield names_a[i:i + TILE[0]], names_b[j:j + TILE[1]], np.triu(n, i - j + 1) if left is right else n, corr


def _pair_rows(label: str, tiles: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """One row per pair with a shared date, the smaller ticker first."""
    for names_a, names_b, n, corr in tiles:
        ia, ib = np.nonzero(n >= 1)
        ta, tb = names_a[ia], names_b[ib]
        swap = (ta > tb).astype(bool)
        yield pd.DataFrame({"label": label, "ticker_a": np.where(swap, tb, ta), "ticker_b": np.where(swap, ta, tb),
                            "shared_dates": n[ia, ib].astype("int64"), "correlation": corr[ia, ib]})


def _correlations(returns: DataFrame, n_tickers: int, block_size: int, of_tiles=_pair_rows, schema: str = CORR_SCHEMA) -> DataFrame:
    """Pairwise correlations per label from (label, ticker, date, r) rows.

    Tickers are hashed into blocks; each unordered block pair is one task that turns the two
    blocks' returns into ticker-by-date matrices and gets all pair sums from matrix products, tile by tile, so
    no per-date pair rows are ever materialised. ``of_tiles`` says what a task returns of its pairs. A ticker's returns
    travel as one array per year, once per block. The number of blocks does not grow with the tickers until a block is full,
    so the shuffle grows like the input, and a task holds two blocks (dates are bounded by the stored span).
    """
    blocks = max(1, math.ceil(n_tickers / block_size), min(BLOCKS, n_tickers // 64))
    series = (returns.where(F.col("date").isNotNull()).groupBy("label", "ticker", F.year("date").alias("year"))
              .agg(F.collect_list(F.struct(F.dayofyear("date").cast("short").alias("day"), "r")).alias("_s"))
              .select("label", "ticker", "year", F.col("_s.day").alias("days"), F.col("_s.r").alias("returns"),
                      F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int").alias("block")))
    rep = series.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_o"))
    rep = rep.select(*series.columns, F.least("block", "_o").alias("ba"), F.greatest("block", "_o").alias("bb"))

    def of_blocks(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = sorted({int(key[1]), int(key[2])})
        found = _block_matrices(pd.concat(batches, ignore_index=True), pair)
        return of_tiles(key[0], _corr_tiles(found[0], found[-1]))

    # Adaptive execution keeps an explicit number of tasks; the work of a block pair is not seen from its size.
    n = int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rep.repartition(n, "label", "ba", "bb").groupBy("label", "ba", "bb").applyInPandas(of_blocks, schema)


def return_correlation(prices: DataFrame, block_size: int = BLOCK_TICKERS) -> DataFrame:
    """Pearson correlation of one-day returns for each ticker pair over their shared dates."""
    n_tickers = prices.select("ticker").distinct().count()
    return _correlations(_whole_history_returns(prices), n_tickers, block_size).drop("label")


def _whole_history_returns(prices: DataFrame) -> DataFrame:
    return (enriched_prices(prices).where(F.col("return_1d").isNotNull())
            .select(F.lit("full").alias("label"), "ticker", "date", F.col("return_1d").alias("r")))


def strongest_return_partners(prices: DataFrame, partners: int = 10, min_shared: int = 60, block_size: int = BLOCK_TICKERS) -> DataFrame:
    """The tickers whose one-day returns correlate most with each ticker's, best first; ties go to the smaller name.

    Exact: all pairs are judged in blocks, but a task returns only the best partners of its own tickers. So rows grow
    with the tickers, not with the pairs. Pairs with fewer than ``min_shared`` shared dates, or without
    a correlation, take no part; a ticker without any partner has no row.
    """
    def best(found: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(found).sort_values(["ticker", "correlation", "partner"], ascending=[True, False, True])
        return rows.groupby("ticker").head(partners)

    def best_of_tiles(label: str, tiles: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        found = []
        for names_a, names_b, shared, corr in tiles:
            score = np.where((shared >= max(min_shared, 1)) & ~np.isnan(corr), corr, -np.inf)
            for own, others, s, n in ((names_a, names_b, score, shared), (names_b, names_a, score.T, shared.T)):
                least = np.partition(s, -partners, axis=1)[:, [-partners]] if s.shape[1] > partners else -np.inf
                i, j = np.nonzero((s >= least) & (s > -np.inf))
                found.append(pd.DataFrame({"ticker": own[i], "partner": others[j], "shared_dates": n[i, j].astype("int64"), "correlation": s[i, j]}))
            if sum(map(len, found)) > 500_000:
                found = [best(found)]
        if found:
            yield best(found)

    n_tickers = prices.select("ticker").distinct().count()
    found = _correlations(_whole_history_returns(prices), n_tickers, block_size, best_of_tiles,
                          "ticker string, partner string, shared_dates long, correlation double")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "partner"))
    return found.withColumn("rank", rank).where(F.col("rank") <= partners).select("ticker", "rank", "partner", "shared_dates", "correlation")


def windowed_return_correlation(prices: DataFrame, block_size: int = BLOCK_TICKERS,
                                labeled: DataFrame | None = None) -> DataFrame:
    labeled = labeled if labeled is not None else labeled_enriched(prices)
    r = labeled.where(F.col("return_1d").isNotNull()).select("label", "ticker", "date", F.col("return_1d").alias("r"))
    n_tickers = prices.select("ticker").distinct().count()
    return _correlations(r, n_tickers, block_size)
