import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import price_rows, prices_df
from tickline.operators import ingest
from tickline.sources.schemas import INGEST_RUNS, PRICE_UPDATES, RAW_BARS, RAW_BARS_BASIC

UTC = dt.timezone.utc


def ts(d, hour=0):
    y, m, day = (int(x) for x in d.split("-"))
    return dt.datetime(y, m, day, hour, tzinfo=UTC)


def run(run_id, tickers, start, end, requested, feed="full"):
    return (run_id, feed, ts(requested, 12), tickers,
            None if start is None else dt.date.fromisoformat(start),
            None if end is None else dt.date.fromisoformat(end), "1d")


def bar(ticker, day, close, adj, volume, run_id, fetched, hour=0, open_=None):
    o = close if open_ is None else open_
    return (ticker, ts(day, hour), o, close + 1, close - 1, close, adj, volume, 0.0, 0.0, run_id, ts(fetched, 1))


def test_run_validation_rules(spark):
    runs = spark.createDataFrame([
        run(1, ["A"], "2020-01-01", "2020-02-01", "2020-02-01"),
        run(2, [], "2020-01-01", "2020-02-01", "2020-02-01"),
        run(3, ["A"], "2020-02-01", "2020-02-01", "2020-02-01"),
        run(4, ["A", "A", "a"], None, None, "2020-03-10"),
    ], INGEST_RUNS)
    got = {r["run_id"]: r for r in ingest.validate_ingest_runs(runs).collect()}
    assert got[1]["status"] == "ok" and got[1]["reason"] is None
    assert got[2]["reason"] == "no_tickers"
    assert got[3]["reason"] == "start_not_before_end"
    assert got[4]["end_date"] == dt.date(2020, 3, 10) and got[4]["start_date"] == dt.date(2019, 3, 11)
    assert got[4]["ticker_count"] == 2


def test_clean_run_bars_adjusts_aligns_and_fills(spark):
    runs = spark.createDataFrame([run(1, ["AAA", "NOPE"], "2020-01-02", "2020-01-08", "2020-01-09")], INGEST_RUNS)
    bars = spark.createDataFrame([
        bar("AAA", "2020-01-02", 100.0, 50.0, 1001, 1, "2020-01-09"),      # split-adjusted by 0.5
        bar("AAA", "2020-01-03", 90.0, 90.0, 10, 1, "2020-01-09"),
        bar("AAA", "2020-01-03", 95.0, 95.0, 20, 1, "2020-01-10"),         # later fetch wins
        bar("AAA", "2020-01-07", 80.0, 80.0, -3, 1, "2020-01-09", hour=5),  # not at midnight UTC
        bar("AAA", "2020-01-04", 70.0, 70.0, 5, 1, "2020-01-09"),          # a Saturday
    ], RAW_BARS)
    basic = spark.createDataFrame([], RAW_BARS_BASIC)
    out = ingest.clean_run_bars(runs, ingest.union_bar_feeds(bars, basic)).orderBy("date").collect()
    assert [r["date"].isoformat() for r in out] == ["2020-01-02", "2020-01-03", "2020-01-06", "2020-01-07", "2020-01-08"]
    first = out[0]
    assert first["close"] == 50.0 and first["open"] == 50.0 and first["high"] == 50.5
    assert first["volume"] == 2002  # 1001 / 0.5
    assert out[1]["close"] == 95.0 and out[1]["volume"] == 20
    assert all(r["close"] == 95.0 and r["volume"] == 0 for r in out[2:])
    assert first["timestamp_utc"] == dt.datetime(2020, 1, 2)
    unaligned = {(r["ts"].isoformat(), r["reason"]) for r in ingest.unaligned_raw_bars(
        runs, ingest.union_bar_feeds(bars, basic)).collect()}
    assert unaligned == {("2020-01-07T05:00:00", "not_midnight_utc"), ("2020-01-04T00:00:00", "not_business_day")}


def test_later_requested_run_wins_and_bad_batch_writes_nothing(spark):
    runs = spark.createDataFrame([
        run(2, ["AAA"], "2020-01-02", "2020-01-03", "2020-02-01"),
        run(1, ["AAA"], "2020-01-02", "2020-01-03", "2020-03-01"),
    ], INGEST_RUNS)
    bars = spark.createDataFrame([
        bar("AAA", "2020-01-02", 10.0, 10.0, 1, 2, "2020-02-01"),
        bar("AAA", "2020-01-02", 11.0, 11.0, 1, 1, "2020-03-01"),
    ], RAW_BARS)
    basic = spark.createDataFrame([], RAW_BARS_BASIC)
    stored = prices_df(spark, price_rows("AAA", [5.0], start="2019-12-31"))
    out = ingest.ingest_prices(runs, ingest.union_bar_feeds(bars, basic), stored).orderBy("date").collect()
    assert [r["close"] for r in out] == [5.0, 11.0, 11.0]
    bad = spark.createDataFrame([bar("AAA", "2020-01-02", -1.0, -1.0, 1, 1, "2020-03-01")], RAW_BARS)
    same = ingest.ingest_prices(runs, ingest.union_bar_feeds(bad, basic), stored)
    assert same.collect() == stored.collect()


def _updates(spark, rows):
    return spark.createDataFrame(rows, PRICE_UPDATES)


def test_latest_delivery_prefers_later_fetch_then_run(spark):
    bars = spark.createDataFrame([
        bar("AAA", "2020-01-02", 10.0, 10.0, 1, 1, "2020-01-05"),
        bar("AAA", "2020-01-02", 12.0, 12.0, 1, 3, "2020-01-05"),
        bar("AAA", "2020-01-02", 11.0, 11.0, 1, 2, "2020-01-04"),
    ], RAW_BARS)
    out = ingest.latest_raw_delivery(ingest.union_bar_feeds(bars, spark.createDataFrame([], RAW_BARS_BASIC))).first()
    assert out["run_id"] == 3 and out["deliveries"] == 3


def test_basic_feed_defaults(spark):
    basic = spark.createDataFrame([("AAA", dt.datetime(2020, 1, 2), 1.0, 2.0, 0.5, None, 9, ts("2020-01-03"))],
                                  RAW_BARS_BASIC)
    out = ingest.union_bar_feeds(spark.createDataFrame([], RAW_BARS), basic).first()
    assert out["feed"] == "basic" and out["volume"] == 0 and out["adj_close"] is None
    assert out["ts"] == dt.datetime(2020, 1, 2)
    assert ingest.union_bar_feeds(spark.createDataFrame([], RAW_BARS), basic).select(
        F.unix_micros("ts")).first()[0] == 1577923200000000


def test_run_coverage_counts_silent_symbols(spark):
    runs = spark.createDataFrame([run(1, ["AAA", "NOPE", "AAA"], "2020-01-02", "2020-01-08", "2020-01-09")],
                                 INGEST_RUNS)
    bars = spark.createDataFrame([bar("AAA", "2020-01-02", 10.0, 10.0, 1, 1, "2020-01-09"),
                                  bar("AAA", "2020-01-02", 10.0, 10.0, 1, 1, "2020-01-09")], RAW_BARS)
    basic = spark.createDataFrame([], RAW_BARS_BASIC)
    got = ingest.run_coverage(runs, ingest.union_bar_feeds(bars, basic)).first().asDict()
    assert got == {"run_id": 1, "listed_tickers": 2, "tickers_with_bars": 1, "bar_rows": 2, "clean_rows": 5}
