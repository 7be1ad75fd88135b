"""Histories as a whole: what is still to be fetched, and scorecards per report window."""

import datetime as dt

from tests.helpers import prices_df
from tickline.operators import explore, history


def _missing_ranges(have, days):
    """Ranges of days that each ticker lacks, found day by day."""
    latest, ranges = max(max(own) for own in have.values()), {}
    for ticker, own in have.items():
        run = []
        for day in [d for d in days if min(own) <= d <= latest] + [None]:
            if day and day not in own:
                run.append(day)
            elif run:
                key = (run[0], run[-1] + dt.timedelta(1), len(run))
                ranges.setdefault(key, []).append(ticker)
                run = []
    return {key: sorted(tickers) for key, tickers in ranges.items()}


def test_nothing_to_fetch_without_prices(spark):
    assert history.plan_ingest_requests(prices_df(spark, [])).count() == 0


def test_window_settings():
    assert explore.parse_windows(" 2w : 14 ,bad,x:1.5,:3,2w:15,full:9") == [("full", None), ("2w", 15)]
    assert explore.parse_windows("no, windows") == explore.REPORT_WINDOWS


def test_a_split_leaves_no_jump(spark):
    day = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    numbers = ["open", "high", "low", "close", "adj_close"]
    # Made-up bars around a 2-for-1 split on the third day.
    bars = [("A", day + dt.timedelta(n), *[price] * 5, 100, 0.0, split, 1, day) for n, (price, split) in enumerate([(10.0, 0.0), (12.0, 0.0), (6.0, 2.0)])]
    schema = f"ticker string, ts timestamp, {', '.join(c + ' double' for c in numbers)}, volume long, dividends double, stock_splits double, run_id long, fetched_at timestamp"
    found = history.readjust_price_history(spark.createDataFrame(bars + bars[:1], schema)).orderBy("date").collect()
    assert [(r.close, r.volume, r.factor) for r in found] == [(5.0, 200.0, 0.5), (6.0, 200.0, 0.5), (6.0, 100.0, 1.0)]
