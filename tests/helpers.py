"""Small hand-built inputs for operator tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tickline.sources.schemas import PRICES


def business_dates(start: str, n: int) -> list[dt.date]:
    d = dt.date.fromisoformat(start)
    out = []
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def price_rows(ticker: str, closes: list[float], start: str = "2020-01-06", volumes=None,
               spread: float = 1.0) -> list[tuple]:
    rows = []
    for i, (d, c) in enumerate(zip(business_dates(start, len(closes)), closes)):
        c = float(c)
        v = int(volumes[i]) if volumes is not None else 1000 + 10 * i
        ts = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
        rows.append((ticker, d, ts, c - 0.5, c + spread, max(c - spread, 0.0), c, c, v))
    return rows


def prices_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, PRICES)
