"""Versions of price rows against a plain loop over everything that was ever known of them."""

import datetime as dt

import pytest

from tests.compare import assert_same
from tickline.operators import ingest, versions
from tickline.plans import entrypoints
from tickline.sources.tables import read_prices, read_table

NUMBERS = ["open", "high", "low", "close", "adj_close", "volume"]


def _same(a, b):
    return a[5] == b[5] and all(abs(x - y) <= 1e-6 * max(abs(x), abs(y)) for x, y in zip(a[:5], b[:5]))


def _expected(spark, root):
    runs, bars = read_table(spark, root, "ingest_runs"), ingest.read_landed_bars(spark, root)
    found = {}
    for r in read_prices(spark, root).collect():
        found.setdefault((r.ticker, r.date), []).append((None, "stored", None, tuple(r[n] for n in NUMBERS)))
    asked = {r.run_id: r.requested_at for r in runs.collect()}
    clean = ingest.clean_run_bars(runs, bars).collect()
    refused = {r.run_id for r in clean if any(r[n] < 0 for n in NUMBERS)}
    for r in clean:
        if r.run_id not in refused:
            found.setdefault((r.ticker, r.date), []).append((asked[r.run_id], "run", r.run_id, tuple(r[n] for n in NUMBERS)))
    updates = read_table(spark, root, "price_updates").collect()
    bad = {r.batch_id for r in updates if any(r[n] is None or r[n] < 0 for n in NUMBERS)}
    for r in updates:
        if r.batch_id not in bad:
            found.setdefault((r.ticker, r.date), []).append((r.loaded_at, "update", r.update_id, tuple(r[n] for n in NUMBERS)))
    rows = {}
    for key, all_known in found.items():
        all_known.sort(key=lambda v: (v[0] is not None, v[0] or dt.datetime.min, v[1], v[2] or 0))
        last = [v for n, v in enumerate(all_known) if n + 1 == len(all_known) or all_known[n + 1][0] != v[0]]
        kept = last[:1]
        for v in last[1:]:
            if not _same(kept[-1][3], v[3]):
                kept.append(v)
        for n, v in enumerate(kept):
            rows[(*key, n + 1)] = (v[1], v[2], v[0], kept[n + 1][0] if n + 1 < len(kept) else None, *v[3])
    return rows


def test_versions_equal_a_plain_loop(spark, sf001):
    history = entrypoints.price_row_history(spark, sf001)
    got = {tuple(r[:3]): tuple(r[3:]) for r in history.collect()}
    want = _expected(spark, sf001)
    assert got.keys() == want.keys() and max(key[2] for key in got) > 2
    for key, row in want.items():
        assert got[key][:4] == row[:4] and got[key][4:] == pytest.approx(row[4:])


def test_the_table_before_any_run_is_the_stored_one(spark, sf001):
    history = entrypoints.price_row_history(spark, sf001)
    start = dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)
    assert_same(versions.prices_known_at(history, start).toPandas(), read_prices(spark, sf001).toPandas())
    latest = versions.prices_known_at(history, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert latest.count() == history.select("ticker", "date").distinct().count()
