"""Repeated, late and corrected deliveries end in the table that one ingest of everything gives.

All bars and runs here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from tickline.operators import explore, ingest, models
from tickline.plans.store import TableStore
from tickline.sources.schemas import INGEST_RUNS, PRICES, RAW_BARS, RAW_BARS_BASIC

UTC = dt.timezone.utc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _runs(spark, *months):
    return spark.createDataFrame([(n, "full", dt.datetime(2020, m, 1, tzinfo=UTC), ["AAA"], dt.date(2020, 1, 6), dt.date(2020, 1, 10), "1d")
                                  for n, m in enumerate(months, 1)], INGEST_RUNS)


def _bars(spark, run_id, closes, fetched=1):
    rows = [("AAA", dt.datetime(2020, 1, 6 + i, tzinfo=UTC), c, c, c, c, c, 10, 0.0, 0.0, run_id, dt.datetime(2020, 2, fetched, tzinfo=UTC))
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, RAW_BARS)


def _feed(spark, *bars):
    joined = bars[0]
    for more in bars[1:]:
        joined = joined.unionByName(more)
    return ingest.union_bar_feeds(joined, spark.createDataFrame([], RAW_BARS_BASIC))


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tickline-test-store-"))


def _land(spark, folder, bars, name):
    bars.coalesce(1).write.parquet(os.path.join(folder, "full", name))


def test_a_constant_column_scales_to_zero():
    values = np.full((50, 1), 0.1) * np.array([[1.0, 3.0]])
    mean, scale = models._scaler(values)
    assert ((values - mean) / scale == 0).all() and (scale == 1).all()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_are_gapless_whether_or_not_exchanges_are_reused(spark, sf01, reuse):
    from tickline.sources.tables import read_prices
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        positions = [r.position for r in explore.return_qq(read_prices(spark, sf01)).select("position").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(positions) == list(range(1, len(positions) + 1))
