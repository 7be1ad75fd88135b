"""Exchange trading days, and the price table rebuilt on them."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same
from tickline.operators import ingest
from tickline.sources.tables import read_prices, read_table


def test_a_refused_batch_leaves_the_table_as_it_was(spark, sf001):
    runs, prices = read_table(spark, sf001, "ingest_runs"), read_prices(spark, sf001)
    bars = ingest.read_landed_bars(spark, sf001).withColumn("adj_close", -F.abs("adj_close"))
    assert_same(ingest.switch_calendar(runs, bars, prices).toPandas(), prices.toPandas())
