"""Percentiles from stored daily summaries against the sorted returns themselves."""

import datetime as dt
import math
import tempfile

import numpy as np

from tickline.operators import summaries
from tickline.sources.tables import read_prices


def test_no_prices_give_no_answers(spark, sf001):
    nothing = summaries.daily_return_summaries(read_prices(spark, sf001).limit(0))
    assert summaries.return_quantiles(nothing).count() == summaries.return_quantiles(nothing, [(dt.date(2020, 1, 1), dt.date(2020, 1, 2))]).count() == 0
