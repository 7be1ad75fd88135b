"""Portfolio results on made-up predictions, against sums by hand."""

import datetime as dt

import pytest

from tickline.operators import portfolio

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]


def test_costs_cash_and_drawdown(spark):
    rows = [(DAYS[0], "A", 100.0, 110.0, 105.0), (DAYS[0], "B", 100.0, 110.0, 95.0), (DAYS[0], "C", 100.0, 99.0, 130.0),
            (DAYS[1], "A", 100.0, 102.0, 90.0), (DAYS[1], "B", 100.0, 100.05, 100.0), (DAYS[1], "Z", 0.0, 5.0, 5.0),
            (DAYS[2], "A", 100.0, 90.0, 120.0), (DAYS[3], "B", 10.0, 11.0, 0.0)]
    gains = portfolio.expected_gains(spark.createDataFrame(rows, "date date, ticker string, close double, predicted double, actual double"))
    held = portfolio.holdings(gains)
    assert sorted((r.date, r.ticker, r.weight) for r in held.collect()) == [
        (DAYS[0], "A", 0.5), (DAYS[0], "B", 0.5), (DAYS[1], "A", 1.0), (DAYS[3], "B", 1.0)]
    got = [tuple(r)[1:] for r in portfolio.daily_results(gains, held).orderBy("date").collect()]
    first, second = 0.999, 0.999 * (1 - 0.1 - 0.001)
    want = [(3, 2, 0.0, 1.0, -0.001, 0.1, first, first - 1),
            (2, 1, -0.1, 1.0, -0.101, -0.05, second, second - 1),
            (1, 0, 0.0, 1.0, -0.001, 0.2, second * 0.999, second * 0.999 - 1),
            (1, 1, -1.0, 1.0, -1.001, -1.0, second * 0.999 * -0.001, second * 0.999 * -0.001 - 1)]
    for a, b in zip(got, want, strict=True):
        assert a == pytest.approx(b, abs=1e-12)


def test_no_predictions_give_no_rows(spark):
    gains = portfolio.expected_gains(spark.createDataFrame([], "date date, ticker string, close double, predicted double, actual double"))
    assert portfolio.daily_results(gains, portfolio.holdings(gains)).count() == 0
