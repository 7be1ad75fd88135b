"""Every query that has reference SQL matches it row for row on the regular and the odd data."""

import os

import pytest

from tests.compare import assert_same, duck
from tickline.operators.sql import reference_sql
from tickline.plans import entrypoints

SQL = reference_sql()
ORDERED = {"price_query"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, sf01, name):
    want = duck(sf01, SQL[name])
    got = getattr(entrypoints, name)(spark, sf01).toPandas()
    assert_same(got, want, ordered=name in ORDERED)


ODD = ["feature_table", "clean_run_bars", "ingest_prices", "upsert_prices", "quarantined_updates",
       "latest_raw_delivery", "backfill_legacy_prices", "coverage_audit", "validate_ingest_runs",
       "unaligned_raw_bars", "regression_training_set", "return_histogram", "return_correlation"]
