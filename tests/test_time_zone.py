"""Results do not depend on the session time zone: bars are UTC instants throughout."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.plans import entrypoints


def _norm(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("name", ["validate_ingest_runs", "union_bar_feeds", "clean_run_bars", "ingest_prices",
                                  "unaligned_raw_bars", "backfill_legacy_prices", "trailing_windows"])
def test_same_result_in_another_session_time_zone(spark, sf001, name):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    fn = getattr(entrypoints, name)
    assert _norm(fn(spark, sf001)) == _norm(fn(other, sf001))
