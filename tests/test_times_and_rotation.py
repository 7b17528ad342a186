"""Results that must not depend on the session's time zone, and safe pseudonyms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from veilwork.functions.times import hour_start


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_and_cuts_stay_zoneless(new_york):
    # 02:30 does not exist on 8 March 2026 in New York.
    row = new_york.sql("select timestamp_ntz'2026-03-08 02:30:00' a, timestamp_ntz'2026-06-30 22:00:00' b").select(
        hour_start(F.col("a")).alias("hour"),
        (F.col("b") < F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")).alias("before")).first()
    assert row["hour"] == dt.datetime(2026, 3, 8, 2) and row["before"]
