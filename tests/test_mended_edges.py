"""Edge cases of clocks, missing users and unreadable tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdpulse.functions.time import epoch_ms_of_utc_wall_clock


def test_wall_clock_is_utc_in_any_process_zone(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = spark.range(1).select(epoch_ms_of_utc_wall_clock(
            F.expr("TIMESTAMP_NTZ'2026-05-16 18:00:00'")).alias("ms")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert row["ms"] == int(dt.datetime(2026, 5, 16, 18, tzinfo=dt.timezone.utc).timestamp() * 1000)
