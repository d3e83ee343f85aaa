"""Hourly windows follow UTC, whatever time zone the session is in."""

from __future__ import annotations

import datetime as dt

import pytest

from assetlens.streaming import feeds


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_windows_start_on_utc_hours(spark, zone):
    # both nights on which New York changes its clocks
    texts = ["2026-03-08 02:30:00.5", "2026-03-08 03:10:00", "2026-11-01 05:59:59.999999", "2026-11-01 06:00:00", "1969-12-31 23:30:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("cast(t as timestamp_ntz) as changed", "'A' as type")
        found = sorted(r.window_start for r in feeds.hourly_changes(feeds.with_event_time(rows)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == sorted(dt.datetime.fromisoformat(t).replace(minute=0, second=0, microsecond=0) for t in texts)
