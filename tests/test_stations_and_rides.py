"""Stations, unique rides and load changes on small tables with results worked out by hand."""

from __future__ import annotations

import io
import re
from datetime import datetime

import pytest

from tests.conftest import raw_frame
from tests.listing import month_archive
from velotrail import schemas
from velotrail.operators import clean, stations
from velotrail.sources import members


def _trip(start, end, started, ended, **more):
    return {"source_month": "202501", "started_at": f"2025-01-05 {started}", "ended_at": f"2025-01-05 {ended}",
            "start_station_name": start, "end_station_name": end, **more}


def test_vehicles_needed_follow_the_moments_of_a_day(spark):
    raw = raw_frame(spark, [
        _trip("A", "B", "08:00:00", "08:30:00"),
        _trip("A", "B", "08:05:00", "09:00:00"),
        _trip("C", "A", "07:50:00", "08:05:00"),
        _trip("", "A", "20:00:00", "20:10:00"),
    ])
    got = {r.station_name: tuple(r)[2:] for r in stations.station_daily_balance(clean.clean_trips(raw)).collect()}
    assert got == {"A": (2, 2, 1), "B": (0, 2, 0), "C": (1, 0, 1)}


def test_spellings_of_a_station_are_one_entry(spark):
    raw = raw_frame(spark, [
        _trip("Café  Row", "café row ", "08:00:00", "08:30:00", start_station_id="7", start_lat="1.0", end_lat="4.0"),
        _trip("café row ", "", "09:00:00", "09:30:00", start_station_id="12", start_lat="2.0"),
    ])
    row, = stations.station_directory(clean.clean_trips(raw)).collect()
    assert row.station_name == "café row "
    assert row.spellings == ["Café  Row", "café row "]
    assert (row.station_ids, row.visits, row.lat, row.lng) == (["12", "7"], 3, 2.0, None)
    assert (row.first_seen, row.last_seen) == (datetime(2025, 1, 5, 8), datetime(2025, 1, 5, 9))


def test_comparing_a_month_does_not_gather_its_rides_in_one_task(spark):
    rows = [{"source_month": "202501", "ride_id": "a"}]
    listing = spark.createDataFrame([month_archive("202501", rows)], schemas.TRIP_FILES)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        changes = members.month_load_changes(listing, raw_frame(spark, rows))
        plan = changes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = re.findall(r"(\w+) \[source_month#\d+\], \[source_month#\d+\], LeftSemi", plan)
    assert joins and set(joins) == {"BroadcastHashJoin"}
