"""Golden results on the edge fixture, derived by hand from the cleaning and rounding rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import raw_frame
from tests.fixtures import EDGE_SECONDS, edge_dicts
from velotrail.operators import clean, marts, reports

D = dt.date
TS = dt.datetime


@pytest.fixture(params=["UTC", "America/Chicago"])
def zoned(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.fixture
def trips(zoned):
    return clean.clean_trips(raw_frame(zoned, edge_dicts()))


def test_clean_keeps_valid_trips_with_rounded_seconds(trips):
    got = {r.ride_id: r.duration_seconds for r in trips.collect()}
    assert got == EDGE_SECONDS


def test_rider_type_and_empty_station(trips):
    rows = {r.ride_id: r for r in trips.collect()}
    assert rows["r02"].member_casual == "casual"
    assert rows["r04"].member_casual == "member"
    assert rows["r10"].member_casual is None
    assert rows["r06"].start_station_name is None
    assert rows["r05"].started_date == D(2024, 6, 30)
    assert rows["r05"].started_month == D(2024, 6, 1)


def test_daily_trips(trips):
    got = sorted(tuple(r) for r in marts.daily_trips(trips).collect())
    assert got == [
        (D(2024, 6, 30), 1, 0, 1, Decimal("30.00")),
        (D(2024, 7, 1), 3, 2, 1, Decimal("4.00")),
        (D(2024, 7, 2), 1, 1, 0, Decimal("1440.00")),
        (D(2024, 7, 31), 2, 1, 0, Decimal("15.00")),
        (D(2024, 8, 4), 1, 0, 1, Decimal("15.00")),
        (D(2024, 11, 3), 1, 1, 0, Decimal("120.00")),
    ]


def test_station_activity_rank_and_curve(trips):
    activity = marts.station_activity(marts.station_monthly(trips))
    got = sorted(tuple(r) for r in activity.collect())
    assert got == [
        ("A", 4, 1, 2, Decimal("50.0000"), TS(2024, 7, 1, 8), TS(2024, 8, 4, 7)),
        ("B", 2, 1, 1, Decimal("25.0000"), TS(2024, 6, 30, 23, 50), TS(2024, 7, 1, 11)),
        ("C", 2, 2, 0, Decimal("25.0000"), TS(2024, 7, 31, 23, 55), TS(2024, 11, 3, 0, 30)),
    ]
    curve = reports.station_concentration(reports.station_rank(activity))
    rows = {r.start_station_name: (r.station_rank, r.cumulative_share) for r in curve.collect()}
    assert rows == {"A": (1, 0.5), "B": (2, 0.75), "C": (3, 1.0)}
    shares = {r.top_pct: r.share for r in reports.top_station_share(curve).collect()}
    assert shares == {0.1: 0.5, 0.2: 0.5}


def test_kpis(trips):
    legacy = trips.withColumnRenamed("member_casual", "rider_type")
    months = {r.started_month: r.trips for r in reports.trips_by_month(legacy).collect()}
    assert months == {D(2024, 6, 1): 1, D(2024, 7, 1): 6, D(2024, 8, 1): 1, D(2024, 11, 1): 1}
    weekdays = {(r.day_of_week_num, r.day_of_week): r.trips for r in reports.trips_by_weekday(legacy).collect()}
    assert weekdays == {(1, "Mon"): 3, (2, "Tue"): 1, (3, "Wed"): 2, (7, "Sun"): 3}
    hours = {r.hour_of_day: r.trips for r in reports.trips_by_hour(legacy).collect()}
    assert hours == {0: 2, 23: 2, 7: 1, 8: 1, 9: 1, 11: 1, 12: 1}
    stats = {r.rider_type: (round(r.avg_duration_minutes, 4), r.median_duration_minutes)
             for r in reports.duration_stats(legacy).collect()}
    assert stats == {"casual": (15.3333, 15.0), "member": (316.2033, 10.0), None: (20.0, 20.0)}


def test_rider_share_counts_unknown(trips):
    share = reports.rider_share(reports.trips_pivot(trips))
    row = [r for r in share.collect() if r.started_date == D(2024, 7, 31)][0]
    assert (row.casual, row.member, row.unknown) == (0.0, 0.5, 0.5)
    assert D(2024, 6, 30) not in {r.started_date for r in share.collect()}


def test_raw_batch_counts(zoned):
    counts = {r.source_month: r.raw_rows for r in reports.raw_batch_counts(raw_frame(zoned, edge_dicts())).collect()}
    assert counts == {"202407": 10, "202408": 2, "202411": 1, None: 13}


def test_rounding_differs_between_marts(spark):
    raw = raw_frame(spark, [{"source_month": "202407", "ride_id": "x", "started_at": "2024-07-05 10:00:00",
                             "ended_at": "2024-07-05 10:01:00.300", "member_casual": "member"}])
    trips = clean.clean_trips(raw)
    assert marts.daily_trips(trips).collect()[0].avg_trip_duration_minutes == Decimal("1.01")
    legacy = clean.legacy_clean_trips(raw)
    assert marts.daily_by_rider(legacy).collect()[0].avg_trip_minutes == 1.0


def test_daylight_saving_is_ignored(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        raw = raw_frame(spark, [{"source_month": "202403", "ride_id": "x", "started_at": "2024-03-10 02:30:00",
                                 "ended_at": "2024-03-10 03:10:00"}])
        assert clean.clean_trips(raw).collect()[0].duration_seconds == 2400
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_malformed_time_fails_the_job(spark):
    raw = raw_frame(spark, [{"source_month": "202407", "ride_id": "x", "started_at": "junk",
                             "ended_at": "2024-07-05 10:01:00"}])
    with pytest.raises(Exception, match="malformed started_at"):
        clean.clean_trips(raw).collect()
    bare_year = raw_frame(spark, [{"source_month": "202407", "ride_id": "x", "started_at": "2024",
                                   "ended_at": "2024-07-05 10:01:00"}])
    with pytest.raises(Exception):
        clean.clean_trips(bare_year).collect()


def test_quarantine_reasons_and_row_law(spark):
    raw = raw_frame(spark, edge_dicts())
    reasons = {r.ride_id: r.reason for r in clean.quarantine_invalid_trips(raw).collect()}
    assert reasons == {"r03": "under_1_minute", "r07": "over_24_hours", "r08": "not_after_start", "r09": "no_end"}
    assert clean.quarantine_invalid_trips(raw).count() + clean.clean_trips(raw).count() == raw.count()


def test_malformed_text_fails_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for column, value in [("started_at", "2024-07-32 10:00:00"), ("ended_at", "2024-07-05 24:00:00"),
                              ("start_lat", "north")]:
            row = {"source_month": "202407", "ride_id": "x", "started_at": "2024-07-05 10:00:00",
                   "ended_at": "2024-07-05 10:01:00", column: value}
            with pytest.raises(Exception, match=f"malformed {column}"):
                clean.clean_trips(raw_frame(spark, [row])).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
