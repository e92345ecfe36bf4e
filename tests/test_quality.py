"""Every declared check fires on a seeded fault and passes on clean tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import raw_frame
from tests.fixtures import edge_dicts
from velotrail.operators import clean, marts, quality


def _tables(spark, raw):
    trips = clean.clean_trips(raw)
    monthly = marts.station_monthly(trips)
    return quality.CheckTables(raw, trips, monthly, marts.daily_trips(trips), marts.station_activity(monthly))


def _failures(report):
    return {(r.table_name, r.check_name, r.column_name): r.failures for r in report.collect()}


def test_all_checks_pass_on_the_edge_fixture(spark):
    report = quality.quality_report(_tables(spark, raw_frame(spark, edge_dicts())))
    rows = report.collect()
    assert len(rows) == 17 and all(r.passed for r in rows)


def test_checks_fire_on_seeded_faults(spark):
    # Made-up faults: a repeated ride, a ride id that is a quoted empty string, a null start and a null batch tag.
    rows = edge_dicts() + [
        dict(edge_dicts()[0], source_month="202408"),
        dict(edge_dicts()[1], ride_id=""),
        dict(edge_dicts()[2], ride_id="z1", started_at=None),
        dict(edge_dicts()[3], ride_id=None),
    ]
    raw = raw_frame(spark, rows).withColumn(
        "source_month", F.when(F.col("ride_id") == "z1", F.lit(None)).otherwise(F.col("source_month"))
    )
    t = _tables(spark, raw)
    bad_rider = t.trips.limit(1).withColumn("member_casual", F.lit("unknown"))
    dup_month = t.station_monthly.unionByName(t.station_monthly.limit(1))
    dup_day = t.daily_trips.unionByName(t.daily_trips.limit(1))
    dup_station = t.station_activity.unionByName(t.station_activity.limit(1))
    t = quality.CheckTables(t.trips_raw, t.trips.unionByName(bad_rider), dup_month, dup_day, dup_station)
    got = _failures(quality.quality_report(t))
    assert got[("trips_raw", "not_null", "source_month")] == 1
    assert got[("trips_raw", "not_null", "ride_id")] == 1
    assert got[("trips_raw", "not_null", "started_at")] == 1
    assert got[("trips", "not_null", "ride_id")] == 2
    assert got[("trips", "unique", "ride_id")] == 1
    assert got[("trips", "accepted_values", "member_casual")] == 1
    assert got[("station_monthly", "unique", "source_month|start_station_name")] == 1
    assert got[("daily_trips", "unique", "trip_date")] == 1
    assert got[("station_activity", "unique", "start_station_name")] == 1
    assert sum(got.values()) == 10


def test_check_queries(spark):
    trips = clean.clean_trips(raw_frame(spark, edge_dicts() + [edge_dicts()[0]]))
    assert [tuple(r) for r in quality.duplicate_values(trips, "ride_id", "ride_id").collect()] == [("r01", 2)]
    odd = trips.limit(2).withColumn("member_casual", F.lit("Member"))
    assert [tuple(r) for r in quality.unaccepted_values(odd, "member_casual").collect()] == [("Member", 2)]
    monthly = marts.station_monthly(trips)
    assert quality.duplicate_station_month_keys(monthly).count() == 0
    assert quality.duplicate_station_month_keys(monthly.unionByName(monthly)).count() == monthly.count()


def test_reconcile_laws_hold(spark):
    trips = clean.clean_trips(raw_frame(spark, edge_dicts()))
    monthly = marts.station_monthly(trips)
    laws = quality.reconcile_marts(trips, marts.daily_trips(trips), monthly, marts.station_activity(monthly))
    got = {r.law: (r.expected, r.actual, r.holds) for r in laws.collect()}
    assert got == {
        "daily_total": (9, 9, True),
        "daily_riders": (8, 8, True),
        "station_monthly_starts": (8, 8, True),
        "station_starts": (8, 8, True),
    }


@pytest.mark.parametrize("column", ["source_month", "ride_id", "started_at"])
def test_raw_not_null_counts_only_nulls(spark, column):
    rows = edge_dicts() + [dict(edge_dicts()[0], **{column: None})]
    raw = raw_frame(spark, rows)
    got = {r.column_name: (r.null_rows, r.passed) for r in quality.not_null_counts(raw, [column, "rideable_type"]).collect()}
    assert got == {column: (1, False), "rideable_type": (0, True)}
