"""Reports without a fixed output, checked against the single-question jobs and brute force."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from tests.conftest import raw_frame
from velotrail.operators import clean, reports
from velotrail.plans import queries as jobs
from velotrail.sources import tables


@pytest.fixture(scope="module", params=["folder", "odd_folder"])
def path(request):
    return request.getfixturevalue(request.param)


def test_kpi_report_answers_the_six_questions(spark, path):
    kpi = jobs.kpi_report(spark, path).cache()
    def by(name):
        return kpi.where(F.col("kpi") == name)

    assert sorted((r.started_month, r.trips) for r in by("trips_by_month").collect()) == sorted(
        tuple(r) for r in jobs.trips_by_month(spark, path).collect()
    )
    assert sorted((str(r.started_month), str(r.rider_type), r.trips) for r in by("trips_by_month_rider").collect()) == sorted(
        (str(a), str(b), c) for a, b, c in jobs.trips_by_month_rider(spark, path).collect()
    )
    assert sorted((r.day_of_week_num, r.day_of_week, r.trips) for r in by("trips_by_weekday").collect()) == sorted(
        tuple(r) for r in jobs.trips_by_weekday(spark, path).collect()
    )
    assert sorted((r.hour_of_day, r.trips) for r in by("trips_by_hour").collect()) == sorted(
        tuple(r) for r in jobs.trips_by_hour(spark, path).collect()
    )
    stats = {r.rider_type: (r.avg_duration_minutes, r.median_duration_minutes) for r in by("duration_stats").collect()}
    assert stats == {r.rider_type: (r.avg_duration_minutes, r.median_duration_minutes)
                     for r in jobs.duration_stats(spark, path).collect()}
    top = sorted((r.start_station_name, r.trips) for r in by("top_stations").collect())
    assert top == sorted(tuple(r) for r in jobs.top_stations(spark, path).collect())
    kpi.unpersist()


def test_approximate_median_rank_error(spark, path):
    trips = clean.legacy_clean_trips(tables.trips_raw(spark, path))
    values = {}
    for r in trips.select("rider_type", "duration_seconds").collect():
        values.setdefault(r.rider_type, []).append(r.duration_seconds / 60)
    for r in jobs.duration_median_approx(spark, path).collect():
        group = sorted(values[r.rider_type])
        n = len(group)
        assert r.trips == n
        if n < 50:
            assert r.approx_median_minutes == statistics.median(group)
        else:
            at_or_below = sum(v <= r.approx_median_minutes for v in group)
            at_or_above = sum(v >= r.approx_median_minutes for v in group)
            assert r.approx_median_minutes in group
            assert at_or_below >= 0.49 * n and at_or_above >= 0.49 * n


def test_approximate_median_small_group_is_exact(spark):
    rows = [{"source_month": "202407", "ride_id": f"r{i}", "started_at": "2024-07-01 08:00:00",
             "ended_at": end, "member_casual": "casual"}
            for i, end in enumerate(["2024-07-01 08:10:00", "2024-07-01 08:20:00"])]
    got = reports.duration_median_approx(clean.legacy_clean_trips(raw_frame(spark, rows))).collect()
    assert [(r.rider_type, r.trips, r.approx_median_minutes) for r in got] == [("casual", 2, 15.0)]


def test_top_stations_tie_break_by_code_point(spark):
    names = ["b", "B", "a", "é", "é"]
    rows = [{"source_month": "202407", "ride_id": n, "started_at": "2024-07-01 08:00:00",
             "ended_at": "2024-07-01 08:10:00", "start_station_name": n} for n in names]
    got = [r.start_station_name for r in reports.top_stations(clean.legacy_clean_trips(raw_frame(spark, rows)), k=3).collect()]
    assert got == sorted(names)[:3]


def test_temp_views_over_inputs_and_cleaning(spark, folder):
    names = tables.register_views(spark, folder)
    assert names == ["trips_raw", "trip_files", "backfill_requests", "trips"]
    assert spark.sql("SELECT count(*) AS n FROM trips").collect()[0].n == jobs.clean_trips(spark, folder).count()
    plan = spark.sql("SELECT * FROM trips WHERE source_month = '202506'")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source_month), EqualTo(source_month,202506)]" in plan


def test_sql_with_bound_parameters(spark, folder):
    got = tables.run_sql(spark, folder, "SELECT count(*) AS n FROM trips_raw WHERE source_month = :m", {"m": "202506"})
    assert got.collect()[0].n == jobs.raw_month_rows(spark, folder).collect()[0].raw_rows


def test_concentration_curve_ends_at_one(spark, path):
    rows = jobs.station_concentration(spark, path).orderBy("station_rank").collect()
    assert [r.station_rank for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1].cumulative_share == 1.0 and rows[-1].station_pct == 1.0
    assert all(a.cumulative_share < b.cumulative_share for a, b in zip(rows, rows[1:]))
