"""Column functions: exact rounding, strict parsing, calendar parts; and join shapes in plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import raw_frame
from velotrail.functions import (
    exact_micros,
    half_up_div,
    is_valid_time_text,
    iso_weekday,
    month_text,
    strict_timestamp,
    weekday_abbrev,
)
from velotrail.operators import clean, reports


def test_half_up_division_is_exact_at_ties(spark):
    cases = [(5, 2, 3), (7, 2, 4), (1, 3, 0), (2, 3, 1), (1_000_000, 400_000, 3), (10**20 + 1, 2, 5 * 10**19 + 1)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b, _ in cases], "a string, b string")
    got = [int(r.q) for r in df.select(half_up_div(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)")).alias("q")).collect()]
    assert got == [q for _, _, q in cases]


@pytest.mark.parametrize(
    "text,valid",
    [
        ("2024-07-01 08:00:00", True),
        ("2024-07-01 08:00:00.1", True),
        ("2024-07-01 08:00:00.123456", True),
        ("2024-07-01 08:00:00.1234567", False),
        ("2024-02-29 23:59:59", True),
        ("2023-02-29 10:00:00", False),
        ("2024-07-01 24:00:00", False),
        ("2024-07-01T08:00:00", False),
        (" 2024-07-01 08:00:00", False),
        ("2024", False),
        ("7/1/2024 08:00", False),
    ],
)
def test_time_text_rules(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_valid_time_text("t").alias("v")).collect()[0].v is valid
    parse = df.select(strict_timestamp("t", "t").alias("ts"))
    if valid:
        assert parse.collect()[0].ts is not None
    else:
        with pytest.raises(Exception, match="malformed t"):
            parse.collect()


def test_exact_micros_and_calendar_parts(spark):
    df = spark.createDataFrame([("2024-07-01 23:59:59.999999", "2024-07-02 00:00:00.000001")], "s string, e string")
    df = df.select(strict_timestamp("s", "s").alias("s"), strict_timestamp("e", "e").alias("e"))
    row = df.select(exact_micros("s", "e").alias("us"), iso_weekday("s").alias("d"), weekday_abbrev("s").alias("n"),
                    month_text("s").alias("m")).collect()[0]
    assert (row.us, row.d, row.n, row.m) == (2, 1, "Mon", "202407")
    days = spark.createDataFrame([(dt.datetime(2024, 7, 1) + dt.timedelta(days=i),) for i in range(7)], "t timestamp_ntz")
    assert [(r.d, r.n) for r in days.select(iso_weekday("t").alias("d"), weekday_abbrev("t").alias("n")).collect()] == [
        (1, "Mon"), (2, "Tue"), (3, "Wed"), (4, "Thu"), (5, "Fri"), (6, "Sat"), (7, "Sun")
    ]


def test_touched_dates_are_broadcast_to_a_semi_join(spark):
    # r2 of batch 202407 starts on 2024-06-30, so r3 of batch 202406 on that day is gathered too; r0 is not.
    trips_spec = [("r0", "202406", "2024-06-29"), ("r1", "202407", "2024-07-30"),
                  ("r2", "202407", "2024-06-30"), ("r3", "202406", "2024-06-30")]
    rows = [{"source_month": m, "ride_id": r, "started_at": f"{d} 10:00:00", "ended_at": f"{d} 10:20:00"}
            for r, m, d in trips_spec]
    trips = clean.clean_trips(raw_frame(spark, rows))
    joined = reports.touched_date_trips(trips, reports.touched_dates(trips, "202407"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert sorted(r.ride_id for r in joined.collect()) == ["r1", "r2", "r3"]


TRIP_REPORTS = [
    "clean_trips", "daily_trips", "station_monthly", "station_activity", "trips_by_month", "trips_by_month_rider",
    "trips_by_weekday", "trips_by_hour", "duration_stats", "duration_median_approx", "top_stations", "kpi_report",
    "trips_by_rideable_type", "station_name_ids", "station_flows", "rider_trend", "rider_trend_preview",
    "trips_pivot", "rider_share", "duration_pivot", "station_rank", "station_concentration", "top_station_share",
    "daily_summary", "station_summary", "latest_days", "duplicate_ride_ids", "raw_not_null_checks",
    "trips_not_null_checks", "check_rider_values", "check_station_month_key", "raw_batch_counts", "raw_month_rows",
    "trips_before_batch_month", "late_deliveries", "boundary_dates", "month_attribution_gap", "touched_dates",
    "touched_date_trips",
]


@pytest.mark.parametrize("name", TRIP_REPORTS)
def test_trip_reports_plan_no_python(spark, folder, name):
    from velotrail.plans import queries as jobs

    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInArrow" not in plan
    assert "Scan" in plan
