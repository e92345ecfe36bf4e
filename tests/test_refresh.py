"""Incremental refresh equals a full rebuild, whatever was loaded before."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.conftest import raw_frame
from tests.fixtures import edge_dicts
from velotrail.operators import clean
from velotrail.plans import refresh

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _month_rows(month):
    return [{k: v for k, v in r.items() if k != "source_month"} for r in edge_dicts() if r["source_month"] == month]


def _daily(wh, date):
    rows = [r for r in wh.read("daily_trips").collect() if r.trip_date == date]
    return (rows[0].total_trips, rows[0].avg_trip_duration_minutes) if rows else None


def test_cleaning_parses_each_time_once(spark):
    """Every use of a time would otherwise parse its text again."""
    raw = raw_frame(spark, [{"source_month": "202506", "started_at": "2025-06-01 08:00:00", "ended_at": "2025-06-01 08:10:00"}])
    plan = clean.clean_trips(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("malformed started_at text") == plan.count("malformed ended_at text") == 1
