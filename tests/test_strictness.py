"""Malformed text never passes as a value, and stopped or repeated runs lose nothing."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from tests.conftest import raw_frame
from pyspark.sql import functions as F
from velotrail.functions import MONTH_TEXT_PATTERN, is_valid_time_text, slug_text
from velotrail.operators import clean, reports

GOOD = {"started_at": "2025-06-01 08:00:00", "ended_at": "2025-06-01 08:10:00", "source_month": "202506", "ride_id": "A"}


@pytest.mark.parametrize("bad", [
    {"started_at": "junk", "ended_at": ""}, {"started_at": "", "ended_at": "junk"}, {"started_at": None, "ended_at": "junk"},
    {"started_at": "2025-06-01 08:00:00\n"}, {"start_lat": "1.5d"}, {"start_lat": " 41.9 "}, {"end_lng": "NaN"},
])
def test_malformed_text_fails_the_cleaning(spark, bad):
    with pytest.raises(Exception, match="malformed"):
        clean.clean_trips(raw_frame(spark, [GOOD | bad])).collect()


def test_quarantine_fails_on_malformed_end_without_start(spark):
    with pytest.raises(Exception, match="malformed"):
        clean.quarantine_invalid_trips(raw_frame(spark, [GOOD | {"started_at": "", "ended_at": "junk"}])).collect()
    row = clean.quarantine_invalid_trips(raw_frame(spark, [GOOD | {"started_at": ""}])).first()
    assert row["reason"] == "no_start"


def test_a_line_break_at_the_end_is_not_ignored(spark):
    texts = spark.createDataFrame([("202506\n", "2025-06-01 08:00:00\n"), ("202506", "2025-06-01 08:00:00")], "month string, at string")
    found = texts.select(F.col("month").rlike(MONTH_TEXT_PATTERN), is_valid_time_text("at")).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, True)]


@pytest.mark.parametrize("name, slug", [("Ride\u2014ID", "ride_id"), ("S\u00f8ndag", "s_ndag"), ("Caf\u00e9 N\u00ba 1", "cafe_no_1"), (" RIDE id ", "ride_id")])
def test_header_slugs(name, slug):
    assert slug_text(name) == slug


def test_empty_landing_table_still_has_its_total(spark):
    assert [tuple(r) for r in reports.raw_batch_counts(raw_frame(spark, [GOOD]).where("false")).collect()] == [(None, 0)]
