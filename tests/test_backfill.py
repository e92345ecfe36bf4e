"""Backfills: validation and preflight before anything loads, and restarts that equal one uninterrupted run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from velotrail.sources import requests, tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _request_id(spark, folder, start, end):
    reqs = tables.backfill_requests(spark, folder)
    cond = (F.col("start_month") == start) & (F.col("end_month") == end if end else F.col("end_month").isNull())
    return reqs.where(cond).orderBy("requested_at").collect()[0].request_id


def test_request_validation(spark, folder):
    got = {(r.start_month, r.end_month): (r.valid, r.months)
           for r in requests.with_validity(tables.backfill_requests(spark, folder)).collect()}
    assert got[("202506", "202508")] == (True, 3)
    assert got[("202513", "202601")] == (False, None)
    assert got[("2025-07", "202508")] == (False, None)
    assert got[("202508", "202506")] == (False, None)
    assert got[("202506", None)] == (False, None)
