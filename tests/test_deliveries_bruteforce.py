"""Delivery jobs on the given listings against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import io
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from velotrail import schemas
from velotrail.plans import queries as jobs
from velotrail.sources import members, requests, tables

LANDING = schemas.SOURCE_COLUMNS


def _slug(name):
    text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii").lower()
    return re.sub(r"[^a-z0-9]+", "_", text).strip("_")


class Expected:
    """The delivery rules applied member by member on the driver, for small test listings."""

    def __init__(self, listing_rows, selected_rows):
        bodies = {}
        for r in listing_rows:
            bodies.setdefault((r.archive_name, r.member_path), bytes(r.body))
        self.archives = sorted({a for a, _ in bodies})
        self.selection = {r.archive_name: r for r in selected_rows}
        self.headers, self.records = {}, {}
        for archive in self.archives:
            found = self.selection[archive].csv_member
            if found is not None:
                parsed = list(csv.reader(io.StringIO(bodies[(archive, found)].decode("utf-8"), newline=""),
                                         quoting=csv.QUOTE_NOTNULL))
                self.headers[archive] = parsed[0] if parsed else []
                self.records[archive] = parsed[1:]
        self.reasons = {}
        for archive in self.archives:
            if self.selection[archive].status != "ok":
                self.reasons[archive] = self.selection[archive].status
            elif any(len(rec) != len(self.headers[archive]) for rec in self.records[archive]):
                self.reasons[archive] = "ragged_record"
            elif not self.drift(archive)[3]:
                self.reasons[archive] = "header_mismatch"

    def drift(self, archive):
        names = [_slug(n) for n in self.headers[archive]]
        counts = Counter(names)
        missing = sorted(set(LANDING) - set(names))
        extra = sorted(set(names) - set(LANDING))
        repeated = sorted(n for n, c in counts.items() if c > 1)
        return missing, extra, repeated, not (missing or extra or repeated)

    def landed(self):
        out = []
        for archive in self.archives:
            if archive in self.reasons:
                continue
            names = [_slug(n) for n in self.headers[archive]]
            for rec in self.records[archive]:
                row = dict(zip(names, rec))
                out.append((archive, archive[:6], *[row.get(c) for c in LANDING]))
        return out


@pytest.fixture(scope="module", params=["folder", "odd_folder"])
def case(spark, request):
    path = request.getfixturevalue(request.param)
    listing = tables.trip_files(spark, path).collect()
    return path, Expected(listing, jobs.select_csv_member(spark, path).collect())


def test_normalize_headers(spark, case):
    path, exp = case
    got = sorted(tuple(r) for r in jobs.normalize_headers(spark, path).collect())
    want = sorted((a, i + 1, n, _slug(n)) for a, h in exp.headers.items() for i, n in enumerate(h))
    assert got == want


def test_header_drift(spark, case):
    path, exp = case
    got = {r.archive_name: (r.missing, r.extra, r.repeated, r.matches) for r in jobs.header_drift(spark, path).collect()}
    assert got == {a: exp.drift(a) for a in exp.headers}


def test_refused_archives(spark, case):
    path, exp = case
    got = {r.archive_name: (r.source_month, r.reason) for r in jobs.refused_archives(spark, path).collect()}
    assert got == {a: (a[:6], reason) for a, reason in exp.reasons.items()}


def test_parse_trip_files(spark, case):
    path, exp = case
    got = sorted((tuple(r) for r in jobs.parse_trip_files(spark, path).collect()), key=str)
    assert got == sorted(exp.landed(), key=str)


def test_delivery_inventory(spark, case):
    path, exp = case
    landed = Counter(row[1] for row in exp.landed())
    want = defaultdict(lambda: [0, 0, 0])
    for a in exp.archives:
        want[a[:6]][0] += 1
        want[a[:6]][2 if a in exp.reasons else 1] += 1
    got = {r.source_month: (r.archives, r.accepted, r.refused, r.records) for r in jobs.delivery_inventory(spark, path).collect()}
    assert got == {m: (v[0], v[1], v[2], landed.get(m, 0)) for m, v in want.items()}


def test_selected_members_by_hand(spark):
    # Made-up archives; the expected member and status of each are written out.
    members_of = {
        "plain": (["trips.csv", "README.txt"], "trips.csv", 1, "ok"),
        "folder": (["2025/TRIPS.CSV", "__MACOSX/2025/TRIPS.CSV", "2025/.trips.csv"], "2025/TRIPS.CSV", 1, "ok"),
        "none": (["__MACOSX/trips.csv", "notes.csv.txt"], None, 0, "no_csv"),
        "two": (["a.csv", "b.csv"], None, 2, "several_csv"),
        "twice": (["a.csv", "a.csv"], "a.csv", 1, "ok"),
    }
    rows = [(archive, path, bytearray(b"")) for archive, (paths, *_) in members_of.items() for path in paths]
    listing = spark.createDataFrame(rows, "archive_name string, member_path string, body binary")
    got = {r.archive_name: (r.csv_member, r.candidates, r.status) for r in members.select_csv_member(listing).collect()}
    assert got == {archive: tuple(rest) for archive, (_, *rest) in members_of.items()}


def test_backfill_requests_by_hand(spark):
    # Made-up requests; archives exist for 2025-11, 2025-12 and 2026-01, and that of 2026-01 is refused.
    asked = [
        (1, "202511", "202512", (True, 2, True)),
        (2, "202511", "202601", (True, 3, False)),  # a refused archive
        (3, "202510", "202511", (True, 2, False)),  # a month without an archive
        (4, "202512", "202511", (False, None, False)),
        (5, "2025-11", "202512", (False, None, False)),
        (6, "202513", "202513", (False, None, False)),
        (7, "202511", None, (False, None, False)),
    ]
    table = spark.createDataFrame([r[:3] for r in asked], "request_id bigint, start_month string, end_month string")
    listing = spark.createDataFrame([("202511-a.zip",), ("202512-a.zip",), ("202601-a.zip",)], "archive_name string")
    refused = spark.createDataFrame([("202601-a.zip", "202601")], "archive_name string, source_month string")
    got = {r.request_id: (r.valid, r.months, r.ready) for r in requests.validate_backfill_requests(table, listing, refused).collect()}
    assert got == {r[0]: r[3] for r in asked}
