"""Delivery landing: member selection, CSV decoding, header audit, refusals, alignment by name."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from tests.listing import csv_text, listing, member
from velotrail import schemas
from velotrail.functions import slug_text
from velotrail.sources import archives, members, tables

HEADER = schemas.SOURCE_COLUMNS


def test_slug_rules():
    assert slug_text("Ride ID") == "ride_id"
    assert slug_text("Member Casual") == "member_casual"
    assert slug_text("start_lat") == "start_lat"
    assert slug_text("RIDE id") == slug_text("ride_ID") == "ride_id"
    assert slug_text("  Départ -- Station  ") == "depart_station"


def test_select_csv_member_rules(spark):
    rows = [
        member("a.zip", "x/a.CSV", b"h\n"),
        member("a.zip", "__MACOSX/x/._a.CSV", b"junk"),
        member("a.zip", "README.txt", b"readme"),
        member("b.zip", ".hidden.csv", b"h\n"),
        member("b.zip", "README.txt", b"readme"),
        member("c.zip", "one.csv", b"h\n"),
        member("c.zip", "two.csv", b"h\n"),
        member("d.zip", "d.csv", b"h\n"),
        member("d.zip", "d.csv", b"h\n"),
    ]
    got = {r.archive_name: (r.csv_member, r.candidates, r.status)
           for r in members.select_csv_member(listing(spark, rows)).collect()}
    assert got == {
        "a.zip": ("x/a.CSV", 1, "ok"),
        "b.zip": (None, 0, "no_csv"),
        "c.zip": (None, 2, "several_csv"),
        "d.zip": ("d.csv", 1, "ok"),
    }


def test_decoding_keeps_quoting_nulls_and_empties(spark):
    # Made-up records with a quoted comma, a doubled quote, a quoted line break and CRLF line ends.
    body = (
        'ride_id,start_station_name,member_casual\r\n'
        'r1,"Pier, North","member"\r\n'
        'r2,"The ""Loop""\r\nHub",\r\n'
        'r3,"",casual\r\n'
    ).encode("utf-8")
    records = members.decode_records(listing(spark, [member("m.zip", "m.csv", body)]))
    got = [(r.record_no, r.n_fields, r.header_fields, r.fields) for r in records.orderBy("record_no").collect()]
    assert got == [
        (0, 3, 3, ["ride_id", "start_station_name", "member_casual"]),
        (1, 3, 3, ["r1", "Pier, North", "member"]),
        (2, 3, 3, ["r2", 'The "Loop"\r\nHub', None]),
        (3, 3, 3, ["r3", "", "casual"]),
    ]


def test_round_trip_of_landing_rows(spark, folder):
    """Landing rows written as CSV text and parsed back are exactly the rows, nulls and empties included."""
    raw = tables.trips_raw(spark, folder).where(F.col("source_month") == "202407")
    original = [tuple(r) for r in raw.select(*HEADER).collect()]
    body = csv_text(HEADER, original)
    parsed = members.parse_trip_files(listing(spark, [member("202407-x.zip", "202407-x.csv", body)]))
    got = [tuple(r) for r in parsed.select(*HEADER).collect()]
    assert sorted(got, key=str) == sorted(original, key=str)
    assert {r.source_month for r in parsed.select("source_month").distinct().collect()} == {"202407"}


def test_reordered_display_header_lands_by_name(spark):
    display = ["Member Casual", "Ride ID", "Started At"]
    body = csv_text(display, [("casual", "r1", "2025-01-02 03:04:05")])
    rows = [member("202501-x.zip", "202501-x.csv", body)]
    refused = members.refused_archives(listing(spark, rows), allow_missing_columns=True).collect()
    assert refused == []
    parsed = members.parse_trip_files(listing(spark, rows), allow_missing_columns=True).collect()
    assert [(r.ride_id, r.member_casual, r.started_at, r.ended_at) for r in parsed] == [
        ("r1", "casual", "2025-01-02 03:04:05", None)
    ]


def test_refusal_reasons_in_order(spark):
    good = csv_text(HEADER, [tuple(["x"] * 13)])
    ragged = good + b"a,b\n"
    extra = csv_text(HEADER + ["bonus"], [tuple(["x"] * 14)])
    repeated = csv_text(HEADER + ["ride_id"], [tuple(["x"] * 14)])
    missing = csv_text(HEADER[:-1], [tuple(["x"] * 12)])
    header_only = csv_text(HEADER, [])
    rows = [
        member("202501-ok.zip", "ok.csv", good),
        member("202501-none.zip", "README.txt", b"r"),
        member("202501-two.zip", "a.csv", good),
        member("202501-two.zip", "b.csv", good),
        member("202502-ragged.zip", "r.csv", ragged),
        member("202502-extra.zip", "e.csv", extra),
        member("202502-rep.zip", "p.csv", repeated),
        member("202503-miss.zip", "m.csv", missing),
        member("202503-head.zip", "h.csv", header_only),
    ]
    got = {r.archive_name: r.reason for r in members.refused_archives(listing(spark, rows)).collect()}
    assert got == {
        "202501-none.zip": "no_csv",
        "202501-two.zip": "several_csv",
        "202502-ragged.zip": "ragged_record",
        "202502-extra.zip": "header_mismatch",
        "202502-rep.zip": "header_mismatch",
        "202503-miss.zip": "header_mismatch",
    }
    lenient = {r.archive_name for r in members.refused_archives(listing(spark, rows), allow_missing_columns=True).collect()}
    assert "202503-miss.zip" not in lenient and "202502-extra.zip" in lenient


def test_header_drift_arrays(spark):
    body = csv_text(["Ride ID", "ride_id", "bonus", "zeta"] + HEADER[2:], [])
    drift = members.header_drift(members.header_records(listing(spark, [member("a.zip", "a.csv", body)]))).collect()[0]
    assert drift.missing == ["rideable_type"]
    assert drift.extra == ["bonus", "zeta"]
    assert drift.repeated == ["ride_id"]
    assert drift.matches is False


def test_member_listed_twice_is_read_once(spark):
    body = csv_text(HEADER, [tuple(["x"] * 13)])
    rows = [member("202501-a.zip", "a.csv", body), member("202501-a.zip", "a.csv", body)]
    assert members.parse_trip_files(listing(spark, rows)).count() == 1


def test_header_only_file_gives_no_rows(spark):
    rows = [member("202501-a.zip", "a.csv", csv_text(HEADER, []))]
    assert members.parse_trip_files(listing(spark, rows)).count() == 0
    inventory = members.delivery_inventory(listing(spark, rows)).collect()
    assert [(r.archives, r.accepted, r.refused, r.records) for r in inventory] == [(1, 1, 0, 0)]


def test_unparsable_times(spark):
    raw = spark.createDataFrame([tuple(["202501"] + ["x"] * 13)], schemas.TRIPS_RAW)
    raw = raw.withColumn("started_at", F.lit("2025-01-32 08:00:00")).withColumn("ended_at", F.lit("2025-01-02 08:00:00.1234567"))
    parsed = spark.createDataFrame([], "archive_name string, " + ", ".join(f"{c} string" for c in schemas.RAW_COLUMNS))
    got = {(r.column_name, r.value) for r in members.unparsable_times(raw, parsed).collect()}
    assert got == {("started_at", "2025-01-32 08:00:00"), ("ended_at", "2025-01-02 08:00:00.1234567")}


def test_zip_archives_round_trip(spark, scratch):
    body = csv_text(HEADER, [tuple(["x"] * 13)])
    path = f"{scratch}/202501-bikeshare-tripdata-0000.zip"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("202501-bikeshare-tripdata-0000/202501.csv", body)
        zf.writestr("__MACOSX/202501-bikeshare-tripdata-0000/._202501.csv", b"\x00meta")
    got = archives.read_zip_archives(spark, scratch).collect()
    assert {(r.archive_name, r.member_path) for r in got} == {
        ("202501-bikeshare-tripdata-0000.zip", "202501-bikeshare-tripdata-0000/202501.csv"),
        ("202501-bikeshare-tripdata-0000.zip", "__MACOSX/202501-bikeshare-tripdata-0000/._202501.csv"),
    }
    assert members.parse_trip_files(archives.read_zip_archives(spark, scratch)).count() == 1
    assert [r.archive_name for r in archives.list_archives(spark, scratch).collect()] == [
        "202501-bikeshare-tripdata-0000.zip"
    ]


def test_empty_header_name_is_text_and_refuses(spark):
    body = (",".join(HEADER) + ",\n" + ",".join(["x"] * 14) + "\n").encode("utf-8")
    rows = [member("202501-a.zip", "a.csv", body)]
    names = members.normalize_headers(members.header_records(listing(spark, rows))).orderBy("position").collect()
    assert (names[-1].raw_name, names[-1].column_name) == ("", "")
    assert [r.reason for r in members.refused_archives(listing(spark, rows)).collect()] == ["header_mismatch"]


def test_empty_file_is_refused_even_when_columns_may_be_missing(spark):
    rows = [member("202501-empty.zip", "e.csv", b""), member("202501-blank.zip", "b.csv", b"\n")]
    for lenient in (False, True):
        got = {r.archive_name: r.reason
               for r in members.refused_archives(listing(spark, rows), allow_missing_columns=lenient).collect()}
        assert got == {"202501-empty.zip": "header_mismatch", "202501-blank.zip": "header_mismatch"}
