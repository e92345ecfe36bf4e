"""CSV decoding in pieces, against Python's csv module and records read character by character."""

from __future__ import annotations

import csv
import io
import random

import pytest

from velotrail.sources import members


def bodies(spark, *texts):
    rows = [(f"a{i}", "f.csv", bytearray(t if isinstance(t, bytes) else t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "archive_name string, member_path string, body binary")


def decoded(df):
    rows = sorted(df.collect(), key=lambda r: (r.archive_name, r.record_no))
    return [(r.archive_name, r.record_no, r.n_fields, r.header_fields, r.fields) for r in rows]


def made_file(seed, line_end):
    """Random records with quoted commas, quotes and line breaks, nulls and empty strings."""
    draw = random.Random(seed)
    values = [None, "", "a", 'say "hi"', "x,y", "two\nlines", "é", '"', ",", " b "]
    quoted = lambda v: "" if v is None else f'''"{v.replace('"', '""')}"''' if draw.random() < 0.5 or v == "" or set(v) & set('",\n') else v
    rows = [[draw.choice(values) for _ in range(3)] for _ in range(60)]
    return rows, line_end.join(",".join(map(quoted, row)) for row in [["h1", "h2", "h3"], *rows]) + line_end * draw.randrange(2)


@pytest.mark.parametrize("piece_bytes", [1 << 20, 64, 7])
def test_records_come_back_whatever_the_piece_size(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(members, "PIECE_BYTES", piece_bytes)
    made = [made_file(seed, "\r\n" if seed % 2 else "\n") for seed in range(6)]
    got = decoded(members.decode_records(bodies(spark, *(text for _, text in made))))
    for i, (rows, text) in enumerate(made):
        mine = [r for r in got if r[0] == f"a{i}"]
        assert [r[1] for r in mine] == list(range(61)) and {r[2:4] for r in mine} == {(3, 3)}
        assert [r[4] for r in mine] == [["h1", "h2", "h3"], *rows]
        plain = [[v or "" for v in r[4]] for r in mine]
        assert plain == [[v.replace("\r\n", "\n") for v in row] for row in csv.reader(io.StringIO(text, newline=""))]


def test_empty_headers_and_files(spark):
    got = decoded(members.decode_records(bodies(spark, "", "a,,b", "a,b\n\n1,2")))
    assert got == [("a0", 0, 0, 0, []), ("a1", 0, 3, 3, ["a", "", "b"]),
                   ("a2", 0, 2, 2, ["a", "b"]), ("a2", 1, 1, 2, [None]), ("a2", 2, 2, 2, ["1", "2"])]
    assert decoded(members.decode_records(bodies(spark, "a,b\n1,2\n"), header_only=True)) == [("a0", 0, 2, 2, ["a", "b"])]


@pytest.mark.parametrize("piece_bytes", [1 << 20, 16])
def test_faults_are_found_by_line_and_refuse_the_archive(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(members, "PIECE_BYTES", piece_bytes)
    # Made-up faults: a ragged record after a quoted line break, bytes that are not UTF-8, and a quote that never closes.
    text = b'a,b\n"x\ny",2\n1,2,3\n\xff,2\n\n5,6\n7,"open\n8,9\n10,11\n'
    want = [(2, 4, 3, "ragged_record"), (3, 5, 2, "not_utf8"), (4, 6, 1, "ragged_record"), (6, 8, 2, "unclosed_quote")]
    for body in (text, text.replace(b"\n", b"\r\n")):
        listing = bodies(spark, body, b"a\n1\n")
        got = sorted((r.record_number, r.line_number, r.fields, r.fault) for r in members.file_faults(listing).collect())
        assert got == want
    ride = ",".join(members.SOURCE_COLUMNS) + "\n" + ",".join(["v"] * 12)
    refused = members.refused_archives(bodies(spark, f'{ride},"open\n{ride.splitlines()[1]},v\n', f"{ride},v\n")).collect()
    assert [(r.archive_name, r.reason) for r in refused] == [("a0", "ragged_record")]


def test_bodies_reach_python_in_blocks_and_copies_are_read_once(spark, monkeypatch):
    monkeypatch.setattr(members, "PIECE_BYTES", 100)
    text = "a,b\n" + "".join(f"{i},x\n" for i in range(1000))
    twice = members.csv_member_bodies(bodies(spark, text).union(bodies(spark, text)))
    cut = members._cut

    def measured(header_only):
        def check(batches):
            for batch in batches:
                assert max(len(c.as_py()) for c in batch.column("content")) <= 100
                yield batch

        return lambda batches: cut(header_only)(check(batches))

    monkeypatch.setattr(members, "_cut", measured)
    assert [r[1] for r in decoded(members.decode_records(twice))] == list(range(1001))
    assert decoded(members.header_records(twice)) == [("a0", 0, 2, 2, ["a", "b"])]
