"""Build delivery listings for tests: CSV text from landing rows, and archive member rows."""

from __future__ import annotations

import datetime as dt

from velotrail import schemas


def csv_field(value: str | None) -> str:
    """NULL is an unquoted empty field; every other value is quoted with doubled quotes."""
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"'


def csv_text(header: list[str], rows: list[tuple], line_end: str = "\n") -> bytes:
    lines = [",".join(header)] + [",".join(csv_field(v) for v in row) for row in rows]
    return (line_end.join(lines) + line_end).encode("utf-8")


def member(archive: str, path: str, body: bytes, when: dt.datetime | None = None) -> tuple:
    return (archive, path, when or dt.datetime(2025, 1, 1), body)


def listing(spark, members: list[tuple]):
    return spark.createDataFrame(members, schemas.TRIP_FILES)


def month_archive(month: str, rows: list[dict], n: int = 0, when: dt.datetime | None = None) -> tuple:
    """One archive for ``month`` holding the given landing rows (absent columns are empty strings)."""
    body = csv_text(schemas.SOURCE_COLUMNS, [tuple(r.get(c, "") for c in schemas.SOURCE_COLUMNS) for r in rows])
    name = f"{month}-bikeshare-tripdata-{n:04d}"
    return member(f"{name}.zip", f"{name}.csv", body, when)
