"""Delivered archive members: pick the trip CSV, decode it, audit its header, land its records.

The listing holds one row per archive member with its bytes (``body``). Every
step that only needs names works on ``archive_name`` and ``member_path``, so the
Parquet scan never reads the bodies for it. Bodies reach Python in blocks. The task
that reads a body finds, by counting quotes, where records end in each block, and cuts
there, so it never holds a whole file. All tasks then share the
decoding, which numpy does for a whole piece at once. Everything after decoding --
header slugs, drift, ragged records, alignment by name -- is Spark expressions
and joins against one small row per archive.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrail.functions import MONTH_TEXT_PATTERN, is_valid_time_text, slug, slug_array
from velotrail.schemas import RAW_COLUMNS, SOURCE_COLUMNS
from velotrail.session import stage

# Functions of this module run on executors; ship them with the task so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["archive_name", "member_path"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("header_fields", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member_path", pa.string()),
        ("record_no", pa.int64()),
        ("n_fields", pa.int32()),
        ("header_fields", pa.int32()),
        ("fields", pa.list_(pa.string())),
    ]
)

# Records per Arrow batch handed back to Spark while decoding.
DECODE_BATCH_RECORDS = 20_000
# Bytes of a member that are cut at once; a piece can be as long as two blocks, or longer for a longer record.
PIECE_BYTES = 4 << 20

_PIECES = pa.schema([("archive_name", pa.string()), ("member_path", pa.string()), ("first_record", pa.int64()),
                     ("first_line", pa.int64()), ("header_fields", pa.int32()), ("content", pa.binary())])
_PIECE_SCHEMA = "archive_name string, member_path string, first_record bigint, first_line bigint, header_fields int, content binary"
_FAULTS = pa.schema([("archive_name", pa.string()), ("record_number", pa.int64()), ("line_number", pa.int64()),
                     ("fields", pa.int32()), ("fault", pa.string())])


def batch_of(name: Column | str) -> Column:
    """The batch an archive belongs to: the first six characters of its name."""
    return F.substring(F.col(name) if isinstance(name, str) else name, 1, 6)


# ---------------------------------------------------------------- member selection


def is_csv_candidate(path: Column) -> Column:
    """A trip CSV candidate: ends in '.csv' in any case, no '__MACOSX' segment, last segment not hidden."""
    segments = F.split(path, "/")
    return (
        F.lower(path).endswith(".csv")
        & ~F.array_contains(segments, "__MACOSX")
        & ~F.element_at(segments, -1).startswith(".")
    )


def select_csv_member(listing: DataFrame) -> DataFrame:
    """Per archive: the single CSV candidate, how many there are, and 'ok', 'no_csv' or 'several_csv'."""
    keys = listing.select(*KEYS).distinct()
    candidate = is_csv_candidate(F.col("member_path"))
    per_archive = keys.groupBy("archive_name").agg(
        F.count_if(candidate).cast("int").alias("candidates"),
        F.max(F.when(candidate, F.col("member_path"))).alias("_candidate"),
    )
    return per_archive.select(
        "archive_name",
        F.when(F.col("candidates") == 1, F.col("_candidate")).alias("csv_member"),
        "candidates",
        F.when(F.col("candidates") == 1, F.lit("ok"))
        .when(F.col("candidates") == 0, F.lit("no_csv"))
        .otherwise(F.lit("several_csv"))
        .alias("status"),
    )


def csv_member_bodies(listing: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """The body of each archive's selected CSV member, as often as the listing has it.

    A member listed twice stays twice here, because dropping copies would shuffle whole
    bodies; :func:`record_pieces` and what reads its pieces take each record once.
    """
    selection = stage(select_csv_member(listing), "selection") if selection is None else selection
    chosen = selection.where(F.col("status") == "ok").select("archive_name", F.col("csv_member").alias("member_path"))
    return listing.join(chosen, KEYS, "left_semi").select(*KEYS, "body")


# ---------------------------------------------------------------- decoding


@dataclass
class Records:
    """Where the records and fields of some CSV bytes begin and end, and which bytes are text.

    The bytes start outside quotes. A double quote opens or closes quoting wherever it
    stands; inside quotes a doubled one is text, as are commas and line breaks. An
    unquoted LF or CR LF ends a record, and a final one starts none.
    """

    data: np.ndarray
    starts: np.ndarray  # of every field
    ends: np.ndarray
    last: np.ndarray  # places, among the fields, of the last of each record
    text: np.ndarray  # whether a byte is part of a value
    open: bool  # whether quoting is still open at the end

    @staticmethod
    def find(content: bytes) -> Records:
        data = np.frombuffer(content, np.uint8)
        quote = data == 34
        inside = (np.cumsum(quote, dtype=np.uint8) & 1).astype(bool)
        line_end = (data == 10) & ~inside
        ends = np.flatnonzero(line_end | ((data == 44) & ~inside))
        if len(data) and not line_end[-1]:
            ends = np.append(ends, len(data))
        starts = np.append(0, ends[:-1] + 1)[:len(ends)]
        last = np.flatnonzero(np.append(line_end, True)[ends])
        text = ~quote
        text[1:] |= quote[1:] & quote[:-1] & inside[1:]
        text[ends[ends < len(data)]] = False
        before = ends[last]
        before = before[(before > starts[last]) & (before < len(data))]
        returns = before[data[before - 1] == 13] - 1
        text[returns] = False
        ends = ends.copy()
        ends[np.searchsorted(ends, returns + 1)] -= 1
        return Records(data, starts, ends, last, text, bool(len(data) and inside[-1]))

    def n_fields(self) -> np.ndarray:
        return np.diff(np.append(-1, self.last))

    def fields(self, header: bool) -> pa.Array:
        """The values of each record: an empty field is NULL, and ``""`` or an empty name in a header is ''."""
        kept = np.append(0, np.cumsum(self.text, dtype=np.int32)).astype(np.int32)
        there = self.ends > self.starts
        if header and len(self.last):
            there[:self.last[0] + 1] = True
        buffers = [np.packbits(there, bitorder="little"), np.append(kept[self.starts], kept[-1]).astype(np.int32), self.data[self.text]]
        values = pa.Array.from_buffers(pa.string(), len(there), [pa.py_buffer(np.ascontiguousarray(b)) for b in buffers])
        values.validate(full=True)  # refuses text that is not UTF-8
        return pa.ListArray.from_arrays(pa.array(np.append(0, self.last + 1), pa.int32()), values)


def _blocks(bodies: DataFrame) -> DataFrame:
    """Each body in blocks of ``PIECE_BYTES``, in order; an empty body has one empty block."""
    last = F.greatest(F.ceil(F.length("body") / F.lit(PIECE_BYTES)).cast("int") - 1, F.lit(0))
    numbered = bodies.select(*KEYS, "body", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("block"))
    return numbered.select(*KEYS, "block", (F.col("block") == F.col("last")).alias("is_last"),
                           F.substring("body", F.col("block") * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("content"))


def _cut(header_only: bool):
    """Cut the blocks of each body into pieces of whole records, and say where each piece starts."""
    def cut(batches):
        for block in _each_row(batches):
            content, at_end = block["content"], block["is_last"]
            if block["block"] == 0:
                held, inside, record, line, width = [], 0, 0, 1, None
            elif header_only and width is not None:
                continue
            data = np.frombuffer(content, np.uint8)
            quotes, line_ends = np.flatnonzero(data == 34), np.flatnonzero(data == 10)
            line_ends = line_ends[(np.searchsorted(quotes, line_ends) + inside) % 2 == 0]
            inside = (inside + len(quotes)) % 2
            if not len(line_ends) and not at_end:  # a record longer than a block
                held.append(content)
                continue
            if width is None:
                header = b"".join([*held, content[:line_ends[0] + 1] if len(line_ends) else content])
                width = int(Records.find(header).n_fields()[:1].sum())
                if header_only:
                    yield _piece(block, 0, 1, width, header)
                    continue
            stop = len(content) if at_end else int(line_ends[-1]) + 1
            piece = b"".join([*held, content[:stop]])
            yield _piece(block, record, line, width, piece)
            record, line, held = record + len(line_ends), line + piece.count(b"\n"), [content[stop:]]

    return cut


def _piece(block: dict, record: int, line: int, width: int, content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {**{c: [block[c]] for c in KEYS}, "first_record": [record], "first_line": [line], "header_fields": [width],
         "content": [content]}, schema=_PIECES)


def _each_row(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _each_piece(batches):
    """The pieces of a task without copies; all copies of a piece are in the same task."""
    seen = set()
    for piece in _each_row(batches):
        key = (*(piece[c] for c in KEYS), piece["first_record"])
        if key not in seen:
            seen.add(key)
            yield piece


def _decode(batches):
    for piece in _each_piece(batches):
        found = Records.find(piece["content"])
        n_fields, fields = found.n_fields(), found.fields(piece["first_record"] == 0)
        if piece["first_record"] == 0 and not len(fields):  # an empty file has an empty header
            n_fields, fields = np.zeros(1, np.int64), pa.array([[]], pa.list_(pa.string()))
        if found.open:
            n_fields[-1] = -1  # quoting never ends: no header matches
        for start in range(0, len(fields), DECODE_BATCH_RECORDS):
            part = fields[start:start + DECODE_BATCH_RECORDS]
            numbers = np.arange(start, start + len(part))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(piece[c], pa.string()), len(part)) for c in KEYS]
                + [pa.array(numbers + piece["first_record"], pa.int64()), pa.array(n_fields[numbers], pa.int32()),
                   pa.array(np.full(len(part), piece["header_fields"]), pa.int32()), part], schema=_ARROW_SCHEMA)


def _faults(batches):
    for piece in _each_piece(batches):
        found = Records.find(piece["content"])
        n_fields, data = found.n_fields(), piece["content"]
        starts = found.starts[np.append(0, found.last[:-1] + 1)[:len(found.last)]] if len(found.last) else found.last
        fault = np.where(n_fields != piece["header_fields"], "ragged_record", "").astype(object)
        try:
            data.decode("utf-8")
        except UnicodeDecodeError:
            for i, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(data)))):
                if data[a:b].decode("utf-8", "ignore").encode("utf-8") != data[a:b]:
                    fault[i] = "not_utf8"
        if found.open:
            fault[-1] = "unclosed_quote"
        at = np.flatnonzero(fault != "")
        lines = np.searchsorted(np.flatnonzero(found.data == 10), starts[at]) + piece["first_line"]
        yield pa.RecordBatch.from_pydict({
            "archive_name": [piece["archive_name"]] * len(at), "record_number": at + piece["first_record"], "line_number": lines,
            "fields": n_fields[at].astype(np.int32), "fault": fault[at].tolist()}, schema=_FAULTS)


def record_pieces(bodies: DataFrame, header_only: bool = False) -> DataFrame:
    """The members' bytes in pieces of whole records, dealt out so that several tasks can share one file.

    Copies of a piece, from a member listed twice, come to the same task.
    """
    return _blocks(bodies).mapInArrow(_cut(header_only), _PIECE_SCHEMA).repartition(*KEYS, "first_record")


def decode_records(bodies: DataFrame, header_only: bool = False) -> DataFrame:
    """CSV records of each member: record 0 is the header; an unquoted empty field is NULL, ``""`` is ''.

    Comma separator, double-quote quoting with doubled quotes, quoted commas
    and line breaks kept as text, LF or CR LF line ends; a final line end is not
    an empty record. Each row carries its own field count and the header's, so
    a ragged record is a plain filter. A record whose quotes never close counts -1
    fields. Bodies must be UTF-8.
    """
    return record_pieces(bodies, header_only).mapInArrow(_decode, RECORD_SCHEMA)


def file_faults(listing: DataFrame) -> DataFrame:
    """Every record that makes a delivered CSV unreadable: its number from 0, its first line from 1, fields and fault.

    The first fault that applies: ``unclosed_quote``, ``not_utf8`` or ``ragged_record``.
    """
    schema = "archive_name string, record_number bigint, line_number bigint, fields int, fault string"
    return record_pieces(csv_member_bodies(listing)).mapInArrow(_faults, schema)


def decode_deliveries(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Select each archive's CSV member and decode it once: returns the selection and the records.

    The records are stored as Parquet in the shared job folder, so the
    ragged-record check, the header audit and the landing all read one decoded
    copy instead of parsing the bodies again.
    """
    selection = stage(select_csv_member(listing), "selection")
    return selection, stage(decode_records(csv_member_bodies(listing, selection)), "decoded")


def header_records(bodies: DataFrame) -> DataFrame:
    """Only the header record of each member (the rest of the text is not parsed)."""
    return decode_records(bodies, header_only=True).where(F.col("record_no") == 0)


# ---------------------------------------------------------------- header audit


def normalize_headers(headers: DataFrame) -> DataFrame:
    """One row per archive and header field: its 1-based position, the raw name and its slug."""
    return headers.select("archive_name", F.posexplode("fields").alias("_pos", "raw_name")).select(
        "archive_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        slug("raw_name").alias("column_name"),
    )


def header_drift(headers: DataFrame) -> DataFrame:
    """Per archive: landing columns missing from the header, extra names, repeated names, and whether all are empty.

    The arrays hold distinct names sorted by code point. Header order never
    matters; ``source_month`` is neither required nor expected.
    """
    landing = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    names = slug_array("fields")
    with_names = headers.select("archive_name", names.alias("_names"))
    repeated = F.array_distinct(F.filter("_names", lambda x: F.size(F.filter("_names", lambda y: y == x)) > 1))
    drift = with_names.select(
        "archive_name",
        F.array_sort(F.array_except(landing, F.col("_names"))).alias("missing"),
        F.array_sort(F.array_except(F.col("_names"), landing)).alias("extra"),
        F.array_sort(repeated).alias("repeated"),
    )
    return drift.withColumn(
        "matches", (F.size("missing") == 0) & (F.size("extra") == 0) & (F.size("repeated") == 0)
    )


# ---------------------------------------------------------------- refusals and landing


def refused_archives(
    listing: DataFrame,
    records: DataFrame | None = None,
    selection: DataFrame | None = None,
    allow_missing_columns: bool = False,
) -> DataFrame:
    """Every archive that cannot be landed, with the first reason: no_csv, several_csv, ragged_record, header_mismatch.

    ``allow_missing_columns`` accepts a header that lacks some landing columns
    (they land as NULL) while extra or repeated names, or a header without any
    landing column, still refuse the archive.
    Header-only files are not refused; values are not validated here.
    """
    if records is None or selection is None:
        selection, records = decode_deliveries(listing)
    ragged = (
        records.where((F.col("record_no") > 0) & (F.col("n_fields") != F.col("header_fields")))
        .select("archive_name")
        .distinct()
        .withColumn("_ragged", F.lit(True))
    )
    drift = header_drift(records.where(F.col("record_no") == 0))
    bad_header = (F.size("extra") > 0) | (F.size("repeated") > 0)
    if allow_missing_columns:
        # Missing columns land as NULL, but a file without any landing column (an empty header) is refused.
        bad_header = bad_header | (F.size("missing") == len(SOURCE_COLUMNS))
    else:
        bad_header = bad_header | (F.size("missing") > 0)
    mismatched = drift.where(bad_header).select("archive_name").withColumn("_mismatch", F.lit(True))
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("_ragged"), F.lit("ragged_record"))
        .when(F.col("_mismatch"), F.lit("header_mismatch"))
    )
    return (
        selection.join(ragged, "archive_name", "left")
        .join(mismatched, "archive_name", "left")
        .select("archive_name", batch_of("archive_name").alias("source_month"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def landable_archives(selection: DataFrame, refused: DataFrame) -> DataFrame:
    """Archives with one CSV member that no rule refuses."""
    return (
        selection.where(F.col("status") == "ok")
        .join(refused.select("archive_name"), "archive_name", "left_anti")
        .select("archive_name")
    )


def align_records(records: DataFrame, landable: DataFrame) -> DataFrame:
    """Data records of the landable archives as all-text landing rows, matched to columns by header slug.

    Each archive's header is turned into one position per landing column
    (0 when absent, which lands NULL), and the records join that one row per
    archive. It is stored first, so Spark knows its size when it plans the join, and
    broadcasts it if it is small instead of gathering each archive's records in one task.
    """
    headers = records.where(F.col("record_no") == 0).join(landable, "archive_name", "left_semi")
    names = slug_array("fields")
    layout = headers.select("archive_name", names.alias("_names")).select(
        "archive_name", *[F.array_position("_names", c).cast("int").alias(f"_pos_{c}") for c in SOURCE_COLUMNS]
    )
    data = records.where(F.col("record_no") > 0).join(stage(layout, "layouts"), "archive_name", "inner")
    return data.select(
        "archive_name",
        batch_of("archive_name").alias("source_month"),
        *[
            F.when(F.col(f"_pos_{c}") > 0, F.element_at("fields", F.col(f"_pos_{c}"))).alias(c)
            for c in SOURCE_COLUMNS
        ],
    )


def parse_trip_files(listing: DataFrame, allow_missing_columns: bool = False) -> DataFrame:
    """Every landable CSV member read into all-text landing rows, tagged with archive and batch."""
    selection, records = decode_deliveries(listing)
    refused = refused_archives(listing, records, selection, allow_missing_columns)
    return align_records(records, landable_archives(selection, refused))


def delivery_inventory(listing: DataFrame) -> DataFrame:
    """Per delivered month: archives received, accepted and refused, and the records accepted ones hold."""
    selection, records = decode_deliveries(listing)
    refused = refused_archives(listing, records, selection)
    landed = align_records(records, landable_archives(selection, refused))
    per_archive = (
        listing.select("archive_name")
        .distinct()
        .join(refused.select("archive_name", F.lit(True).alias("_refused")), "archive_name", "left")
        .join(landed.groupBy("archive_name").agg(F.count(F.lit(1)).alias("_records")), "archive_name", "left")
    )
    return (
        per_archive.groupBy(batch_of("archive_name").alias("source_month"))
        .agg(
            F.count(F.lit(1)).alias("archives"),
            F.count_if(F.col("_refused").isNull()).alias("accepted"),
            F.count_if(F.col("_refused")).alias("refused"),
            F.coalesce(F.sum("_records"), F.lit(0)).cast("long").alias("records"),
        )
        .select("source_month", "archives", "accepted", "refused", "records")
    )


def unparsable_times(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every non-empty start or end time text that is not a valid trip timestamp, landed or delivered.

    Valid is exactly 'YYYY-MM-DD HH:MM:SS' with an optional '.' and 1 to 6
    digits, naming a real date and a time of day; nothing is trimmed.
    """
    rows = raw.select(F.lit(None).cast("string").alias("archive_name"), *RAW_COLUMNS).unionByName(
        parsed.select("archive_name", *RAW_COLUMNS)
    )
    times = F.array(
        F.struct(F.lit("started_at").alias("column_name"), F.col("started_at").alias("value")),
        F.struct(F.lit("ended_at").alias("column_name"), F.col("ended_at").alias("value")),
    )
    return (
        rows.select("archive_name", "source_month", "ride_id", F.inline(times))
        .where(F.col("value").isNotNull() & (F.col("value") != "") & ~is_valid_time_text(F.col("value")))
    )


def month_load_changes(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Every ride that loading the delivered months would add to, remove from or change in the landing table.

    Only months whose archives would all be accepted are compared. Rows count as
    often as they occur, all columns are compared as text, and rides without an id
    form one ride per month. Equal rows are counted together on both sides first,
    so the comparison is exact and needs no join of the two sides.
    """
    selection, records = decode_deliveries(listing)
    refused = stage(refused_archives(listing, records, selection, allow_missing_columns=True), "refused")
    months = listing.select(batch_of("archive_name").alias("source_month")).distinct()
    months = months.where(F.col("source_month").rlike(MONTH_TEXT_PATTERN)).join(refused, "source_month", "left_anti")
    months = F.broadcast(months)  # calendar months; a shuffle by month would give each one's rows to one task
    delivered = align_records(records, landable_archives(selection, refused))
    sides = landed.select(*RAW_COLUMNS, F.lit(1).alias("landed"), F.lit(0).alias("delivered")).union(
        delivered.select(*RAW_COLUMNS, F.lit(0), F.lit(1)))
    rows = sides.join(months, "source_month", "left_semi").groupBy(*RAW_COLUMNS).agg(
        F.sum("landed").alias("landed"), F.sum("delivered").alias("delivered"))
    rides = rows.groupBy("source_month", "ride_id").agg(
        F.sum("landed").alias("landed_rows"), F.sum("delivered").alias("delivered_rows"),
        F.bool_or(F.col("landed") != F.col("delivered")).alias("differs"))
    change = F.when(F.col("landed_rows") == 0, "added").when(F.col("delivered_rows") == 0, "removed").otherwise("changed")
    return rides.where("differs").select("source_month", "ride_id", change.alias("change"), "landed_rows", "delivered_rows")
