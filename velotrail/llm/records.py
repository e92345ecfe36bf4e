"""Token-id files: length-delimited binary records with an offset index.

A record file is a run of frames, each

    length (8 bytes) | masked CRC-32C of the length (4) | payload | masked CRC-32C of the payload (4)

with little-endian numbers, the framing that common training loaders read. A
payload holds a flag byte (bytes per id, 2 or 4, plus 128 if the document has
no id), the document id (8 bytes) and the token ids. Beside each file lies an
index of one 8-byte frame offset per record, so a shuffled read can seek.

Tasks write under names of their own, and the returned manifest lists the files
that count. A file of a lost or repeated task is never listed and never read.
Folders may be on any store that ``pyarrow.fs`` opens by URI.
"""

from __future__ import annotations

import struct
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.llm.shared import process_cache
from velotrail.llm.vocabulary import word_encoder
from velotrail.session import new_work_dir, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEAD = "<Bq"  # flags and document id
_BLOCK = 512  # bytes that one lane of the checksum covers
_BATCH = 8_000_000  # bytes framed or read at once
MANIFEST = "shard int, file string, index_file string, records bigint, tokens bigint"


def write_records(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode documents, append ``end_id``, and write them in ascending ``doc_id`` order.

    Documents are dealt to shards by ranges of ``doc_id``, nulls first, and each
    task streams its shard to one file. Returns the stored manifest, one row per
    file. A null text is written like an empty one; an empty table writes no file.
    """
    encoder = word_encoder(docs.sparkSession, tokenizer_file)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = fs.FileSystem.from_uri(folder)
        shard, records, tokens, size = TaskContext.get().partitionId(), 0, 0, 0
        name = f"{at}/shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        out = index = None
        for batch in batches:
            payloads: list[bytes] = []
            held = 0
            last = len(batch) - 1
            for i, (doc_id, ids) in enumerate(zip(batch["doc_id"], encoder().encode(batch["text"]))):
                payloads.append(payload(doc_id, np.append(ids, np.uint32(end_id)), encoder().size))
                held, tokens = held + len(payloads[-1]), tokens + len(ids) + 1
                if held < _BATCH and i < last:
                    continue
                if out is None:
                    store.create_dir(at, recursive=True)
                    out, index = store.open_output_stream(f"{name}.records"), store.open_output_stream(f"{name}.index")
                framed = frame(payloads)
                index.write((size + np.cumsum([0, *(len(p) + 16 for p in payloads[:-1])])).astype("<u8").tobytes())
                out.write(framed)
                size, records, payloads, held = size + len(framed), records + len(payloads), [], 0
        if out is not None:
            out.close()
            index.close()
            yield pd.DataFrame([(shard, f"{name}.records", f"{name}.index", records, tokens)],
                               columns=["shard", "file", "index_file", "records", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
    return stage(ordered.sortWithinPartitions("doc_id").mapInPandas(write, MANIFEST), "records-manifest")


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed files, checksums verified.

    Returns ``shard, position, doc_id, start, ids``: ``start`` counts the tokens
    of all records before it, in this and earlier shards, and ``ids`` are packed
    little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.itertuples():
                position, start = 0, int(file.base)
                for payloads in frames(store.open_input_stream(file.file)):
                    rows = []
                    for data in payloads:
                        doc_id, ids = parse(data)
                        rows.append((file.shard, position, doc_id, start, ids.astype("<u4").tobytes()))
                        position, start = position + 1, start + len(ids)
                    yield _rows(rows)

    # One file per task: files are as large as tasks should be. A given number of tasks is not merged.
    return files.repartitionByRange(max(1, manifest.count()), "shard").mapInPandas(read, "shard int, position bigint, doc_id bigint, start bigint, ids binary")


def read_shuffled(manifest: DataFrame, folder: str, seed: int, readers: int) -> DataFrame:
    """All records in a random order that ``seed`` fixes, by seeking with the offset index.

    Each of ``readers`` tasks takes a random share of the records of all files.
    Returns ``reader, turn, doc_id, ids``.
    """
    def offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.itertuples():
                with store.open_input_stream(file.index_file) as index:
                    while data := index.read(8 * 100_000):
                        yield pd.DataFrame({"file": file.file, "at": np.frombuffer(data, "<u8").astype(np.int64)})

    def seek(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        opened: dict[str, pa.NativeFile] = {}
        turn = 0
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for reader, name, at in zip(batch["reader"], batch["file"], batch["at"]):
                if name not in opened:
                    if len(opened) == 64:
                        opened.pop(next(iter(opened))).close()
                    opened[name] = store.open_input_file(name)
                opened[name].seek(at)
                head = opened[name].read(12)
                data = head + opened[name].read(int.from_bytes(head[:8], "little") + 4)
                doc_id, ids = parse(next(frames(pa.BufferReader(data)))[0])
                rows.append((reader, turn, doc_id, ids.astype("<u4").tobytes()))
                turn, held = turn + 1, held + len(data)
                if held >= _BATCH:
                    yield _rows(rows, ("reader", "turn", "doc_id", "ids"))
                    rows, held = [], 0
            yield _rows(rows, ("reader", "turn", "doc_id", "ids"))

    entries = manifest.select("file", "index_file").mapInPandas(offsets, "file string, at bigint")
    drawn = F.xxhash64(F.lit(seed), "file", "at")
    dealt = entries.withColumn("reader", F.pmod(drawn, F.lit(readers)).cast("int")).withColumn("drawn", drawn)
    return dealt.repartition(readers, "reader").sortWithinPartitions("reader", "drawn").mapInPandas(
        seek, "reader int, turn bigint, doc_id bigint, ids binary")


def record_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents to record files under the shared folder and read them back."""
    folder = new_work_dir(docs.sparkSession, "records")
    return read_records(write_records(docs, tokenizer_file, folder), folder)


def _rows(rows: list[tuple], names=("shard", "position", "doc_id", "start", "ids")) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=list(names))
    out["doc_id"] = out["doc_id"].astype("Int64")
    return out


def payload(doc_id: int | None, ids: np.ndarray, vocabulary_size: int) -> bytes:
    """One document's bytes; ids take two bytes when the vocabulary allows it."""
    width, missing = (2 if vocabulary_size <= 65_536 else 4), pd.isna(doc_id)
    return struct.pack(_HEAD, width | (128 if missing else 0), 0 if missing else int(doc_id)) + ids.astype(f"<u{width}").tobytes()


def parse(data: bytes) -> tuple[int | None, np.ndarray]:
    """The document id and token ids of a payload."""
    flags, doc_id = struct.unpack_from(_HEAD, data)
    return None if flags & 128 else doc_id, np.frombuffer(data, f"<u{flags & 127}", offset=9)


def frame(payloads: list[bytes]) -> bytes:
    """Frame payloads with their lengths and masked checksums."""
    heads = [struct.pack("<Q", len(p)) for p in payloads]
    sums = mask(crc32c(heads + payloads)).astype("<u4").tobytes()
    n = 4 * len(payloads)
    return b"".join(part for i, p in enumerate(payloads) for part in (heads[i], sums[4 * i:4 * i + 4], p, sums[n + 4 * i:n + 4 * i + 4]))


def frames(stream) -> Iterator[list[bytes]]:
    """Read frames in batches and check them; a damaged or cut-off file raises ``ValueError``."""
    rest = b""
    with stream:
        while True:
            more = stream.read(_BATCH)
            data, at, heads, payloads, sums = rest + more, 0, [], [], []
            while at + 12 <= len(data):
                end = at + 16 + int.from_bytes(data[at:at + 8], "little")
                if not payloads and mask(crc32c([data[at:at + 8]]))[0] != int.from_bytes(data[at + 8:at + 12], "little"):
                    raise ValueError("a record's length does not match its checksum")
                if end > len(data):
                    break
                heads.append(data[at:at + 8])
                payloads.append(data[at + 12:end - 4])
                sums.append((data[at + 8:at + 12], data[end - 4:end]))
                at = end
            rest = data[at:]
            if payloads:
                found = mask(crc32c(heads + payloads)).astype("<u4").tobytes()
                if found != b"".join(s[0] for s in sums) + b"".join(s[1] for s in sums):
                    raise ValueError("a record does not match its checksum")
                yield payloads
            if not more:
                if rest:
                    raise ValueError("the file ends inside a record")
                return


def mask(sums: np.ndarray) -> np.ndarray:
    """Rotate checksums and add a constant, so that checksums of checksums stay sound."""
    sums = sums.astype(np.uint32)
    return ((sums >> 15) | (sums << 17)) + np.uint32(0xA282EAD8)


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """CRC-32C of each 16-bit value, and tables that append 512, 1,024, 2,048, ... zero bytes."""
    state = np.arange(65_536, dtype=np.uint32)
    for _ in range(16):
        state = (state >> 1) ^ (np.uint32(0x82F63B78) * (state & 1))  # the polynomial, bits reversed
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(_BLOCK // 2):
        bits = state[bits & 0xFFFF] ^ (bits >> 16)
    shifts = []
    for _ in range(24):  # enough for payloads of 8 GB
        table = np.zeros((2, 65_536), np.uint32)
        for i in range(16):
            table[:, 1 << i:2 << i] = table[:, :1 << i] ^ bits[[i, 16 + i], None]
        shifts.append(table)
        bits = table[0, bits & 0xFFFF] ^ table[1, bits >> 16]
    return state, shifts


def crc32c(parts: list[bytes]) -> np.ndarray:
    """CRC-32C of each part, computed over all parts at once.

    Leading zero bytes do not change a checksum that starts from zero, so each
    part is padded in front to whole blocks. All blocks then run side by side,
    and each block's result moves up by the number of blocks after it.
    """
    if not parts:
        return np.empty(0, np.uint32)
    step, shifts = process_cache(("crc32c",), _tables)
    sizes = np.array([len(p) for p in parts])
    blocks = np.maximum(1, -(-np.maximum(sizes, 4) // _BLOCK))
    ends = np.cumsum(blocks)
    data = np.zeros(int(ends[-1]) * _BLOCK, np.uint8)
    for part, end in zip(parts, (ends * _BLOCK).tolist()):
        data[end - len(part):end] = np.frombuffer(part, np.uint8)
    # Starting from all ones is the same as inverting the first four bytes.
    first = ends * _BLOCK - sizes
    for k in range(4):
        data[np.minimum(first + k, len(data) - 1)[sizes > k]] ^= 0xFF
    words = np.ascontiguousarray(data.view("<u2").reshape(-1, _BLOCK // 2).T)
    state = np.zeros(words.shape[1], np.uint32)
    for word in words:
        state = step[(state ^ word) & 0xFFFF] ^ (state >> 16)
    after = np.repeat(ends, blocks) - 1 - np.arange(int(ends[-1]))
    for k, table in enumerate(shifts):
        if not (after >> k).any():
            break
        moved = (after >> k) & 1 == 1
        state[moved] = table[0, state[moved] & 0xFFFF] ^ table[1, state[moved] >> 16]
    sums = np.bitwise_xor.reduceat(state, ends - blocks) ^ np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(sizes < 4):  # too short to hold the starting value
        value = 0xFFFFFFFF
        for byte in parts[i]:
            value ^= byte
            for _ in range(8):
                value = (value >> 1) ^ (0x82F63B78 * (value & 1))
        sums[i] = value ^ 0xFFFFFFFF
    return sums
