"""Encoding, packing and record files, against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from velotrail.llm import byte_pairs, packing, records, shared


def test_segments_cut_where_no_match_crosses():
    draw = np.random.default_rng(3)
    parts = ["a", "b", " ", "\n", " ", "\t", "'s", "é", "1", "!", " ", "word", "中文", "。", "́", "'"]
    for _ in range(300):
        text = "".join(draw.choice(parts, 60))
        cut = list(shared.segments(text, 7))
        assert "".join(cut) == text
        assert [m for part in cut for m in regex.findall(byte_pairs.PATTERN, part)] == regex.findall(byte_pairs.PATTERN, text)


def test_equal_lengths_of_several_tasks_get_places_of_their_own(spark):
    pieces = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.when(F.col("id") % 3 == 0, 7).otherwise(500).cast("long").alias("length"))
    places = packing.pack(packing.number_pieces(pieces.repartition(7), 1024), 1024).select("sequence_id", "offset").collect()
    assert len(set(places)) == 2000


def test_record_checksum_matches_the_published_value_and_finds_damage():
    assert records.crc32c([b"123456789", b""]).tolist() == [0xE3069283, 0]
    draw = np.random.default_rng(0)
    payloads = [draw.bytes(n) for n in (0, 1, 4, 511, 512, 513, 40_000)]
    data = records.frame(payloads)
    assert [p for batch in records.frames(pa.BufferReader(data)) for p in batch] == payloads
    for at in (3, 9, len(data) - 30_000, len(data) - 1):
        damaged = bytearray(data)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            list(records.frames(pa.BufferReader(bytes(damaged))))
    with pytest.raises(ValueError):
        list(records.frames(pa.BufferReader(data[:-5])))
