"""Byte-level BPE encoding and decoding by a local rank file.

Ids travel as packed binary, little-endian unsigned 32-bit integers, which is
four times smaller to move than Spark arrays of longs and can be hashed, cut
and written without leaving the JVM. ``n_ids`` counts them.

A null text is encoded like an empty one: no ids. Very long texts are encoded
in segments cut where no match of the split pattern can cross, so the ids are
those of the whole text. Any text that is valid UTF-8 decodes to its own bytes.
"""

from __future__ import annotations

import base64
import re
import sys
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from velotrail.llm.shared import SPACES, process_cache, read_bytes, segments

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_ALL_SPACE = re.compile(f"[{SPACES}]+")


class RankCodec:
    """Encodes text to packed ids and decodes them, by the ranks of one file."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        ids: list[int] = []
        for part in segments(text or ""):
            # The pattern's look-ahead overflows its stack on a giant run of white space, which is one match anyway.
            giant = len(part) >= 90_000 and _ALL_SPACE.fullmatch(part)
            ids += self.encoding._encode_single_piece(part) if giant else self.encoding.encode_ordinary(part)
        return np.array(ids, "<u4").tobytes()

    def decode(self, packed: bytes | None) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(packed or b"", "<u4").tolist())


def codec_functions(spark: SparkSession, rank_file: str) -> tuple[Callable[..., Column], Callable[..., Column]]:
    """Column functions ``(encode, decode)`` for one rank file.

    The driver reads the file, under a megabyte, and broadcasts it, so
    executors need no copy. Each Python worker builds the codec once.
    """
    ranks = read_bytes(rank_file)
    name, sent = ("ranks", zlib.crc32(ranks), len(ranks)), spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = process_cache(name, lambda: RankCodec(sent.value))
        return texts.map(codec.encode)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        codec = process_cache(name, lambda: RankCodec(sent.value))
        return packed.map(codec.decode)

    return encode, decode


def n_ids(packed: Column) -> Column:
    """How many ids a packed column holds."""
    return F.shiftright(F.octet_length(packed).cast("long"), 2)
