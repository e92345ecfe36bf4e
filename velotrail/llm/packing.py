"""Pack tokenised documents into sequences of a fixed length, by patterns of lengths.

Everything is planned on the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are:

1. enumerate the patterns of up to three documents that fill a sequence, on a
   grid of 128 length classes;
2. fit how often to repeat each pattern by non-negative least squares against
   the histogram, and round down;
3. give each repeated pattern real lengths, as long as they fill the sequence
   to the last token;
4. pack what is left by best fit, longest first, into gaps and new sequences.

The plan lists runs of equal pieces and where they go. The tasks that tokenise
number their own pieces of each length, counts of the tasks before are added, and
every piece looks up its place by its number. Token ids take no part in this: they
join their places last. No document passes the driver.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrail.llm.shared import small_batches
from velotrail.llm.vocabulary import word_encoder
from velotrail.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID = 128
#: What names a piece while it is packed: its task, its length, and its number among the task's pieces of that length.
KEY = ["task", "length", "nth"]


def _count_up(length: pd.Series, seen: np.ndarray) -> pd.Series:
    """Number pieces within their length, going on from ``seen``, which is brought up to date."""
    nth = seen[length.to_numpy(np.int64)] + length.groupby(length).cumcount()
    seen += np.bincount(length.to_numpy(np.int64), minlength=len(seen))
    return nth


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                    keep_ids: bool = False) -> DataFrame:
    """Encode each document, append ``end_id``, and cut it if it is longer than ``capacity``.

    Of a cut document only the first piece may be shorter than ``capacity``.
    Returns ``doc_id, piece, start, length, ids_crc32``, the piece's ``task`` and ``nth``
    there and, with ``keep_ids``, the ids as packed little-endian unsigned 32-bit integers.
    The numbers depend on the order of rows, so store the table before reading it twice. A
    null text is empty and gives one piece holding the end id; other columns are ignored.
    """
    encoder = word_encoder(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, ids in zip(batch["doc_id"], encoder().encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    part = ids[stop - capacity if piece else 0:stop]
                    rows.append((doc_id, piece, stop - len(part), len(part), zlib.crc32(part), part.tobytes() if keep_ids else None))
                    held += 4 * len(part)
                if held > 4_000_000:
                    yield frame(rows, seen)
                    rows, held = [], 0
            yield frame(rows, seen)

    def frame(rows: list[tuple], seen: np.ndarray) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
        out["doc_id"] = out["doc_id"].astype("Int64")
        out.insert(5, "task", TaskContext.get().partitionId())
        out.insert(6, "nth", _count_up(out["length"].astype("int64"), seen))
        return out if keep_ids else out.drop(columns="ids")

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(cut, schema)


def number_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``task`` and ``nth`` to pieces from elsewhere, and store them."""

    @F.pandas_udf("task int, nth bigint")
    def number(lengths: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(capacity + 1, np.int64)
        for length in lengths:
            yield pd.DataFrame({"task": TaskContext.get().partitionId(), "nth": _count_up(length, seen)})

    rows = pieces.drop("task", "nth").withColumn("number", number.asNondeterministic()(F.col("length").cast("bigint")))
    return stage(rows.select("*", "number.*").drop("number"), "pieces")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its gapless ``offset`` there.

    ``pieces`` is a stored table with a ``length`` from 1 to ``capacity`` and the
    numbers of :func:`number_pieces`; its other columns stay. An empty table stays
    empty. Equal rows get places of their own.
    """
    counts = stage(pieces.groupBy("length", "task").count(), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["n"]
    sent = pieces.sparkSession.sparkContext.broadcast(plan(histogram, capacity))

    @F.pandas_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = sent.value
        at = np.searchsorted(runs["key"], (length.to_numpy() << 44) + number.to_numpy(), "right") - 1
        ahead = number.to_numpy() - (runs["key"][at] & ((1 << 44) - 1))
        return pd.DataFrame({"sequence_id": runs["sequence"][at] + ahead, "offset": runs["offset"][at]})

    # A piece's number among all of its length: those of earlier tasks come first.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "task", "nth")]
    light = pieces.select(*dict.fromkeys([*KEY, *(c for c in kept if c != "ids")])).join(firsts, ["task", "length"])
    placed = light.withColumn("place", place("length", F.col("nth") + F.col("first")))
    if "ids" in kept:
        placed = pieces.select(*KEY, "ids").join(placed, KEY)
    return placed.select(*kept, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack whole documents: one row per piece with its place."""
    with small_batches(docs.sparkSession):
        pieces = stage(tokenize_pieces(docs, tokenizer_file, capacity, keep_ids=keep_ids), "pieces")
    return pack(pieces, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences: ``sequence_id``, its ``ids`` and the ``doc_ids`` in order.

    Needs pieces packed with their ids. A group is one sequence, so it holds at
    most ``capacity`` tokens.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda whole, ids: F.concat(whole, ids)).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"))


def plan(histogram: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Places for all pieces of a histogram (index: length, value: how many).

    Returns runs sorted by ``key`` (length << 44 | number of the run's first
    piece): the run's pieces go, one each, to ``sequence`` and the following
    sequences, all at ``offset``.
    """
    left = histogram.astype(np.int64).copy()
    used = np.zeros_like(left)
    runs: list[tuple[int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # free room: (first sequence, how many)
    total = 0

    def put(length: int, first: int, count: int, offset: int) -> None:
        runs.append(((length << 44) + int(used[length]), first, offset))
        used[length] += count
        left[length] -= count

    for pattern, repeats in fit_patterns(left, capacity):
        while repeats > 0:
            lengths = _real_lengths(left, pattern, capacity)
            if lengths is None or sum(lengths) < capacity:
                break  # best fit may do better with these
            count = min([repeats, *(int(left[n]) // lengths.count(n) for n in lengths)])
            offset = 0
            for n in lengths:
                put(n, total, count, offset)
                offset += n
            total, repeats = total + count, repeats - count

    room = np.array([bool(g) for g in gaps])
    for n in range(capacity, 0, -1):
        while left[n] > 0:
            fits = n + int(np.argmax(room[n:]))
            if room[fits]:
                first, count = gaps[fits].pop()
                taken = min(count, int(left[n]))
                if taken < count:
                    gaps[fits].append((first + taken, count - taken))
                put(n, first, taken, capacity - fits)
                room[fits] = bool(gaps[fits])
            else:
                each = capacity // n
                taken = max(1, int(left[n]) // each)
                each = min(each, int(left[n]))
                first, total, fits = total, total + taken, capacity - (each - 1) * n
                for k in range(each):
                    put(n, first, taken, k * n)
            gaps[fits - n].append((first, taken))
            room[fits - n] = True
    runs.sort()
    key, sequence, offset = (np.array([r[i] for r in runs], np.int64) for i in range(3))
    return {"key": key, "sequence": sequence, "offset": offset}


def _real_lengths(left: np.ndarray, pattern: tuple[int, ...], capacity: int) -> list[int] | None:
    """The longest pieces left for a pattern of classes; the last may be any that fits best."""
    lengths: list[int] = []
    for i, cell in enumerate(pattern):
        low, high = (cell - 1) * capacity // GRID + 1, cell * capacity // GRID
        if i and i == len(pattern) - 1:
            low, high = 1, capacity - sum(lengths)
        there = left[low:high + 1].copy()
        for n in lengths:
            if low <= n <= high:
                there[n - low] -= 1
        found = np.flatnonzero(there > 0)
        if not len(found):
            return None
        lengths.append(low + int(found[-1]))
    return lengths


def fit_patterns(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of one to three length classes that fill a sequence, and how often to repeat each."""
    classes = -(-np.arange(capacity + 1) * GRID // capacity)
    wanted = np.bincount(classes, histogram, GRID + 1)[1:]
    patterns = [(GRID,)] + [(a, GRID - a) for a in range(GRID - 1, GRID // 2 - 1, -1)]
    patterns += [(a, b, GRID - a - b) for a in range(GRID - 2, 0, -1) for b in range(min(a, GRID - a - 1), 0, -1) if GRID - a - b <= b]
    matrix = np.zeros((GRID, len(patterns)))
    for j, pattern in enumerate(patterns):
        for cell in pattern:
            matrix[cell - 1, j] += 1
    weight = np.sqrt(np.arange(1, GRID + 1) / GRID)  # a long piece left over costs more than a short one
    counts = np.floor(nnls(matrix * weight[:, None], wanted * weight) + 1e-6).astype(np.int64)
    return [(patterns[j], int(counts[j])) for j in np.flatnonzero(counts)]


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Non-negative least squares by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= tolerance:
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            chosen = a[:, active]
            trial[active] = np.linalg.solve(chosen.T @ chosen + 1e-10 * np.eye(chosen.shape[1]), chosen.T @ b)
            below = active & (trial <= 0)
            if not below.any():
                x = trial
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x = x + step * (trial - x)
            active &= x > tolerance * 1e-3
            x[~active] = 0
            if not active.any():
                break
    return x
