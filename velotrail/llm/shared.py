"""Small helpers shared by the text operators."""

from __future__ import annotations

import re
import sys
import types
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters with Unicode's White_Space property, as a character class body.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_LONG_RUN = 100_000
_GIANT_SPACE = re.compile(f"[{SPACES}]{{{_LONG_RUN},}}")
# A byte-level split pattern never matches across these places: a non-space
# followed by a space, and a letter followed by a digit or punctuation.
_BOUNDARY = regex.compile(rf"[^{SPACES}](?=[ \n])|\p{{L}}(?=[\p{{P}}\p{{N}}])")


def segments(text: str, size: int = _LONG_RUN) -> Iterator[str]:
    """Cut a long text where no match of the byte-level split pattern can cross.

    Encoding the segments one by one gives the ids of the whole text, with
    memory bounded by the segment. A run of at least 100,000 white-space
    characters becomes a segment of its own, without its last character when
    more text follows, because the pattern matches such a run in one piece.
    """
    if len(text) <= size:
        yield text
        return
    start = 0
    for run in _GIANT_SPACE.finditer(text):
        yield from _cut(text, start, run.start(), size)
        start = run.end() if run.end() == len(text) else run.end() - 1
        yield text[run.start():start]
    yield from _cut(text, start, len(text), size)


def _cut(text: str, start: int, end: int, size: int) -> Iterator[str]:
    while end - start > size:
        found = _BOUNDARY.search(text, start + size - 1, end)
        if not found or found.end() >= end:
            break
        yield text[start:found.end()]
        start = found.end()
    if start < end:
        yield text[start:end]


def process_cache(key: tuple, make: Callable[[], object]) -> object:
    """An object kept for as long as the Python worker lives, across its tasks.

    Functions shipped with a task get fresh globals each time, so the object
    hangs on a module of its own in the interpreter.
    """
    name = "velotrail_process_cache"
    kept = sys.modules.setdefault(name, types.ModuleType(name)).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def read_bytes(path: str) -> bytes:
    """A small file of the driver's, such as a vocabulary, to broadcast."""
    with open(path, "rb") as file:
        return file.read()


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send texts to Python in batches of ``rows`` for the jobs that run inside the block.

    Spark's default of 10,000 rows suits numbers. With whole documents it fills
    tens of megabytes in the JVM, and as much again in Python, for every task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def labelled_sample(docs: DataFrame, label: str, per_label: int, longest: int, labels: DataFrame | None = None) -> pd.DataFrame:
    """At most ``per_label`` documents of each label, with their texts, for the driver to fit a model on.

    The label, of few distinct values, is a column of ``docs``, or of ``labels`` for
    the same ``doc_id``. Rows are drawn evenly by a hash of ``doc_id``, so the same
    rows are drawn each time, and only then are their texts fetched. Texts over
    ``longest`` characters are not drawn, which bounds the sample's size.
    """
    fits = F.length("text").between(1, longest)
    rows = docs.where(fits).select("doc_id", *([label] if labels is None else []))
    rows = rows if labels is None else rows.join(labels.select("doc_id", label), "doc_id")
    rows = rows.where(F.col(label).isNotNull()).withColumn("drawn", F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)))
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return docs.select("doc_id", "text", F.lit(None).alias(label)).limit(0).toPandas()
    # Draw a quarter more than needed, for chance, and cut to size below.
    limits = [F.when(F.col(label) == k, int(min(1.0, (1.25 * per_label + 20) / n) * (1 << 30))) for k, n in counts.items()]
    chosen = rows.where(F.col("drawn") < F.coalesce(*limits)).toPandas().sort_values(["drawn", "doc_id"])
    chosen = chosen.groupby(label).head(per_label).drop_duplicates(["doc_id", label])
    ids = docs.sparkSession.createDataFrame(chosen[["doc_id"]].drop_duplicates())
    texts = docs.where(fits).select("doc_id", "text").join(F.broadcast(ids), "doc_id").toPandas()
    return texts.merge(chosen, "left", "doc_id").sort_values(["drawn", "doc_id", "text"]).drop(columns="drawn").reset_index(drop=True)
