"""How far the sources of a language differ in their words, by chi-squared divergence.

Each group, the documents of one language and source, gives every term that the
language keeps a share ``p`` of its occurrences in parts per billion, one count
added. The divergence of a group from another is the sum over terms of
``(p - q)² / q``, each addend rounded down, so that all arithmetic is exact.

All pairs of groups are compared on a cube: a task owns one block of groups, a
second one, and one block of terms. The counts of a group go to each cell that
needs them, a cell adds up its part for all its pairs, and the parts are summed
along the terms. A cell's size is bounded, however many groups and terms there are.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrail.llm.shared import small_batches
from velotrail.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BILLION = 1_000_000_000
# ASCII capitals to small letters, all other ASCII characters to gaps between terms.
_TERMS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def term_counts(docs: DataFrame, held: int = 1_000_000) -> DataFrame:
    """``lang, source, term``, its occurrences ``n`` and the documents ``docs`` with it; partly added up.

    A null text, language or source counts as empty. Each group also has a row with
    a null term, so that groups without terms are known. A task adds up its documents
    until it holds ``held`` terms, so frequent words and sources are small when shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                found = text.encode("utf-8").translate(_TERMS).split()
                if (lang, source) not in seen:
                    seen[lang, source] = Counter(), Counter()
                n, held_by = seen[lang, source]
                before = len(n)
                n.update(found)
                held_by.update(set(found))
                size += len(n) - before
                if size > held:
                    yield from frames(seen)
                    seen, size = {}, 0
        yield from frames(seen)

    def frames(seen: dict) -> Iterator[pd.DataFrame]:
        for (lang, source), (n, held_by) in seen.items():
            terms = [None, *(t.decode("utf-8") for t in n)]
            yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": [0, *n.values()], "docs": [0, *(held_by[t] for t in n)]})

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInPandas(count, "lang string, source string, term string, n bigint, docs bigint")


def kept_terms(docs: DataFrame, least: int = 3) -> DataFrame:
    """Counts of the terms that at least ``least`` documents of their language hold, stored.

    Returns ``lang, source, term, n`` and ``total``, the term's occurrences in the
    language. Each group's row with a null term stays.
    """
    language = Window.partitionBy("lang", "term")
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(language).alias("total"), F.sum("docs").over(language).alias("held_by"))
    with small_batches(docs.sparkSession):
        return stage(counts.where(F.col("term").isNull() | (F.col("held_by") >= least)).drop("held_by"), "terms")


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """Parts per billion of a term with ``count`` among ``total`` occurrences, one added for each term."""
    exact = (count + 1).cast("decimal(19,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return 1 + F.call_function("div", exact, (total + n_terms).cast("decimal(19,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def groups_of(terms: DataFrame, group_block: int, term_block: int) -> DataFrame:
    """Each group with its number in the language, its total, and how the language is cut into blocks."""
    sizes = terms.where("term IS NOT NULL").select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    by_name, all_groups = Window.partitionBy("lang").orderBy("source"), Window.partitionBy("lang")
    groups = groups.select("*", (F.row_number().over(by_name) - 1).alias("number"), F.sum("size").over(all_groups).alias("lang_size"),
                           F.ceil(F.count("*").over(all_groups) / group_block).cast("int").alias("group_blocks"))
    found = groups.join(sizes, "lang", "left").withColumn("n_terms", F.coalesce("n_terms", F.lit(0)))
    return found.withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("n_terms") / term_block)).cast("int"))


def pair_divergences(terms: DataFrame, groups: DataFrame, group_block: int) -> DataFrame:
    """``lang, source, item, value``: the divergence of each group from every other of its language."""
    # Number the terms of each block, so that a cell can lay its counts out as a matrix.
    blocks = groups.select("lang", "term_blocks").distinct()
    block = F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int").alias("term_block")
    real = terms.where("term IS NOT NULL").select("lang", "source", "term", "n").join(blocks, "lang").select("*", block)
    place = F.dense_rank().over(Window.partitionBy("lang", "term_block").orderBy("term")) - 1
    real = real.withColumn("place", place)
    widths = real.groupBy("lang", "term_block").agg((F.max("place") + 1).alias("width"))
    of_group = groups.select("lang", "source", "number", "group_blocks", "size", "n_terms")
    slices = real.join(of_group, ["lang", "source"]).select(
        "lang", "term_block", "number", "group_blocks", "place", share(F.col("n"), F.col("size"), F.col("n_terms")).alias("p"), F.lit(None).cast("string").alias("source"))
    # One more row for each group and block of terms: the share of terms that the group lacks, and the width.
    lacking = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block")).join(widths, ["lang", "term_block"], "left")
    lacking = lacking.select("lang", "term_block", "number", "group_blocks", (-1 - F.coalesce("width", F.lit(0))).alias("place"),
                             F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("size"), F.col("n_terms"))).otherwise(1).alias("p"), "source")
    own = F.floor(F.col("number") / group_block).cast("int")
    cells = slices.unionByName(lacking).select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1)).alias("other"))
    cells = cells.select("lang", "term_block", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "number", "place", "p", "source")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        known = cell[cell["place"] < 0].sort_values("number")
        numbers, names, width = known["number"].to_numpy(), known["source"].tolist(), -1 - int(known["place"].min())
        shares = np.repeat(known["p"].to_numpy(np.int64)[:, None], width, 1)
        rest = cell[cell["place"] >= 0]
        shares[np.searchsorted(numbers, rest["number"]), rest["place"]] = rest["p"]
        a, b = int(cell["a"].iloc[0]), int(cell["b"].iloc[0])
        rows = []
        for i in np.flatnonzero(numbers // group_block == a):
            others = np.flatnonzero(numbers // group_block == b)
            others = others[others != i]
            apart = (shares[i] - shares[others]) ** 2
            rows += zip([names[i]] * len(others), (names[j] for j in others), (apart // shares[others]).sum(1).tolist())
            if a != b:  # in a cell on the diagonal, each order of a pair has its own turn
                rows += zip((names[j] for j in others), [names[i]] * len(others), (apart // shares[i]).sum(1).tolist())
        return pd.DataFrame(rows, columns=["source", "item", "value"]).assign(lang=cell["lang"].iloc[0])

    parts = cells.groupBy("lang", "a", "b", "term_block").applyInPandas(compare, "source string, item string, value bigint, lang string")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def term_divergences(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value, rank``: the terms that set a group most apart from its language."""
    shares = terms.where("n > 0").join(groups.select("lang", "source", "size", "n_terms", "lang_size"), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("size"), F.col("n_terms")).alias("p"),
        share(F.col("total"), F.col("lang_size"), F.col("n_terms")).alias("q"))
    found = shares.where("p > q").select("lang", "source", "item", _difference(F.col("p"), F.col("q")).alias("value"))
    return _ranked(found).where(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def audit(docs: DataFrame, top: int = 200, least: int = 3, group_block: int = 32, term_block: int = 32_768) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has the divergence of a group from each other source of its
    language. Part ``term`` has the ``top`` terms that are more frequent in the group
    than in its language. Both are ranked from the greatest value, ties by item.
    Nulls count as empty text, repeated rows as documents of their own, and other
    columns are ignored. An empty table gives no rows, nor does a language's only source pairs.
    """
    terms = kept_terms(docs, least)
    groups = stage(groups_of(terms, group_block, term_block), "groups")
    pairs = _ranked(pair_divergences(terms, groups, group_block)).withColumn("part", F.lit("pair"))
    found = pairs.unionByName(term_divergences(terms, groups, top).withColumn("part", F.lit("term")))
    return found.select("lang", "source", "part", "item", "value", "rank")
