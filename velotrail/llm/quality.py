"""Quality rules for documents: a threshold table compiled into one projection.

Each measure is a Spark expression over the whole text, and each rule bounds one
measure or ratio of measures. ``judge`` computes them all in a single pass with
built-in functions only: no user function, no shuffle.

Words are runs of characters other than spaces, tabs and line breaks.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.llm.shared import let

BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "on", "be", "at", "by", "this",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "qui", "dans", "pour", "par", "sur", "est", "en", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ist", "ein", "eine", "dem", "nicht", "auf", "im",
    "el", "los", "las", "de", "y", "a", "del", "se", "con", "no", "su", "al", "lo", "como", "para", "una",
]


@dataclass(frozen=True)
class Rule:
    """Bounds, both allowed, for the ratio of two measures; a document outside them is rejected."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


#: The rules every corpus starts from.
BASE_RULES = [
    Rule("too few words", "n_words", least=20),
    Rule("repeated passages", "n_repeat_words", "n_words", most=0.3),
]
#: Further rules. The bounds lie far from ordinary prose in the four languages.
RULES = [
    Rule("words too short or long", "word_chars", "n_words", least=2, most=15),
    Rule("symbols in place of text", "n_symbols", "word_chars", most=0.15),
    Rule("hardly a function word", "n_stop_words", "n_latin_words", least=0.01),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.5),
]


def measures(text: Column) -> Column:
    """Every measure of a text, in a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANK))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANK)) != "")
    cases = [case(word) for word in STOP_WORDS for case in (str, str.capitalize, str.upper)]
    count = lambda value, name: value.cast("long").alias(name)
    by_word = let(words, lambda w: F.struct(
        count(F.size(w), "n_words"),
        count(F.length(F.array_join(w, "")), "word_chars"),
        count(F.size(F.filter(w, lambda x: x.isin(cases))), "n_stop_words"),
        # All words where half or more are plain ASCII, as in the listed languages; none in other scripts.
        count(F.when(2 * F.size(F.filter(w, lambda x: F.octet_length(x) == F.length(x))) >= F.size(w), F.size(w)).otherwise(0), "n_latin_words"),
        count(_repeated_words(w), "n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(
        count(F.size(x), "n_lines"), count(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    return F.struct(by_word.alias("by_word"), by_line.alias("by_line"), count(F.regexp_count(text, F.lit(f"[{SYMBOLS}]")), "n_symbols"))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs more than once."""
    def pairwise(hashes: Column, ahead: int) -> Column:
        # Hash what starts at each place together with what starts ``ahead`` words later.
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, ahead + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    def covered(windows: Column) -> Column:
        sorted_ = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(sorted_, lambda s: F.filter(s, lambda x, j: x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        # Each window adds eight words, or as many as there are before the next one starts.
        steps = let(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.lit(WINDOW), b - a)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    hashes = pairwise(pairwise(pairwise(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    windows = F.slice(hashes, 1, F.size(words) - WINDOW + 1)
    repeated = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(repeated)


def judge(docs: DataFrame, rules: list[Rule] = RULES, into: str = "quality") -> DataFrame:
    """Add one struct column with every measure, ``base_failed``, ``kept`` and the names of ``broken`` rules.

    All rows and columns stay; a column already called ``into`` is replaced. Null
    and empty texts have no words and fail the base rules.
    """
    # The whole verdict is one expression that uses the measures by name, so that a
    # filter on it, which Spark moves below the projection, computes them once.
    return docs.select(*(c for c in docs.columns if c != into), let(measures(F.col("text")), lambda found: _verdict(found, rules)).alias(into))


def _verdict(found: Column, rules: list[Rule]) -> Column:
    m = {"n_symbols": found["n_symbols"]}
    m |= {n: found["by_word"][n] for n in ("n_words", "word_chars", "n_stop_words", "n_latin_words", "n_repeat_words")}
    m |= {n: found["by_line"][n] for n in ("n_lines", "n_dup_lines")}

    def breaks(rule: Rule) -> Column:
        # Compare products, not quotients: no division by zero, and whole-number bounds stay exact.
        per = m[rule.per] if rule.per else F.lit(1)
        low = F.lit(False) if rule.least is None else m[rule.measure] < F.lit(rule.least) * per
        high = F.lit(False) if rule.most is None else m[rule.measure] * 100 > F.lit(rule.most * 100) * per
        return low | high

    any_of = lambda table: functools.reduce(Column.__or__, map(breaks, table), F.lit(False))
    broken = F.array_compact(F.array(*(F.when(breaks(r), F.lit(r.name)) for r in [*BASE_RULES, *rules])))
    return F.struct(*(c.alias(n) for n, c in m.items()), any_of(BASE_RULES).alias("base_failed"),
                    (~any_of([*BASE_RULES, *rules])).alias("kept"), broken.alias("broken"))


def keep_good(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents that pass all rules, with their own columns only."""
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    return judge(row, rules).where("quality.kept").select("row.*")
