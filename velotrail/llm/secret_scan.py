"""Find and mask secrets in text: known shapes, and strings that pass as random.

Three patterns find assignments such as ``token = "..."``, access key ids and
long hexadecimal strings. A fourth kind, ``random``, needs no pattern. Every long
string of code characters in what the others left gets the smallest encoding that
explains it (hexadecimal, base32, base36, base62, base64) and five tests of
whether its characters are random draws from that encoding's alphabet:

* chi-squared: are all characters equally frequent?
* runs: do upper and lower halves of the alphabet alternate as chance would have it?
* serial correlation: does a character tell something about the next?
* groups: are capitals, small letters and digits as frequent as the alphabet has them?
* common letters: are the letters that prose uses most more frequent than that?

The smallest p-value, times five, speaks against randomness. A document's
strings form one family and pass through Benjamini-Hochberg control. Short
strings, which give the tests less power, weigh less; no string weighs more than
one, so that a random string is let go with a chance of ``FALSE_DISMISSALS`` at
most, whatever else the document holds. Strings whose randomness is rejected are
ordinary text; the rest are secrets. Separators such as ``/`` and ``-`` are also
characters of some encodings, so a string is tested both with and without them.

Everything is a Spark expression over the whole text: no Python, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.llm.shared import let

#: Kind, pattern, and how many characters the pattern's second group needs.
#: Runs too short to count are left out by the pattern where that finds the same matches.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0),
    ("hex", r"[0-9a-f]{16,}", 0),
]
SHORTEST = 20
#: Strings to test: of both base64 alphabets, and without the separators that these contain.
CANDIDATES = {name: f"[{characters}]{{{SHORTEST},}}" for name, characters in (
    ("standard", "A-Za-z0-9+/"), ("url_safe", "A-Za-z0-9_-"), ("plain", "A-Za-z0-9"))}
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings from the smallest alphabet up: what a string looks like, and the alphabet in order.
ENCODINGS = [
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", UPPER + "234567"),
    (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", DIGITS + LOWER),
    (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", DIGITS + UPPER),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z]+$", UPPER + LOWER + DIGITS),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z_-]+$", UPPER + LOWER + DIGITS + "-_"),
]
#: Groups of characters, and the letters that prose in European languages uses most.
GROUPS, COMMON = ("A-Z", "a-z", "0-9"), "aeinorstAEINORST"
#: Share of true random strings that may be taken for ordinary text.
FALSE_DISMISSALS = 0.01
_PLACES = "array<struct<start:bigint,rank:int,end:bigint>>"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _find(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add for each name the leftmost matches of its pattern that don't overlap: ``text, start, end``.

    Spark returns matches without their places, so these are summed up from the
    lengths of the matches and of the text between them. Sums run in blocks of the
    root of their count, so that a text with very many matches stays cheap.
    """
    text = F.col("text")
    each = lambda make: {f"{name}_{n}": column for name in patterns for n, column in make(name).items()}
    rows = rows.withColumns(each(lambda name: {
        "found": F.when(text.rlike(patterns[name]), F.regexp_extract_all(text, F.lit(patterns[name]), F.lit(0))),
        "gaps": F.when(text.rlike(patterns[name]), F.transform(F.split(text, patterns[name], -1), lambda gap: F.length(gap).cast("long")))}))
    rows = rows.withColumns(each(lambda name: {
        "steps": F.zip_with(f"{name}_found", F.slice(f"{name}_gaps", 1, F.size(f"{name}_found")), lambda m, gap: gap + F.length(m)),
        "size": F.ceil(F.sqrt(F.size(f"{name}_found"))).cast("int")}))
    rows = rows.withColumns(each(lambda name: {
        "blocks": F.transform(F.sequence(F.lit(0), F.col(f"{name}_size") - 1), lambda b: _total(
            F.slice(f"{name}_steps", b * F.col(f"{name}_size") + 1, F.col(f"{name}_size"))))}))
    rows = rows.withColumns(each(lambda name: {
        "before": F.transform(f"{name}_blocks", lambda _, b: _total(F.slice(f"{name}_blocks", 1, b)))}))

    def place(name: str) -> Column:
        size, steps = F.col(f"{name}_size"), F.col(f"{name}_steps")
        start = lambda i: (F.col(f"{name}_before")[F.floor(i / size).cast("int")] + F.col(f"{name}_gaps")[i]
                           + _total(F.slice(steps, (i - i % size + 1).cast("int"), i % size)))
        return F.transform(f"{name}_found", lambda m, i: F.struct(m.alias("text"), start(i).alias("start")))

    rows = rows.withColumns({name: place(name) for name in patterns})
    return rows.withColumns({name: F.coalesce(
        F.transform(name, lambda m: F.struct(m["text"].alias("text"), m["start"].alias("start"), (m["start"] + F.length(m["text"])).alias("end"))),
        F.array().cast("array<struct<text:string,start:bigint,end:bigint>>")) for name in patterns})


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about 0.0002."""
    return let(F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z)), lambda z: 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)))


def _alphabet(text: Column) -> Column:
    """The smallest alphabet that explains a string, or null."""
    return F.coalesce(*(F.when(text.rlike(looks), F.lit(letters)) for looks, letters in ENCODINGS))


def _normal(chi_squared: Column, freedom: Column) -> Column:
    """The standard normal value that is exceeded as rarely as ``chi_squared``."""
    return let(2 / (9 * freedom), lambda spread: (F.pow(chi_squared / freedom, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]", "")).cast("double")


def _battery(text: Column, letters: Column, v: Column) -> Column:
    """P-value for ``text`` being random draws from ``letters``, with places ``v`` there: five tests, the smallest times five."""
    n, k = F.size(v).cast("double"), F.length(letters).cast("double")
    counts = F.transform(F.array_distinct(v), lambda x: F.pow(n - F.size(F.array_remove(v, x)), F.lit(2.0)))
    chi = _normal(k / n * _sum(counts) - n, k - 1)

    upper = F.size(F.filter(v, lambda x: x * 2 >= k)).cast("double")
    turns = F.size(F.filter(F.zip_with(v, F.slice(v, 2, F.size(v)), lambda a, b: (a * 2 >= k) != (b * 2 >= k)), lambda x: x))
    expected = 2 * upper * (n - upper) / n + 1
    runs = F.when(expected <= 2, F.lit(8.0)).otherwise(F.abs(turns + 1 - expected) / F.sqrt((expected - 1) * (expected - 2) / (n - 1)))

    total, squares = _sum(v), _sum(F.transform(v, lambda x: x * x))
    ahead = _sum(F.zip_with(v, F.slice(v, 2, F.size(v)), lambda a, b: F.coalesce(a * b, F.lit(0.0))))
    # The products of neighbours, centred on the mean of the whole string.
    centred = ahead - total / n * (2 * total - v[0] - F.element_at(v, -1)) + (n - 1) * F.pow(total / n, F.lit(2.0))
    serial = F.abs(centred / F.greatest(squares - total * total / n, F.lit(1e-9)) + 1 / n) * F.sqrt(n)

    # Every alphabet has two groups at least; one that it lacks adds nothing.
    pairs = F.array(*(F.struct(_count(text, g).alias("found"), (n * _count(letters, g) / k).alias("expected")) for g in GROUPS))
    groups = let(F.filter(pairs, lambda x: x["expected"] > 0), lambda there: _normal(
        _sum(F.transform(there, lambda x: F.pow(x["found"] - x["expected"], F.lit(2.0)) / x["expected"])), F.size(there) - 1))
    common = let(_count(letters, COMMON) / k, lambda share: (_count(text, COMMON) - n * share - 0.5) / F.sqrt(n * share * (1 - share)))
    return F.least(F.lit(1.0), 5 * _tail(F.greatest(chi, groups, common)), 10 * _tail(F.greatest(runs, serial)))


def _uncovered(m: Column, spans: Column) -> Column:
    """The parts of a match that no span covers, if long enough to test."""
    def part(start: Column, cuts: Column) -> Column:
        # Up to the next span; a start that lies in a span gives no part.
        end = F.least(m["end"], F.array_min(F.transform(F.filter(cuts, lambda s: s["end"] > start), lambda s: s["start"])))
        return let(end, lambda end: F.struct(
            F.substring(m["text"], (start - m["start"] + 1).cast("int"), (end - start).cast("int")).alias("text"), start.alias("start"), end.alias("end")))

    parts = let(spans, lambda cuts: F.transform(
        F.concat(F.array(m["start"]), F.transform(cuts, lambda s: s["end"])), lambda start: part(start, cuts)))
    return F.when(F.size(spans) == 0, F.array(m)).otherwise(F.filter(parts, lambda x: x["end"] - x["start"] >= SHORTEST))


def _add_random(rows: DataFrame) -> DataFrame:
    """Add ``random``: a document's candidate strings whose randomness is not rejected, without those inside another."""
    rows = rows.withColumn("pieces", F.flatten(F.transform("candidates", lambda m: _uncovered(
        m, F.filter("known", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))))))
    rows = rows.withColumn("clear", F.filter("pieces", lambda m: _alphabet(m["text"]).isNotNull()))
    rows = rows.withColumn("drawn", F.transform("clear", lambda m: F.struct(m.alias("m"), _alphabet(m["text"]).alias("letters"))))
    rows = rows.withColumn("drawn", F.transform("drawn", lambda d: F.struct(
        d["m"].alias("m"), d["letters"].alias("letters"),
        F.transform(F.split(d["m"]["text"], ""), lambda c: F.position(c, d["letters"]).cast("double") - 1).alias("v"))))
    # Strings shorter than the mean weigh less: their p-values are divided by their share of it.
    rows = rows.withColumn("mean", _sum(F.transform("drawn", lambda d: F.size(d["v"]).cast("double"))) / F.greatest(F.size("drawn"), F.lit(1)))
    rows = rows.withColumn("tested", F.transform("drawn", lambda d: F.struct(
        (_battery(d["m"]["text"], d["letters"], d["v"]) * F.greatest(F.lit(1.0), F.col("mean") / F.size(d["v"]))).alias("p"), d["m"].alias("m"))))
    rows = rows.withColumn("ranked", F.sort_array(F.transform("tested", lambda t: t["p"])))
    rejected = F.transform("ranked", lambda p, i: F.when(p <= FALSE_DISMISSALS * (i + 1) / F.size("ranked"), p))
    rows = rows.withColumn("limit", F.coalesce(F.array_max(rejected), F.lit(-1.0)))
    rows = rows.withColumn("passed", F.transform(F.filter("tested", lambda t: t["p"] > F.col("limit")), lambda t: t["m"]))
    return rows.withColumn("random", F.filter("passed", lambda m: ~F.exists("passed", lambda other: (
        (other["start"] <= m["start"]) & (m["end"] <= other["end"]) & (other["text"] != m["text"])))))


def _scan(docs: DataFrame) -> DataFrame:
    """``row`` (the input's columns), ``text`` and ``spans``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = _find(rows, {kind: pattern for kind, pattern, _ in KINDS} | CANDIDATES)

    def places(kind: str, rank: int) -> Column:
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"))).cast(_PLACES)

    rows = rows.withColumns({kind: F.filter(kind, lambda m: F.length(F.regexp_extract(m["text"], pattern, 2)) >= least)
                             for kind, pattern, least in KINDS if least})
    rows = rows.select("row", "text", F.array_distinct(F.concat(*CANDIDATES)).alias("candidates"), F.concat(*(places(kind, i) for i, (kind, _, _) in enumerate(KINDS))).alias("known"))
    rows = _add_random(rows).select("row", "text", F.sort_array(F.concat("known", places("random", len(KINDS)))).alias("places"))
    names = F.array(*(F.lit(k) for k in (*(kind for kind, _, _ in KINDS), "random")))
    return rows.select("row", "text", F.transform("places", lambda s: F.struct(
        names[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def scan(docs: DataFrame, into: str = "secrets") -> DataFrame:
    """Add an array column of ``kind, start, end``, by start and then kind, in code points, end exclusive.

    All rows and columns stay; a column already called ``into`` is replaced. A
    null text is empty and has no secrets. The kinds are ``assign``, ``access``,
    ``hex`` and ``random``; what the first three cover is never ``random``.
    """
    return _scan(docs).select(*(F.col("row")[c].alias(c) for c in docs.columns if c != into), F.col("spans").alias(into))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(docs: DataFrame, marker: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``marker``; ``n_chars``, if there, follows.

    Texts without secrets, nulls included, and all other columns stay as they are.
    Spans that overlap are masked as one.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        parts = F.when(s["start"] < done["at"], done["parts"]).otherwise(F.array_append(done["parts"], F.concat(before, F.lit(marker))))
        return F.struct(F.greatest(s["end"], done["at"]).alias("at"), parts.alias("parts"))

    found = F.size("spans") > 0
    rows = _scan(docs).withColumn("cut", F.when(found, F.aggregate("spans", start, step)))
    rest = F.substring(F.col("text"), (F.col("cut.at") + 1).cast("int"), F.length("text"))
    rows = rows.withColumn("masked", F.when(found, F.concat(F.array_join("cut.parts", ""), rest)))
    changed = {"text": F.when(found, F.col("masked")).otherwise(F.col("row")["text"]).alias("text")}
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(found, length).otherwise(F.col("row")["n_chars"]).alias("n_chars")
    return rows.select(*(changed.get(c, F.col("row")[c].alias(c)) for c in docs.columns))
