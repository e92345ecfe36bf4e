"""Quality rules, secrets, preferences, languages and toxicity."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrail.llm import preferences, quality, secret_scan, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def plain_spans(text):
    text, found = text or "", []
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_many_secrets_in_one_text_keep_their_places(spark):
    text = "é ".join(f"{i:016x}" for i in range(3000))  # made-up hexadecimal numbers
    found = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["secrets"]
    assert [tuple(s) for s in found] == plain_spans(text)


def test_random_strings_are_told_from_names(spark):
    draw = np.random.default_rng(11)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    made = ["".join(draw.choice(letters, 40)) for _ in range(200)]  # made-up credentials
    names = ["Version2OfTheInternalReportGenerator", "section-12-Update-Notes-For-The-Reader", "AAAAAAAAAAbbbbbbbbbb1111111111",
             "abcdefghijklmnopqrstuvwxyz0123456789", "donaudampfschifffahrtsgesellschaft", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]
    table = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(made + names)], "doc_id long, text string")
    flagged = {r["doc_id"] for r in secret_scan.scan(table).where(F.exists("secrets", lambda s: s["kind"] == "random")).collect()}
    assert len(flagged & set(range(200))) >= 194
    assert not flagged & set(range(200, 200 + len(names)))


def test_a_random_string_is_found_among_shorter_names(spark):
    draw = np.random.default_rng(12)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    made = ["".join(draw.choice(letters, 40)) for _ in range(200)]  # made-up credentials
    names = "Version2OfTheReports Section3OfTheLetters Chapter4OfTheStories Edition5OfTheNotices"
    table = spark.createDataFrame([(i, f"{names} {t}") for i, t in enumerate(made)], "doc_id long, text string")
    found = [{(s["start"], s["end"]) for s in r["secrets"]} for r in secret_scan.scan(table).collect()]
    assert sum((len(names) + 1, len(names) + 41) in spans for spans in found) >= 194


def test_random_strings_are_found_beside_separators_and_known_secrets(spark):
    secret, slashed = "q7RzK2mXv9LbT4wYc8NdJ3hGs6PfA1eUx5ZoB0iV", "q7RzK2mXv9+bT4wYc8NdJ3hGs6/fA1eUx5ZoB0iV"  # made-up credentials
    texts = {
        f"get api-v2/{secret} now": "get api-[secret] now", f"get user_name/{secret} now": "get user_[secret] now",
        f"get user_name/{slashed} now": "get user_[secret] now",
        f"get the-old_archive/of/Reports2/from/the/northern/office/{secret} now": "get the-old_archive/of/Reports2/from/the/northern/office/[secret] now",
        f"get deadbeefdeadbeef00/{secret} now": "get [secret][secret] now",
    }
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r["text"] for r in secret_scan.mask(table.coalesce(1)).collect()] == list(texts.values())


def test_preferences_share_their_first_turns_once(spark):
    # Conversations made up for the test.
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "user", "Hi <|end|>"), (1, 1, "assistant", "Hello."), (1, 2, "user", "Why?")]
    chosen = start + [(1, 3, "assistant", "Because."), (2, 0, "user", "same"), (3, 0, "user", "alone"), (4, 0, None, None), (4, 0, None, None), (None, 0, "user", "lost")]
    rejected = start + [(1, 3, "assistant", "No."), (1, 4, "user", "Oh."), (2, 0, "user", "same"), (4, 0, None, None), (4, 1, "assistant", "x")]
    found = preferences.format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).orderBy("conv_id").collect()
    assert [r["conv_id"] for r in found] == [1, 4]
    assert found[0]["prompt"] == "<|user|>\nHi < |end|><|end|>\n<|assistant|>\nHello.<|end|>\n<|user|>\nWhy?<|end|>\n"
    assert [tuple(s) for s in found[0]["chosen"]] == [("<|assistant|>\n", False), ("Because.<|end|>\n", True)]
    assert [tuple(s) for s in found[0]["rejected"]] == [
        ("<|assistant|>\n", False), ("No.<|end|>\n", True), ("<|user|>\n", False), ("Oh.<|end|>\n", False)]
    assert found[1]["prompt_turns"] == 1 and found[1]["chosen"] == [] and len(found[1]["rejected"]) == 2


def test_toxicity_gradients_match_differences():
    net, draw = toxicity.Network(1), np.random.default_rng(2)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x = draw.standard_normal((6, 3, toxicity.WORD_SIZE + toxicity.PAIR_SIZE))
    there = np.arange(6)[:, None] < np.array([6, 4, 1])
    _, kept = net.forward(x, there, keep=True)
    slopes, inputs = net.backward(np.ones(3), kept)
    for at in draw.integers(0, x.size, 8):  # what a word's vector learns from
        moved = [x.copy(), x.copy()]
        moved[0].flat[at] += 1e-3
        moved[1].flat[at] -= 1e-3
        high, low = (net.forward(m, there).sum() for m in moved)
        assert inputs.flat[at] == pytest.approx((high - low) / 2e-3, rel=0.02, abs=1e-3)
    for name in ("wx", "wh", "b", "att", "out", "bias"):
        for at in draw.integers(0, net.p[name].size, 4):
            old = net.p[name].flat[at]
            net.p[name].flat[at] = old + 1e-3
            high = net.forward(x, there).sum()
            net.p[name].flat[at] = old - 1e-3
            low = net.forward(x, there).sum()
            net.p[name].flat[at] = old
            assert slopes[name].flat[at] == pytest.approx((high - low) / 2e-3, rel=0.02, abs=1e-3)


def test_toxicity_learns_from_three_thousand_rows_of_a_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: len(texts))
    rows = spark.range(3000).selectExpr("id AS doc_id", "'some text' AS text", "1 AS toxic")
    assert toxicity.train(rows) == 3000


def test_function_words_are_only_asked_of_texts_in_their_script(spark):
    russian = "сегодня утром дети вышли из дома и пошли в школу через старый парк, где уже лежал первый снег, а над рекой стоял густой туман"
    english = "quick brown foxes jumped over lazy dogs while seven wizards boxed angry jackdaws near misty lakes under pale moonlight every single night"
    docs = spark.createDataFrame([(1, russian), (2, english)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["quality"]["broken"] for r in quality.judge(docs).collect()}
    assert found == {1: [], 2: ["hardly a function word"]}
