"""Language identification by string kernels.

The kernel of two texts counts the n-grams of one to four bytes that occur in
both, each once, and divides by the root of the product of their own counts. A
bounded sample of texts with known language serves as Nyström landmarks, and one
ridge regression per language is fitted on the landmark features.

A prediction is linear in a text's n-gram presence. Landmarks, normalisation and
regression therefore fold into one matrix, about a megabyte, which is broadcast.
Tasks multiply blocks of presence vectors with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.shared import labelled_sample

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTHS = 4
BITS = 14  # n-grams of each length are hashed to 2 ** BITS places
WIDTH = LENGTHS << BITS
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
# Everything in ASCII but letters is a gap between words.
_GAPS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def ngrams(text: str) -> np.ndarray:
    """Places of the n-grams of a whole text, with repeats; letters in lower case, all else as gaps."""
    data = b" " + b" ".join(text.lower().encode("utf-8").translate(_GAPS).split()) + b" "
    codes, gram, found = np.frombuffer(data, np.uint8).astype(np.uint32), np.uint32(0), []
    for n in range(LENGTHS):
        gram = codes if not n else (gram[:-1] << np.uint32(8)) | codes[n:]
        found.append(((gram * np.uint32(2_654_435_769)) >> np.uint32(32 - BITS)) + np.uint32(n << BITS))
    return np.concatenate(found)


def presence(texts: list[str]) -> np.ndarray:
    """One row per text with a 1 for each n-gram that occurs."""
    rows = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(rows, texts):
        row[ngrams(text)] = 1
    return rows


@dataclass
class LanguageModel:
    """Languages in order, and a matrix from n-gram presence to one score for each."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        rows = presence(texts)
        return rows @ self.weights / np.sqrt(np.maximum(rows.sum(1), 1))[:, None] + self.offsets


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 0.01) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression; landmarks are taken evenly from the languages in turn."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32), np.zeros(0))
    order = pd.Series(languages).groupby(languages).cumcount().argsort(kind="stable")[:landmarks]
    marks = presence([texts[i] for i in order])
    marks /= np.sqrt(marks.sum(1))[:, None]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values[-1]
    project = vectors[:, used] / np.sqrt(values[used])  # landmark kernels to Nyström features

    features = []
    for i in range(0, len(texts), 64):
        rows = presence(texts[i:i + 64])
        features.append((rows @ marks.T / np.sqrt(rows.sum(1))[:, None]) @ project)
    x = np.concatenate(features)
    y = (np.array(languages)[:, None] == np.array(names)).astype(float)
    # Each language counts the same, however many of the texts are in it.
    weight = (1 / y.sum(0))[y.argmax(1)][:, None] * len(y) / len(names)
    x_mean, y_mean = (weight * x).sum(0) / weight.sum(), (weight * y).sum(0) / weight.sum()
    centred = x - x_mean
    solved = np.linalg.solve(centred.T @ (weight * centred) + ridge * len(x) / len(order) * np.eye(x.shape[1]), centred.T @ (weight * (y - y_mean)))
    return LanguageModel(names, (marks.T @ (project @ solved)).astype(np.float32), y_mean - x_mean @ solved)


def train(labelled: DataFrame, per_language: int = 300, longest: int = 20_000) -> LanguageModel:
    """Fit on at most ``per_language`` rows of each ``lang``, of up to ``longest`` characters each."""
    rows = labelled.where(F.col("text").rlike(r"\p{L}"))
    sample = labelled_sample(rows, "lang", per_language, longest)
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text; other columns are ignored.

    ``score`` is the language's share of all positive scores. A text that is null
    or has no letter, and any text if no language was learned, is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = sent.value
        for batch in batches:
            out = pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": UNKNOWN, "score": 0.0})
            readable = [i for i, t in enumerate(batch["text"]) if t and known.languages and _LETTER.search(t)]
            names, shares = out["lang_pred"].to_numpy(object, copy=True), np.zeros(len(out))
            for k in range(0, len(readable), 64):
                rows = readable[k:k + 64]
                scores = np.maximum(known.scores(batch["text"].iloc[rows].tolist()), 0) + 1e-9
                best = scores.argmax(1)
                names[rows] = np.array(known.languages, object)[best]
                shares[rows] = scores.max(1) / scores.sum(1)
            yield out.assign(lang_pred=names, score=shares)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(predict, "doc_id bigint, lang_pred string, score double")
