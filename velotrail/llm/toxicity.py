"""Toxicity scores by a bidirectional gated recurrent network, trained in numpy.

A text is cut into overlapping windows of words. A word enters as a vector learned
for the whole word, and the mean of a learned vector for each pair of neighbouring
characters, so that unseen spellings still say something. The network
reads a window in both directions, and attention pools its states into one score.
A document scores as high as its worst window.

Only documents are labelled, not windows. Each round of training therefore scores
all windows and learns from the worst of each document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.shared import labelled_sample

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW, STEP = 32, 16
WORDS, PAIRS = 1 << 20, 1 << 12  # places that words and character pairs are hashed to
WORD_SIZE, PAIR_SIZE, HIDDEN = 3, 8, 8
WORD_RATE = 0.3
DECAY = 0.5
_LETTERS = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])
_PRIME = 1_099_511_628_211
_INVERSE = pow(_PRIME, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words (runs of letters), hashed character pairs, and where each word's pairs start."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8") + b" ", np.uint8)
    letter = _LETTERS[data]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.int64), np.empty(0, np.int64), start
    # The hash of any stretch of text follows from running sums, without a loop over words.
    hashes = []
    for low in range(0, len(data), 1 << 20):
        part = data[low:low + (1 << 20)].astype(np.uint64) + np.uint64(1)
        hashes.append(part * _powers(_PRIME, len(part)) * np.uint64(pow(_PRIME, low, 1 << 64)))
    total = np.append(np.uint64(0), np.cumsum(np.concatenate(hashes), dtype=np.uint64))
    back = _powers(_INVERSE, len(data))[start]
    word = ((total[end] - total[start]) * back * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    # Each pair belongs to the word of its first character; the last pairs with the gap.
    at = np.flatnonzero(letter)
    after = np.where(letter[at + 1], data[at + 1], 32).astype(np.uint32)
    pair = ((data[at].astype(np.uint32) << np.uint32(8) | after) * np.uint32(2_654_435_769)) >> np.uint32(20)
    return word.astype(np.int32), pair.astype(np.int16), np.cumsum(end - start) - (end - start)


def windows(n: int) -> np.ndarray:
    """First words of the windows that cover ``n`` words; a short text has one window."""
    return np.arange(0, max(1, n - WINDOW + STEP), STEP)


class Network:
    """Parameters by name, with forward and backward passes over a batch of windows."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        near = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
        self.p = {
            "word": np.zeros((WORDS, WORD_SIZE), np.float32), "pair": near(PAIRS, PAIR_SIZE) * 4,
            "wx": near(2, WORD_SIZE + PAIR_SIZE, 3 * HIDDEN), "wh": near(2, HIDDEN, 3 * HIDDEN) * 0.5, "b": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "att": near(2 * HIDDEN, 1) * 0.1, "out": near(2 * HIDDEN, 1), "bias": np.full(1, -1.0, np.float32),
        }

    def inputs(self, word: np.ndarray, pair: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One vector per word: its own, and the mean of its character pairs."""
        lengths = np.diff(np.append(first, len(pair)))[:, None]
        chars = np.add.reduceat(self.p["pair"][pair], first) / lengths
        return np.concatenate([self.p["word"][word], chars], 1, dtype=np.float32)

    def forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False):
        """Scores (log-odds) of windows ``x`` (time, window, input); ``there`` marks real words."""
        p, (time, n, _) = self.p, x.shape
        both = np.stack([x, x[::-1]])
        live = np.stack([there, there[::-1]])[..., None].astype(np.float32)
        into = both.reshape(2, time * n, -1) @ p["wx"] + p["b"]
        into = into.reshape(2, time, n, 3 * HIDDEN)
        h, states, trace = np.zeros((2, n, HIDDEN), np.float32), np.empty((2, time, n, HIDDEN), np.float32), []
        for t in range(time):
            from_h = h @ p["wh"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (into[:, t, :, :2 * HIDDEN] + from_h[..., :2 * HIDDEN]))
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(into[:, t, :, 2 * HIDDEN:] + r * from_h[..., 2 * HIDDEN:])
            change = live[:, t] * z
            if keep:
                trace.append((h, z, r, new, from_h[..., 2 * HIDDEN:]))
            h = h + change * (new - h)
            states[:, t] = h
        seen = np.concatenate([states[0], states[1, ::-1]], -1)
        weight = np.where(there, (seen @ p["att"])[..., 0], -1e9)
        weight = np.exp(weight - weight.max(0)) * there
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (weight[..., None] * seen).sum(0)
        score = (pooled @ p["out"])[:, 0] + p["bias"][0]
        return (score, (both, live, trace, seen, weight, pooled)) if keep else score

    def backward(self, d: np.ndarray, kept) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients for the scores' gradient ``d``: of the parameters, and of the inputs."""
        p, (both, live, trace, seen, weight, pooled) = self.p, kept
        g = {k: np.zeros_like(v) for k, v in p.items() if k not in ("word", "pair")}
        g["out"], g["bias"] = pooled.T @ d[:, None], d.sum(keepdims=True)
        d_pooled = d[:, None] * p["out"][:, 0]
        d_weight = (seen * d_pooled).sum(-1)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        g["att"] = np.einsum("tnh,tn->h", seen, d_weight)[:, None]
        d_seen = weight[..., None] * d_pooled + d_weight[..., None] * p["att"][:, 0]
        d_states = np.stack([d_seen[..., :HIDDEN], d_seen[::-1, :, HIDDEN:]])
        d_x, d_h = np.zeros_like(both), 0
        for t in range(len(trace) - 1, -1, -1):
            h, z, r, new, from_h = trace[t]
            d_h = d_h + d_states[:, t]
            d_new = d_h * live[:, t] * z * (1 - new * new)
            d_z = d_h * live[:, t] * (new - h) * z * (1 - z)
            d_r = d_new * from_h * r * (1 - r)
            d_in = np.concatenate([d_z, d_r, d_new], -1)
            d_from = np.concatenate([d_z, d_r, d_new * r], -1)
            g["wx"] += both[:, t].transpose(0, 2, 1) @ d_in
            g["wh"] += h.transpose(0, 2, 1) @ d_from
            g["b"] += d_in.sum(1, keepdims=True)
            d_x[:, t] = d_in @ p["wx"].transpose(0, 2, 1)
            d_h = d_h * (1 - live[:, t] * z) + d_from @ p["wh"].transpose(0, 2, 1)
        return g, d_x[0] + d_x[1, ::-1]

    def score_words(self, features: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The log-odds of every window of each text, for about 100,000 words at a time."""
        block = np.cumsum([len(f[0]) for f in features]) // 100_000
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(features)]
        return [s for a, b in zip(cuts, cuts[1:]) for s in self._score_block(features[a:b])]

    def _score_block(self, features) -> list[np.ndarray]:
        x, first, n_words = self._lay_out(features)
        scores = [self.forward(*self._cut(x, first[i:i + 4096], n_words[i:i + 4096])) for i in range(0, len(first), 4096)]
        return np.split(np.concatenate(scores), np.cumsum([len(windows(len(f[0]))) for f in features])[:-1])

    def _lay_out(self, features):
        """All texts' word vectors in a row, and for each window its first row and number of words."""
        sizes = [len(f[0]) for f in features]
        filled = [f for f in features if len(f[0])]
        pairs = np.cumsum([0, *(len(f[1]) for f in filled)])
        x = np.zeros((sum(sizes) + WINDOW, WORD_SIZE + PAIR_SIZE), np.float32)
        if filled:
            word, pair = (np.concatenate([f[i] for f in filled]) for i in (0, 1))
            x[:-WINDOW] = self.inputs(word, pair, np.concatenate([f[2] + at for f, at in zip(filled, pairs)]))
        starts = np.cumsum([0, *sizes])
        first = np.concatenate([windows(n) + at for n, at in zip(sizes, starts)])
        n_words = np.concatenate([np.clip(n - windows(n), 0, WINDOW) for n in sizes])
        return x, first, n_words

    @staticmethod
    def _cut(x, first, n_words):
        return x[first + np.arange(WINDOW)[:, None]], np.arange(WINDOW)[:, None] < n_words


def fit(texts: list[str], toxic: list[int], rounds: int = 6, seed: int = 7) -> Network:
    """Train on labelled documents; with fewer than two labels, the network stays at its cautious start."""
    net, y = Network(seed), np.array(toxic, np.float32)
    if len(set(toxic)) < 2:
        net.p["out"][:], net.p["bias"][:] = 0, -2
        return net
    features = [words(t) for t in texts]
    # A word's first number starts as how many more toxic documents hold it than
    # chance would have it, in standard deviations, of which two are taken as noise.
    seen = np.zeros((2, WORDS), np.float32)
    for f, label in zip(features, toxic):
        seen[label, np.unique(f[0])] += 1
    expected = seen.sum(0) * y.mean()
    net.p["word"][:, 0] = np.clip((seen[1] - expected) / np.sqrt(expected + 1) - 2, 0, 4)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items() if k != "word"}
    draw, step = np.random.default_rng(seed), 0
    for turn in range(rounds):
        worst = [int(np.argmax(s)) for s in net.score_words(features)]
        for batch in np.array_split(draw.permutation(len(texts)), max(1, len(texts) // 32)):
            chosen = []
            for i in batch:
                word, pair, first = features[i]
                low = worst[i] * STEP
                high = min(low + WINDOW, len(word))
                stop = first[high] if high < len(word) else len(pair)
                chosen.append((word[low:high], pair[first[low]:stop], first[low:high] - first[low]) if high > low else (word[:0], pair[:0], first[:0]))
            x, first, n_words = net._lay_out(chosen)
            one = np.cumsum([0, *(len(windows(len(c[0]))) for c in chosen)])[:-1]  # each has a single window
            cut, there = net._cut(x, first[one], n_words[one])
            score, kept = net.forward(cut, there, keep=True)
            d = ((1 / (1 + np.exp(-score)) - y[batch]) / len(batch)).astype(np.float32)
            g, d_x = net.backward(d, kept)
            g["pair"], step = np.zeros_like(net.p["pair"]), step + 1
            for k, (_, pair, at) in enumerate(chosen):
                if len(at):
                    lengths = np.diff(np.append(at, len(pair)))
                    np.add.at(g["pair"], pair, np.repeat(d_x[:len(at), k, WORD_SIZE:] / lengths[:, None], lengths, 0))
            for k, (word, _, _) in enumerate(chosen):  # few words occur in a batch, so only theirs move
                np.subtract.at(net.p["word"], word, WORD_RATE * d_x[:len(word), k, :WORD_SIZE])
            for name, slope in g.items():  # Adam
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                net.p[name] *= 1 - 0.01 * DECAY
                net.p[name] -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame | None = None, per_label: int = 3000, longest: int = 20_000) -> Network:
    """Fit on at most ``per_label`` documents of each ``toxic`` label (0 or 1), of up to ``longest`` characters each.

    ``labels`` has the label of each ``doc_id``; without it, ``docs`` has the label
    itself. Documents without a label take no part.
    """
    known = "toxic in (0, 1)"
    if labels is None:
        sample = labelled_sample(docs.where(known), "toxic", per_label, longest)
    else:
        sample = labelled_sample(docs, "toxic", per_label, longest, labels.where(known))
    return fit(sample["text"].tolist(), sample["toxic"].astype(int).tolist())


def score(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, over all its windows; other columns are ignored.

    A null or empty text has one empty window, which scores by the bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features, scores, held = [], [], 0
            for text in batch["text"]:
                features.append(words(text or ""))
                held += len(features[-1][0])
                if held > 100_000:
                    scores += [s.max() for s in sent.value.score_words(features)]
                    features, held = [], 0
            if features:
                scores += [s.max() for s in sent.value.score_words(features)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.array(scores, np.float64)))})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(texts, "doc_id bigint, score double")
