"""Whitening of embeddings, from a decomposition that grows row by row.

Every task keeps the eigenvectors of the rows it has seen. A new row, centred on
their mean, adds a matrix of rank one, and the roots of the secular equation give
the new eigenvalues. The tasks' spectra are merged in a tree by further updates
of rank one. In the basis found so, the tasks then add up the exact covariance,
and its small eigenproblem refines the components to double precision.

Rows are vectors of whole numbers, so that sums, means and deviations are exact.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.vectors import matrix
from velotrail.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A component with less than this share of the greatest variance has none but rounding.
NEGLIGIBLE = 1e-12
_HALVINGS = 30


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``vectors @ diag(values) @ vectors.T`` plus ``added`` times itself."""
    z = added @ vectors
    weight = z @ z
    tiny = 1e-15 * (values[-1] + weight)
    if weight <= tiny:
        return values, vectors
    # Deflation: of equal eigenvalues, rotate all weight to one; what has no weight stays as it is.
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= tiny):
        r = np.hypot(z[i], z[i + 1])
        if r > 0:
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
            z[i], z[i + 1] = 0, r
    moved = np.flatnonzero(z * z > tiny * 1e-3)
    if not len(moved):
        return values, vectors
    d, z = values[moved], z[moved]
    # One root of 1 + sum(z² / (d - root)) lies above each d and below the next; halve the gaps.
    gaps = d - d[:, None]
    low, high = np.zeros(len(d)), np.append(np.diff(d), z @ z)
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        below = 1 + (z * z / (gaps - middle[:, None])).sum(1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    step = (low + high) / 2
    apart = gaps - step[:, None]  # d of each column less the root of each row
    # The weights for which these roots are exact, so that the new eigenvectors are orthogonal.
    np.fill_diagonal(gaps, 1)
    ratio = apart / gaps
    np.fill_diagonal(ratio, step)
    exact = np.sqrt(np.abs(ratio.prod(0)))
    turn = np.copysign(exact, z) / apart
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, vectors[:, moved] = values.copy(), vectors[:, moved] @ turn.T
    values[moved] = d + step
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """What a part of the rows comes to: their number, exact sums, mean, and the eigenpairs of their scatter."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, rows: np.ndarray) -> None:
        """Take in rows one by one."""
        self.sums = self.sums + rows.sum(0)
        for row in rows.astype(np.float64):
            off = row - self.mean
            self.n += 1
            self.values, self.vectors = rank_one_update(self.values, self.vectors, off * np.sqrt((self.n - 1) / self.n))
            self.mean = self.mean + off / self.n

    def merge(self, other: Spectrum) -> Spectrum:
        """Take in another part: its eigenvectors by weight, and the distance of the means."""
        n, off = self.n + other.n, other.mean - self.mean
        values, vectors = rank_one_update(self.values, self.vectors, off * np.sqrt(self.n * other.n / n))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                values, vectors = rank_one_update(values, vectors, np.sqrt(value) * vector)
        return Spectrum(n, self.sums + other.sums, self.mean + off * (other.n / n), values, vectors)


def merged(parts: DataFrame, merge: Callable, width: int = 8):
    """The pickled ``state`` (plain arrays and tuples) of all parts in one, merged in groups of ``width``, round by round; None without parts."""
    def together(group: pd.DataFrame) -> pd.DataFrame:
        states = [pickle.loads(s) for s in group.sort_values("part")["state"]]
        whole = states[0]
        for state in states[1:]:
            whole = merge(whole, state)
        return pd.DataFrame({"part": [group["part"].iloc[0] // width], "state": [pickle.dumps(whole)]})

    parts = stage(parts, "spectra")
    while (last := parts.agg(F.max("part")).first()[0]) is not None and last > 0:
        parts = stage(parts.groupBy(F.floor(F.col("part") / width).alias("group")).applyInPandas(together, "part int, state binary"), "spectra")
    found = parts.first()
    return None if found is None else pickle.loads(found["state"])


def _summed(rows: DataFrame, add: Callable[[object, np.ndarray], object], merge: Callable):
    """Let each task add its rows' vectors ``x`` to a state, starting from None, and merge the states."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for batch in batches:
            if len(batch):
                state = add(state, matrix(batch["x"]))
        if state is not None:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "state": [pickle.dumps(state)]})

    return merged(rows.select("x").mapInPandas(run, "part int, state binary"), merge)


@dataclass
class Whitening:
    """Centre, directions over their standard deviation, and the share of variance of each component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = float("nan")

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """Find up to ``components`` components of greatest variance of the vectors ``x``; None without rows."""
    def grow(state: tuple | None, x: np.ndarray) -> tuple:
        spectrum = Spectrum(*state) if state else Spectrum.empty(x.shape[1])
        spectrum.add(x)
        return astuple(spectrum)

    state = _summed(rows, grow, lambda a, b: astuple(Spectrum(*a).merge(Spectrum(*b))))
    if state is None:
        return None
    found = Spectrum(*state)
    mean, basis = found.sums / found.n, np.linalg.qr(found.vectors)[0]

    def gram(state: np.ndarray | None, x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return y.T @ y if state is None else state + y.T @ y

    covariance = _summed(rows, gram, np.add) / found.n
    values, turn = np.linalg.eigh(covariance)
    chosen = [i for i in np.argsort(-values)[:components] if values[i] > NEGLIGIBLE * values.max()]
    result = Whitening(found.n, found.sums, basis @ turn[:, chosen] / np.sqrt(values[chosen]), values[chosen] / np.trace(covariance))

    def check(state: np.ndarray | None, x: np.ndarray) -> np.ndarray:
        y = np.hstack([result.project(x), np.ones((len(x), 1))])
        return y.T @ y if state is None else state + y.T @ y

    moments = _summed(rows, check, np.add) / found.n
    spread = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    result.identity_error = float(np.abs(spread - np.eye(len(chosen))).max(initial=0))
    return result


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """Whiten the whole-number vectors ``x`` (array of bigint, all of one length) of ``vec_id``.

    Returns a row for each vector and component, numbered from 1 by falling variance:
    ``vec_id, component, n`` (vectors in all), ``deviation`` (the sum over dimensions of
    ``(n * x - sum)²``, null where it exceeds a bigint), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance of
    the result is from the identity, at most). Components without variance are left
    out: equal vectors, or a single one, give no rows. Repeated rows count each time.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit(rows, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, k = sent.value, len(sent.value.explained)
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch["x"])
            off = model.n * x - model.sums
            fits = ((model.n * x.astype(np.float64) - model.sums) ** 2).sum(1) < 2**63 * (1 - 1e-9)
            deviation = pd.Series((off * off).sum(1), dtype="Int64").where(fits)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].astype("Int64").repeat(k).array, "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), "n": model.n,
                "deviation": deviation.repeat(k).array, "whitened": model.project(x).ravel(),
                "explained": np.tile(model.explained, len(x)), "identity_error": model.identity_error})

    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "x").mapInPandas(project, schema)
