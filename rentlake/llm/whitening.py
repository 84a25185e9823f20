"""Whitening embeddings: principal components by incremental eigendecomposition.

Every task keeps the spectrum (eigenvalues and eigenvectors) of the scatter of the vectors it has
seen, and updates it with each vector by solving a secular equation. Spectra of several tasks are
combined the same way, one eigenvector at a time. A last pass over all vectors settles what
rounding left (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.common import staged

#: Spectra combined in one task.
SPECTRA_AT_ONCE = 16

#: Parts below this share of the largest don't count (16 times the rounding of a double).
_NEGLIGIBLE = 16 * np.finfo(float).eps


class Spectrum:
    """Number, mean and scatter (as eigenvalues and eigenvectors) of some vectors."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """One more vector: a rank-one update by its distance from the mean."""
        apart = vector - self.mean
        self.n += 1
        self.mean = self.mean + apart / self.n
        self.update(apart * np.sqrt((self.n - 1) / self.n))

    def combine(self, other: Spectrum) -> None:
        """The vectors of both: one update for each of the other's eigenvectors, one for the means."""
        n = self.n + other.n
        if not other.n:
            return
        apart = other.mean - self.mean
        shift = apart * np.sqrt(self.n * other.n / n)
        self.mean, self.n = self.mean + apart * (other.n / n), n
        self.update(shift)
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(vector * np.sqrt(value))

    def update(self, change: np.ndarray) -> None:
        """Scatter plus the outer product of ``change`` with itself."""
        weight = self.vectors.T @ change
        self.values, turn = updated_eigen(self.values, weight)
        if turn is not None:
            self.vectors = self.vectors @ turn


def updated_eigen(poles: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Eigenvalues, rising, and eigenvectors of diag(``poles``) + ``weight`` ``weight``'.

    Deflation: a part that barely changes keeps its eigenvector, and equal poles are turned so that
    one takes the whole change. Between all others lies one root of the secular equation each.
    """
    size = len(poles)
    scale = max(abs(poles).max(initial=0.0), weight @ weight)
    if not scale:
        return poles, None
    order = np.argsort(poles, kind="stable")
    poles, weight = poles[order], weight[order]
    basis = None
    close = np.flatnonzero(np.diff(poles) <= _NEGLIGIBLE * scale)
    if len(close):
        basis = np.eye(size)
        for i in close:  # turn the pair so that the upper one takes all of the change
            length = np.hypot(weight[i], weight[i + 1])
            if length:
                cos, sin = weight[i + 1] / length, weight[i] / length
                weight[i], weight[i + 1] = 0.0, length
                basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
    moved = np.flatnonzero(np.abs(weight) * np.sqrt(weight @ weight) > _NEGLIGIBLE * scale)
    values, turn = poles.copy(), np.eye(size)
    if len(moved):
        values[moved], turn[np.ix_(moved, moved)] = _secular(poles[moved], weight[moved])
    turn = turn if basis is None else basis @ turn
    back = np.empty_like(turn)
    back[order] = turn
    return values, back


def _secular(poles: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weight**2 / (poles - x)) = 0 for rising, distinct poles, and their unit
    eigenvectors.

    Roots are sought as distances from the nearer pole, so differences keep their digits. Each step
    replaces the poles on either side by one pole each that has the same value and slope there;
    where that leaves the bracket, the bracket is halved.
    """
    square, size, eps = weight**2, len(poles), np.finfo(float).eps
    gaps = np.append(np.diff(poles), square.sum())
    apart = poles[None, :] - poles[:, None]  # from the pole below each root
    middle = 1 + (square / (apart - gaps[:, None] / 2)).sum(1)
    upper = (middle < 0) & (np.arange(size) < size - 1)  # the root is nearer to the pole above
    nearest = np.arange(size) + upper
    apart = poles[None, :] - poles[nearest][:, None]
    low = np.where(upper, -gaps / 2, np.where(middle < 0, gaps / 2, 0.0))
    high = np.where(upper, 0.0, np.where(middle < 0, gaps, gaps / 2))
    below = np.tri(size)
    under, over = apart[np.arange(size), np.arange(size)], np.append(apart[np.arange(size - 1), np.arange(1, size)], 0.0)
    root = (low + high) / 2
    for _ in range(60):
        inverse = 1 / (apart - root[:, None])
        lower = inverse * below
        falling, value = lower @ square, 1 + inverse @ square
        low, high = np.where(value < 0, root, low), np.where(value > 0, root, high)
        done = np.abs(value) <= 8 * size * eps * (value - 2 * falling)  # rounding of the terms' sum
        done |= high - low <= 2 * eps * np.abs(root)
        if done.all():
            break
        slope_under = (lower * lower) @ square
        slope_over = (inverse * inverse) @ square - slope_under
        # value = c + a / (under - x) + b / (over - x) near the root
        to_under, to_over = under - root, np.where(np.arange(size) < size - 1, over - root, 1.0)
        a, b = slope_under * to_under**2, slope_over * to_over**2
        c = value - slope_under * to_under - slope_over * to_over
        # With x = root + step: c (u - s)(o - s) + a (o - s) + b (u - s) = 0
        half = (c * (to_under + to_over) + a + b) / 2
        constant = value * to_under * to_over
        with np.errstate(all="ignore"):
            rest = np.sqrt(np.maximum(half**2 - c * constant, 0.0))
            step = np.where(half > 0, constant / (half + rest), (half - rest) / c)
            last = to_under + a / c  # above the last pole only the poles below count
        step[-1] = last[-1]
        new = root + step
        root = np.where(done, root, np.where((new > low) & (new < high), new, (low + high) / 2))
    distance = apart - root[:, None]  # poles minus roots, by root and pole
    # Weights for which these roots are exact make the eigenvectors orthogonal.
    between = poles[None, :] - poles[:, None]
    np.fill_diagonal(between, 1.0)
    ratio = -distance / between.T
    exact = np.sqrt(np.abs(ratio.prod(0))) * np.where(weight < 0, -1.0, 1.0)
    vectors = (exact / distance).T
    return poles[nearest] + root, vectors / np.linalg.norm(vectors, axis=0)


# --- over all vectors ------------------------------------------------------------------


@dataclass
class Whitening:
    """Components of the largest variance, fitted to ``n`` vectors."""

    n: int
    mean: np.ndarray
    variances: np.ndarray  # of the components, falling
    components: np.ndarray  # one in each column
    total_variance: float


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int) -> Whitening:
    """The first ``components`` principal components of the column ``vector`` (array of numbers).

    All rows count, repeated ones each time. Vectors must have one length and no gaps (see
    ``usable_vectors``). Directions without variance make no component, so equal vectors and an
    empty table give none.
    """
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    spectra = staged(
        spark,
        vectors.select("vector").mapInPandas(_local_spectrum(size), _SPECTRUM).withColumn("part", F.monotonically_increasing_id()),
        "whitening-spectra",
    )
    while (count := spectra.count()) > 1:
        groups = -(-count // SPECTRA_AT_ONCE)
        spectra = staged(
            spark,
            spectra.groupBy((F.xxhash64("part") % groups).alias("group"))
            .applyInPandas(_combined, _SPECTRUM)
            .withColumn("part", F.monotonically_increasing_id()),
            "whitening-spectra",
        )
    found = spectra.first()
    if found is None:
        return Whitening(0, np.zeros(size), np.zeros(0), np.zeros((size, 0)), 0.0)
    merged = _unpacked(found)
    # Rayleigh-Ritz: the scatter of all vectors within the span of the eigenvectors found.
    total = scatter(vectors, "vector", merged.mean, merged.vectors) / merged.n
    variances, turn = np.linalg.eigh(total)
    falling = np.argsort(-variances)
    falling = falling[variances[falling] > len(variances) * _NEGLIGIBLE * max(variances.max(initial=0.0), 0.0)][:components]
    return Whitening(merged.n, merged.mean, variances[falling], merged.vectors @ turn[:, falling], float(np.trace(total)))


def whiten(spark: SparkSession, vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: the vector's place along each component, in standard
    deviations."""
    turn = spark.sparkContext.broadcast((fitted.mean, fitted.components / np.sqrt(fitted.variances)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mean, by = turn.value
        for batch in batches:
            yield batch.assign(whitened=list((_matrix(batch["vector"], len(mean)) - mean) @ by))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(run, f"{fields}, whitened array<double>")


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is an array of finite numbers."""
    return vectors.where(
        F.col(column).isNotNull()
        & ~F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    )


def scatter(vectors: DataFrame, column: str, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over all rows of the outer product of (vector - ``mean``) in ``basis`` with itself."""
    size = basis.shape[1]
    if not size:
        return np.zeros((0, 0))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            seen = (_matrix(batch[column], len(mean)) - mean) @ basis
            total += seen.T @ seen
        yield pd.DataFrame({"row": np.arange(len(total)), "sums": list(total)})

    rows = vectors.select(column).mapInPandas(run, "row int, sums array<double>")
    cells = rows.select("row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("sum"))
    total = np.zeros((size, size))
    for cell in cells.collect():  # size x size numbers
        total[cell.row, cell.pos] = cell.sum
    return (total + total.T) / 2


_SPECTRUM = "n long, mean array<double>, values array<double>, vectors array<double>"


def _matrix(column: pd.Series, size: int) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, size))


def _packed(s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"n": [s.n], "mean": [s.mean], "values": [s.values], "vectors": [s.vectors.ravel()]})


def _unpacked(row) -> Spectrum:
    mean = np.array(row.mean, float)
    return Spectrum(int(row.n), mean, np.array(row.values, float), np.array(row.vectors, float).reshape(len(mean), -1))


def _local_spectrum(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Spectrum.empty(size)
        for batch in batches:
            for vector in _matrix(batch["vector"], size):
                found.add(vector)
        if found.n:
            yield _packed(found)

    return run


def _combined(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs on at most a few times SPECTRA_AT_ONCE spectra."""
    found, *others = [
        Spectrum(int(n), m, v, w.reshape(len(m), -1))
        for n, m, v, w in zip(rows["n"], rows["mean"], rows["values"], rows["vectors"])
    ]
    for other in others:
        found.combine(other)
    return _packed(found)
