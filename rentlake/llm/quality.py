"""Quality grades by ordinal regression.

A cumulative-link model: all thresholds between neighbouring grades share one weight for
each hashed text feature, so P(grade > k) is the logistic of the text's merit less the k-th
threshold. It gives each document an expected grade and the probability of a wanted one.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.common import sampled_texts

FEATURES = 1 << 14
_RUNS = re.compile(r"(.)\1+").sub
_SHAPES = str.maketrans({c: "0" for c in "0123456789"})


@functools.lru_cache(maxsize=500_000)
def _word(word: str) -> tuple[int, str]:
    return _hashed("w" + word.lower()), shape(word)


def _hashed(feature: str) -> int:
    return crc32(feature.encode("utf-8", "replace")) % FEATURES


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text, with the square roots of their shares among its words: the
    words, their shapes (case, digits and signs, runs as one) and whether they repeat the
    word before. The vector's length is about 1 for each of the three kinds."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = Counter(words)
    ids, shapes = [], Counter()
    for word, n in counts.items():
        known = _word(word)
        ids.append(known[0])
        shapes[known[1]] += n
    again = sum(map(eq, words, words[1:]))
    ids += [_hashed("s" + s) for s in shapes] + [_hashed("again"), _hashed("once")]
    found = [*counts.values(), *shapes.values(), again, len(words) - again]
    return np.array(ids, np.int64), np.sqrt(np.array(found, float) / len(words))


def shape(word: str) -> str:
    if word.isalpha():
        return "a" if word.islower() else "A" if word.isupper() else "Aa"
    letters = "".join("A" if c.isupper() else "a" if c.isalpha() else c for c in word[:64].translate(_SHAPES))
    return _RUNS(r"\1", letters)


@dataclass
class OrdinalModel:
    """Grades in order, weights of the hashed features, and a threshold between each two grades."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The probability of a grade above each but the last."""
        return _logistic(self.weights[ids] @ values - self.thresholds)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(
    vectors: list[tuple], grades: list[int], steps: int = 300, penalty: float = 1e-5, copies: list[int] | None = None
) -> OrdinalModel:
    """Penalised maximum likelihood by full-batch Adam steps; a vector counts as often as
    ``copies`` says, or once. Thresholds stay in order: each
    adds a positive gap to the one before."""
    levels = sorted(set(grades))
    if len(levels) < 2:
        return OrdinalModel(levels, np.zeros(FEATURES), np.zeros(0))
    sizes = np.array([len(v[0]) for v in vectors])
    row = np.repeat(np.arange(len(vectors)), sizes)
    ids = np.concatenate([v[0] for v in vectors])
    values = np.concatenate([v[1] for v in vectors])
    y = np.searchsorted(levels, grades)
    cuts = len(levels) - 1
    part = np.ones(len(y)) if copies is None else np.array(copies, float)
    part /= part.sum()
    share = np.clip([part @ (y > k) for k in range(cuts)], 1e-6, 1 - 1e-6)
    start = -np.log(share / (1 - share))
    p = np.concatenate([np.zeros(FEATURES), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gaps = np.exp(p[FEATURES + 1 :])
        theta = p[FEATURES] + np.concatenate([[0.0], np.cumsum(gaps)])
        merit = np.bincount(row, values * p[ids], minlength=len(vectors))
        # P(grade = y) lies between the logistic at two thresholds; the outer ones are infinite.
        edges = np.concatenate([[-np.inf], theta, [np.inf]])
        upper, lower = _logistic(merit - edges[y]), _logistic(merit - edges[y + 1])
        upper[y == 0], lower[y == cuts] = 1.0, 0.0
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        d_upper, d_lower = d_upper * part, d_lower * part
        d_merit = -(d_upper - d_lower)
        d_theta = np.bincount(y, d_upper, cuts + 1)[1:] - np.bincount(y + 1, d_lower, cuts + 2)[1 : cuts + 1]
        later = np.cumsum(d_theta[::-1])[::-1]
        g = np.concatenate(
            [np.bincount(ids, values * d_merit[row], minlength=FEATURES) + penalty * p[:FEATURES], later[:1], later[1:] * gaps]
        )
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p = p - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    theta = p[FEATURES] + np.concatenate([[0.0], np.cumsum(np.exp(p[FEATURES + 1 :]))])
    return OrdinalModel(levels, p[:FEATURES], theta)


def quality_grades(
    spark: SparkSession, docs: DataFrame, ratings: DataFrame, wanted: int, max_ratings: int = 8_000
) -> DataFrame:
    """``doc_id, expected_grade, p_wanted`` for every row of ``docs``.

    ``ratings`` has ``text`` and an integer ``grade``; the model is fitted on about
    ``max_ratings`` different texts at most, chosen by a hash and weighted by their copies, so
    its cost doesn't grow with the tables. ``p_wanted`` is the probability of grade ``wanted`` or better.

    Null and empty texts have no features and get the grades that the thresholds alone give.
    Rows with null ratings teach nothing. ``p_wanted`` is 1 if no rating is below the wanted grade,
    and 0 if all are. Repeated rows stay.
    """
    known = ratings.where("text is not null and grade is not null").select("text", F.col("grade").cast("int").alias("grade"))
    sample = (
        sampled_texts(known, "grade", max_ratings)
        .mapInPandas(_rated, "ids binary, shares binary, grade int, copies long")
        .collect()
    )
    vectors = [(np.frombuffer(r.ids, np.int32), np.frombuffer(r.shares, np.float32)) for r in sample]
    model = fit(vectors, [r.grade for r in sample], copies=[r.copies for r in sample])
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, expected_grade double, p_wanted double"
    return docs.select("doc_id", "text").mapInPandas(_grader(spark.sparkContext.broadcast(model), wanted), schema)


def _rated(batches: Iterator) -> Iterator:
    for batch in batches:
        found = [features(t) for t in batch.pop("text")]
        # Packed numbers take a tenth of the driver's memory that lists would.
        batch["ids"] = [f[0].astype(np.int32).tobytes() for f in found]
        batch["shares"] = [f[1].astype(np.float32).tobytes() for f in found]
        yield batch[["ids", "shares", "grade", "copies"]]


def _grader(shared, wanted: int):
    def grade(batches: Iterator) -> Iterator:
        model: OrdinalModel = shared.value
        steps = np.diff(model.grades)
        for batch in batches:
            above = [model.above(*features(t)) for t in batch.pop("text")]
            lowest = float(model.grades[0]) if model.grades else None
            batch["expected_grade"] = [None if lowest is None else lowest + float(a @ steps) for a in above]
            place = int(np.searchsorted(model.grades, wanted))
            # Chances of each grade but the lowest, between certainty for it and none for a better one.
            batch["p_wanted"] = [float([1.0, *a, 0.0][place]) for a in above]
            yield batch

    return grade
