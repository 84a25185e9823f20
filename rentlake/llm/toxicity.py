"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell the labels apart. A
text's nearest examples by exact cosine vote on its score, weighted by their cosine. The
examples lie in an inverted index, so a text is compared with every example that shares a
term with it, and costs nothing for the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.common import sampled_documents, sampled_texts, staged

#: Lengths of word beginnings used besides whole words: they also catch inflected and compound forms.
STEMS = (4, 5, 6)
WORDS = re.compile(r"[^\W\d_]+").findall

#: Least likelihood ratio of a term against the labels (1 in 100,000 by chance), and documents it is in.
MIN_RATIO = 19.5
MIN_DOCS = 4


#: Texts compared with the examples in one step.
TEXTS_AT_ONCE = 64


def terms_of(word: str) -> list[str]:
    """A word in lower case and its beginnings, marked with a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def toxicity_scores(
    spark: SparkSession,
    docs: DataFrame,
    examples: DataFrame,
    examples_per_label: int = 10_000,
    max_terms: int = 50_000,
    neighbours: int = 15,
) -> DataFrame:
    """``doc_id, score, evidence`` for every row of ``docs``.

    ``examples`` has ``toxic`` (0 or 1; rows with nulls teach nothing) and either ``text`` or the
    ``doc_id`` of a text in ``docs``, which is then only fetched if it is chosen. At most
    about ``examples_per_label`` different texts of each label, chosen by a hash, and ``max_terms``
    terms make the index, so its size doesn't grow with the tables; votes are weighted back to
    the labels' real shares. ``score`` lies between 0 and 1; ``evidence`` lists the terms that
    the text shares with its nearest toxic example.

    Null and empty texts, and texts without any telling term, score the share of toxic ones
    among examples without any. Without examples every score is 0. Repeated rows stay.
    """
    labelled = examples.where("toxic in (0, 1)").withColumn("toxic", F.col("toxic").cast("int"))
    if "text" in examples.columns:
        known = labelled.where("text is not null").select("text", "toxic")
        chosen = sampled_texts(known, "toxic", examples_per_label, per_label=True)
    else:
        digests = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("digest"))
        known = staged(spark, digests.join(labelled.select("doc_id", "toxic"), "doc_id"), "toxicity-labels")
        chosen = sampled_documents(known, docs, "toxic", examples_per_label)
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    sample = staged(spark, chosen, "toxicity-examples")
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.sum("copies").alias("n")).collect()}

    terms = _telling_terms(sample, sizes, max_terms)
    vectors = sample.mapInPandas(_vectorizer(terms), "terms array<int>, counts array<int>, toxic int, copies long").collect()
    weight = {label: totals[label] / n for label, n in sizes.items()}
    index = spark.sparkContext.broadcast(
        ExampleIndex(terms, [(v.terms, v.counts, v.toxic, weight[v.toxic], v.copies) for v in vectors], neighbours)
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, evidence array<string>"
    return docs.select("doc_id", "text").mapInPandas(_scorer(index), schema)


def _telling_terms(sample: DataFrame, sizes: dict[int, int], limit: int) -> list[str]:
    toxic, other = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    if not toxic or not other:
        return []
    counts = (
        sample.mapInPandas(_count_terms, "term string, in_toxic long, in_other long")
        .groupBy("term")
        .agg(F.sum("in_toxic").alias("a"), F.sum("in_other").alias("b"))
        .where(F.col("a") + F.col("b") >= MIN_DOCS)
    )
    a, b, n = F.col("a"), F.col("b"), toxic + other

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    share = (a + b) / n
    ratio = 2 * (
        part(a, share * toxic) + part(b, share * other)
        + part(toxic - a, (1 - share) * toxic) + part(other - b, (1 - share) * other)
    )
    best = counts.select("term", ratio.alias("ratio")).where(F.col("ratio") >= MIN_RATIO)
    return [r.term for r in best.orderBy(F.desc("ratio"), "term").limit(limit).collect()]


def _count_terms(batches: Iterator) -> Iterator:
    import pandas as pd

    seen = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic, copies in zip(batch["text"], batch["toxic"], batch["copies"]):
            for term in {t for w in set(WORDS(text.lower())) for t in terms_of(w)}:
                seen[toxic][term] += copies
    terms = list(seen[0].keys() | seen[1].keys())
    for i in range(0, len(terms), 100_000):
        some = terms[i : i + 100_000]
        yield pd.DataFrame({"term": some, "in_toxic": [seen[1][t] for t in some], "in_other": [seen[0][t] for t in some]})


class Vocabulary:
    """Counts the telling terms of a text; each different word is looked up once."""

    def __init__(self, terms: list[str]):
        self.ids = {t: i for i, t in enumerate(terms)}
        self.words: dict[str, tuple[int, ...]] = {}

    def counts(self, text: str | None) -> Counter:
        found: Counter = Counter()
        for word, n in Counter(WORDS((text or "").lower())).items():
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) > 500_000:
                    self.words.clear()
                ids = self.words[word] = tuple(self.ids[t] for t in terms_of(word) if t in self.ids)
            for i in ids:
                found[i] += n
        return found


def _vectorizer(terms: list[str]):
    def run(batches: Iterator) -> Iterator:
        vocabulary = Vocabulary(terms)
        for batch in batches:
            counts = [vocabulary.counts(t) for t in batch.pop("text")]
            batch["terms"] = [list(c.keys()) for c in counts]
            batch["counts"] = [list(c.values()) for c in counts]
            yield batch[["terms", "counts", "toxic", "copies"]]

    return run


class ExampleIndex:
    """Exact nearest examples by cosine, from the examples of each term."""

    #: Weight of the overall share of toxic texts beside the neighbours' votes.
    PRIOR_WEIGHT = 0.5

    def __init__(self, terms: list[str], examples: list[tuple], neighbours: int):
        self.terms, self.neighbours = terms, neighbours
        # An example is its terms, their counts, label, weight, and number of copies (one if not given).
        examples = [(*e, 1)[:5] for e in examples]
        seen = np.bincount(
            np.array([t for e in examples for t in e[0]], np.int64),
            np.array([e[4] for e in examples for _ in e[0]], float),
            minlength=len(terms),
        )
        self.idf = np.log((1 + sum(e[4] for e in examples)) / (1 + seen)) + 1
        vectors = [(*self.vector(e[0], e[1]), *e[2:]) for e in examples]
        self.blank = self._share([v for v in vectors if not len(v[0])])
        self.prior = self._share(vectors)
        # Of equally near examples the first rows are taken; a mixed order favours neither label.
        vectors = sorted((v for v in vectors if len(v[0])), key=lambda v: (sorted(zip(v[0], v[1])), v[2]))
        vectors = [vectors[i] for i in np.random.default_rng(0).permutation(len(vectors))]
        self.toxic = np.array([v[2] for v in vectors], float)
        self.weight = np.array([v[3] for v in vectors], float)
        self.copies = np.array([v[4] for v in vectors], float)
        sizes = np.array([len(v[0]) for v in vectors], np.int64)
        self.start = np.concatenate([[0], np.cumsum(sizes)])
        self.term = np.concatenate([v[0] for v in vectors]) if vectors else np.zeros(0, np.int64)
        value = np.concatenate([v[1] for v in vectors]) if vectors else np.zeros(0)
        # For each term: its examples, and its weight in each.
        order = np.argsort(self.term, kind="stable")
        self.row_of, self.value_of = np.repeat(np.arange(len(vectors)), sizes)[order], value[order]
        self.postings = np.searchsorted(self.term[order], np.arange(len(terms) + 1))
        self.common: np.ndarray | None = None  # made where it is used, so that it needn't travel

    #: Terms in this share of the examples or more are common.
    COMMON = 1 / 30

    def _common_cosines(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What common terms add to the cosines, for several texts at once: a product of two
        matrices takes a tenth of the time of adding to scattered places."""
        if self.common is None:
            often = np.flatnonzero(np.diff(self.postings) >= max(1, self.COMMON * len(self.toxic)))
            self.place = np.full(len(self.terms), -1)
            self.place[often] = np.arange(len(often))
            self.common = np.zeros((len(often), len(self.toxic)))
            for i, t in enumerate(often):
                at = slice(self.postings[t], self.postings[t + 1])
                self.common[i, self.row_of[at]] = self.value_of[at]
        weights = np.zeros((len(texts), len(self.common)))
        for row, (ids, values) in zip(weights, texts):
            there = self.place[ids] >= 0
            row[self.place[ids[there]]] = values[there]
        return weights @ self.common

    @staticmethod
    def _share(vectors: list[tuple]) -> float:
        total = sum(v[3] * v[4] for v in vectors)
        return sum(v[2] * v[3] * v[4] for v in vectors) / total if total else 0.0

    def vector(self, ids, counts) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(ids, np.int64)
        values = (1 + np.log(np.array(counts, float))) * self.idf[ids] if len(ids) else np.zeros(0)
        return ids, values / (np.linalg.norm(values) or 1.0)

    def nearest(self, ids: np.ndarray, values: np.ndarray, cosines: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples that share a term, nearest first. ``cosines`` holds
        what common terms add, if that is known."""
        if cosines is None:
            cosines = self._common_cosines([(ids, values)])[0]
        rare = self.place[ids] < 0
        for t, v in zip(ids[rare], values[rare]):
            at = slice(self.postings[t], self.postings[t + 1])
            cosines[self.row_of[at]] += v * self.value_of[at]
        rows = np.flatnonzero(cosines)
        if len(rows) > self.neighbours:
            least = np.partition(cosines[rows], -self.neighbours)[-self.neighbours]
            rows = rows[cosines[rows] >= least - 1e-12]
        near = np.round(cosines[rows], 12)  # equal examples may differ by the order of additions
        order = np.lexsort((rows, -near))[: self.neighbours]
        return rows[order], near[order]

    def scores(self, counted: list[Counter]) -> Iterator[tuple[float, list[str]]]:
        """Score and evidence of each text, from its counts of terms."""
        for i in range(0, len(counted), TEXTS_AT_ONCE):
            texts = [self.vector(list(c.keys()), list(c.values())) for c in counted[i : i + TEXTS_AT_ONCE]]
            for (ids, values), cosines in zip(texts, self._common_cosines(texts)):
                yield self._score(ids, values, cosines)

    def score(self, counts: Counter) -> tuple[float, list[str]]:
        return next(self.scores([counts]))

    def _score(self, ids: np.ndarray, values: np.ndarray, cosines: np.ndarray) -> tuple[float, list[str]]:
        rows, cosines = self.nearest(ids, values, cosines)
        if not len(rows):
            return self.blank, []
        # Each copy is a neighbour of its own, until there are enough; equally near ones share the last places.
        _, tie = np.unique(-np.round(cosines, 9), return_inverse=True)
        there = np.bincount(tie, self.copies[rows])
        taken = np.clip(self.neighbours - (np.cumsum(there) - there), 0, there)
        copies = self.copies[rows] * (taken / there)[tie]
        rows, cosines, copies = rows[copies > 0], cosines[copies > 0], copies[copies > 0]
        votes = cosines * copies * self.weight[rows] / np.average(self.weight[rows], weights=copies)
        score = (votes @ self.toxic[rows] + self.PRIOR_WEIGHT * self.prior) / (votes.sum() + self.PRIOR_WEIGHT)
        near = rows[self.toxic[rows] == 1][:1]
        shared = np.isin(ids, self.term[self.start[near[0]] : self.start[near[0] + 1]]) if len(near) else ids < 0
        return float(score), [self.terms[i] for i in ids[shared]]


def _scorer(index):
    def run(batches: Iterator) -> Iterator:
        examples: ExampleIndex = index.value
        vocabulary = Vocabulary(examples.terms)
        for batch in batches:
            found = list(examples.scores([vocabulary.counts(t) for t in batch.pop("text")]))
            batch["score"] = [f[0] for f in found]
            batch["evidence"] = [f[1] for f in found]
            yield batch

    return run
