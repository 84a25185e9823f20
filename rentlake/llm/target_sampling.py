"""Drawing the documents that resemble a target, by importance resampling.

Documents and target are compared as bags of hashed features. A feature is worth more the more
often the target has it than the documents do, and a document is worth the mean of its features.
Gumbel noise on top turns "the highest scores" into a draw without replacement.

The draw is a parallel sort by regular sampling: every task sorts its own run, evenly spaced rows
of all runs give the splitters, rows go to the segment between two splitters, and counts of the
segments before it turn a row's place in its segment into its rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.common import staged

#: Rows in one segment of the sort, unless that gives more than MAX_SEGMENTS.
SEGMENT_ROWS = 1_000
MAX_SEGMENTS = 10_000

#: Evenly spaced rows looked at for each splitter.
SAMPLES = 10

#: ASCII letters in lower case; every other ASCII character but the digits parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def target_sample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    Features are all runs of 1 to ``longest_run`` words of a text, dealt into ``buckets`` by a hash.
    ``weight`` is the floored mean, over a document's features, of 1000 times the logarithm of how
    much more frequent their buckets are in ``target`` (column ``text``) than in ``docs``. ``score``
    adds noise that depends on ``seed`` and ``doc_id`` alone, so reruns agree. Of the N documents
    with ``min_words`` words or more, the ``percent`` * N / 100 with the highest scores are drawn,
    equal scores by smaller id (none comes last); ``rank`` counts them from 1 and is null for the
    others.

    Null and empty texts have no features and weigh 0. Repeated rows score alike and take a rank
    each. An empty target makes no bucket stand out; an empty table gives an empty one.
    """
    gains = feature_gains(docs, target, longest_run, buckets)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        _scorer(spark.sparkContext.broadcast(gains), longest_run, min_words, seed),
        f"doc_id {kind}, n_features long, weight long, score long, enters boolean",
    )
    ranked = ranks(spark, scored, percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


# --- weights ---------------------------------------------------------------------------


def feature_gains(docs: DataFrame, target: DataFrame, longest_run: int, buckets: int) -> list[int]:
    """What a feature of each bucket is worth."""
    common, wanted = _bucket_counts(docs, longest_run, buckets), _bucket_counts(target, longest_run, buckets)
    all_common, all_wanted = float(sum(common) + buckets), float(sum(wanted) + buckets)
    return [
        math.floor(1000 * math.log((t + 1.0) * all_common / ((s + 1.0) * all_wanted))) for s, t in zip(common, wanted)
    ]


def _bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> list[int]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, seen = np.zeros(buckets, np.int64), Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(features(text, longest_run))
                if len(seen) > 500_000:
                    _add(totals, seen)
        _add(totals, seen)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    found = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = [0] * buckets
    for row in found.collect():
        totals[row.bucket] = row.n
    return totals


def _add(totals: np.ndarray, seen: Counter) -> None:
    for feature, n in seen.items():
        totals[zlib.crc32(feature) % len(totals)] += n
    seen.clear()


def features(text: str | None, longest_run: int) -> list[bytes]:
    words = (text or "").encode().translate(_FOLD).split()
    runs = (words[i:] for i in range(1, longest_run))
    longer, found = words, list(words)
    for later in runs:
        longer = [b"%b %b" % pair for pair in zip(longer, later)]
        found += longer
    return found


class _Worth(dict):
    """What each feature is worth, looked up once."""

    def __init__(self, gains: list[int]):
        super().__init__()
        self.gains = gains

    def __missing__(self, feature: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        gain = self[feature] = self.gains[zlib.crc32(feature) % len(self.gains)]
        return gain


def noise(doc_id, seed: int) -> int:
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _scorer(gains, longest_run: int, min_words: int, seed: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        worth = _Worth(gains.value)
        for batch in batches:
            ids, n, weights, words = batch.column("doc_id"), [], [], []
            for text in batch.column("text"):
                found = features(text.as_py(), longest_run)
                n.append(len(found))
                weights.append(sum(map(worth.__getitem__, found)) // len(found) if found else 0)
                # Of k words come k runs of one word, k - 1 of two, and so on.
                words.append(len(found) if longest_run == 1 else len(features(text.as_py(), 1)))
            scores = [w + noise(i, seed) for w, i in zip(weights, ids.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(weights, pa.int64()), pa.array(scores, pa.int64()),
                 pa.array([w >= min_words for w in words], pa.bool_())],
                ["doc_id", "n_features", "weight", "score", "enters"],
            )

    return run


# --- ranks -----------------------------------------------------------------------------


def ranks(spark: SparkSession, scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` (doc_id, score, enters and more) with ``rank``: the place of the highest
    ``percent`` of the rows that enter, by falling score, then id; null for all others."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    # Each file holds a sorted run. A row's number holds its run in the upper bits and its place
    # in the run in the lower 33, and tells repeated rows apart.
    runs = staged(
        spark,
        scored.sortWithinPartitions(F.desc("enters"), *order[:2]).withColumn("row", F.monotonically_increasing_id()),
        "target-sample-runs",
    )
    entering = runs.where("enters")
    n = entering.count()
    drawn = percent * n // 100
    segments = min(MAX_SEGMENTS, n // SEGMENT_ROWS + 1)
    spacing = max(1, n // (segments * SAMPLES))
    regular = entering.where(F.col("row").bitwiseAND(2**33 - 1) % spacing == 0).select("score", "doc_id", "row")
    sample = sorted(map(_key, regular.collect())) if segments > 1 else []
    splitters = [sample[i * len(sample) // segments] for i in range(1, segments)] if sample else []

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in entering.schema)
    dealt = entering.mapInArrow(_dealer(splitters), f"{fields}, segment int")
    sizes = {r.segment: r["count"] for r in dealt.groupBy("segment").count().collect()}
    before, total = {}, 0
    for segment in sorted(sizes):
        if total < drawn:
            before[segment] = total
        total += sizes[segment]
    starts = spark.createDataFrame(list(before.items()), "segment int, before long")
    places = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    placed = (
        dealt.join(F.broadcast(starts), "segment")  # at most MAX_SEGMENTS rows
        .withColumn("rank", F.col("before") + places)
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    )
    rest = dealt.join(F.broadcast(starts), "segment", "left_anti").unionByName(runs.where("not enters"), allowMissingColumns=True)
    columns = scored.columns
    return placed.select(*columns, "rank").unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))


def _key(row) -> tuple:
    """Orders rows as the ranks do; ids may be missing."""
    return -row["score"], row["doc_id"] is None, row["doc_id"] or 0, row["row"]


def _dealer(splitters: list[tuple]):
    """Adds the segment of every row: how many splitters come before it."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        scores = np.array([s[0] for s in splitters], np.int64)
        for batch in batches:
            own = -batch.column("score").to_numpy()
            segment, last = np.searchsorted(scores, own, "left"), np.searchsorted(scores, own, "right")
            for i in np.flatnonzero(segment < last):
                row = {c: batch.column(c)[int(i)].as_py() for c in ("score", "doc_id", "row")}
                segment[i] = bisect_left(splitters, _key(row), segment[i], last[i])
            columns = [*batch.columns, pa.array(segment, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "segment"])

    return run
