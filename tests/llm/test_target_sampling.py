"""Documents drawn by their likeness to a target, against a plain Python version. Texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from rentlake.llm import target_sampling
from rentlake.llm.target_sampling import target_sample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def _expected(docs, target, percent, longest, buckets):
    """Per doc_id: features, weight, score, rank (ids are unique)."""
    def counted(texts):
        return Counter(zlib.crc32(f) % buckets for t in texts for f in _features(t, longest)[0])

    s, t = counted(x for _, x in docs), counted(target)
    all_s, all_t = s.total(), t.total()
    gain = {
        b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)
    }
    out, entering = {}, []
    for doc_id, text in docs:
        found, words = _features(text, longest)
        weight = math.floor(sum(gain[zlib.crc32(f) % buckets] for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if words >= 20:
            entering.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(entering)[: percent * len(entering) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def _docs(n):
    rng = random.Random(n)
    words = ["the", "The", "Sum", "größe", "x2", "don't", "of", "É", "a-b", "sum", "—", "Q"]
    return [(i * 7, " ".join(rng.choice(words) for _ in range(rng.choice([0, 5, 19, 20, 30, 60])))) for i in range(n)]


@pytest.mark.parametrize("longest, segment_rows", [(1, 20_000), (1, 7), (3, 40)])
def test_equals_plain_python(spark, monkeypatch, longest, segment_rows):
    monkeypatch.setattr(target_sampling, "SEGMENT_ROWS", segment_rows)
    docs, target = _docs(600), ["The sum of 2x2", "größe of the sum", None]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(9)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_sample(spark, df, bench, percent=30, longest_run=longest, buckets=50).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _expected(docs, target, 30, longest, 50)
    assert len(got) == len(docs)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "SEGMENT_ROWS", 3)
    text = "many words " * 30_000
    rows = [(1, text, 1, "r")] * 20 + [(None, text, 2, "r")] * 2 + [(2, None, 3, None), (3, "", 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, rank string").repartition(4)
    bench = spark.createDataFrame([], "text string")
    got = target_sample(spark, docs, bench, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 23))
    assert len({r.score for r in got if r.doc_id == 1}) == 1 and len(got) == 24
    assert [(r.n_features, r.weight, r["rank"]) for r in got if r.doc_id in (2, 3)] == [(0, 0, None)] * 2
    assert target_sample(spark, docs.where("false"), bench).count() == 0
