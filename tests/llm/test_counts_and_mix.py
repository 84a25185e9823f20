"""Token counts against the tokenizer itself, the source mix against a plain computation, and
the pipeline over the small tables."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rentlake.llm.source_mix import mix_sources
from rentlake.llm.token_counts import token_counts


def test_counts_equal_the_tokenizer_and_are_stored_once(spark, tmp_path):
    texts = ["Hello  world\n\n", None, "", "a\x1c b\t c  d", "<|endoftext|> x", "Hello  world\n\n", "é" * 5000, " word" * 30_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        tokenizer = Tokenizer.from_file(file)
        want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
        cache = str(tmp_path / "cache")
        for part in (docs.where("doc_id < 4"), docs, docs):
            found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(spark, part, file, cache).collect()}
            assert found == {i: want[i] for i in found} and len(found) == part.count()
    stored = spark.read.parquet(cache).groupBy("tokenizer").agg(F.count("*").alias("n"), F.count_distinct("digest").alias("d"))
    assert [(r.n, r.d) for r in stored.collect()] == [(6, 6)] * 2
    assert token_counts(spark, docs.limit(0), file, cache).count() == 0


def targets(sizes, weights, share, most):
    """Hands out by weight, and again what is over a limit, until nothing is."""
    got, open_, left = {}, dict(zip(sizes, weights)), share * sum(sizes.values())
    while open_:
        level = left / sum(open_.values())
        over = [s for s in open_ if level * open_[s] > most * sizes[s]]
        if not over:
            return got | {s: level * w for s, w in open_.items()}
        for s in over:
            got[s] = most * sizes[s]
            left -= got[s]
            del open_[s]
    return got


def test_mix_meets_every_target_exactly(spark):
    counts = {"a": 4000, "b": 300, "c": 50, "d": 10, "é": 700, None: 90}
    rows = [(f"{s}{i}", "w " * (1 + i % 7), s) for s, n in counts.items() for i in range(n)]
    rows += [("empty", None, "a"), ("blank", " \n", "void"), ("same", "x y z", "b"), ("same", "x y z", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id string, text string, source string, size int")
    found = mix_sources(spark, docs).collect()
    assert len(found) == len(rows)
    order = ["a", "b", "c", "d", "void", "é", None]
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in order}
    want = targets(sizes, [5, 2, 1, 5, 2, 1, 5], 1.5, 2)
    for s in order:
        mine = [r for r in found if r.source == s]
        assert {r.source_size for r in mine} == {sizes[s]} and abs(mine[0].target - want[s]) < 1e-6
        assert abs(sum(r.taken for r in mine) - want[s]) < 1 + 1e-6
        assert all(0 <= r.taken <= 2 * r.size for r in mine)
    again = mix_sources(spark, docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(spark, docs.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_hands_on_its_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.select("doc_id").distinct()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == docs.columns, name
        ids = kept.select("doc_id")
        assert 0 < ids.count() < before.count() and ids.join(before, "doc_id", "left_anti").count() == 0
        docs, before = kept, ids
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == docs.count()
