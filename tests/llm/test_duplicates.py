"""Duplicate documents and embeddings, compared with brute force over small rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from rentlake.llm import vector_dedup
from rentlake.llm.common import _large_star, _small_star, connected_components
from rentlake.llm.simhash_dedup import close_pairs, fingerprint, keep_one_of_each, simhash_groups
from rentlake.llm.vector_dedup import embedding_groups

DOCS = "doc_id long, text string, fp string, component string"


def components(nodes, links):
    """Least member reachable from each node, by following links."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == components(linked, [x for x in links if x[0] != x[1]])
    assert found.count() == len(linked)


def test_close_pairs_finds_all_pairs_up_to_the_radius(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for bits in (1, 2, 3, 4, 5):
            # Neighbouring bits, bits of one third, and scattered ones.
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
            prints.add(p ^ sum(1 << b for b in range(bits)))
            prints.add(p ^ sum(1 << 3 * b for b in range(bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fp long")
    for radius in (1, 2, 3, 4):
        found = {(r.a, r.b) for r in close_pairs(rows, radius).collect()}
        assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= radius}


def test_variants_of_fingerprints_are_never_broadcast(spark):
    plan = close_pairs(spark.range(50).toDF("fp"), 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_links_are_never_broadcast(spark):
    links = spark.range(50).selectExpr("id + 1 as a", "id as b")
    for step in (_large_star, _small_star):
        plan = step(links)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprint_is_the_majority_of_spark_hashes(spark):
    text = "One two\tTHREE four five six\nseven É é one two three"
    words = ["one", "two", "three", "four five", "six", "seven", "É", "é", "one", "two", "three"]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r.h & (1 << 64) - 1 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) & (1 << 64) - 1 == bits
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_groups_of_odd_documents(spark):
    long_text = " ".join(f"word{i % 977}x{i % 13}" for i in range(30_000))
    rows = [
        (1, long_text), (2, long_text + " end"), (3, "A b c d"), (4, "a B  c\nd"), (4, "a B  c\nd"), (5, None), (6, ""),
        (7, "lonely words here"), (None, "no id at all"),
    ]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    groups = sorted((r.doc_id or -1, r.component_id) for r in simhash_groups(spark, docs).collect())
    assert groups == [(-1, None), (1, 1), (2, 1), (3, 3), (4, 3), (4, 3), (5, 5), (6, 5), (7, 7)]
    kept = keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 3, 5, 7]
    assert simhash_groups(spark, docs.limit(0)).count() == 0


def test_vectors_out_of_reach_are_found_without_wide_beams(monkeypatch):
    exact = vector_dedup.unit(np.random.default_rng(4).normal(size=(2000, 8)))
    no_neighbours = [np.full((2000, 24), -1, np.int32)]
    widths, beam = [], vector_dedup.Graph.beam
    monkeypatch.setattr(vector_dedup.Graph, "beam", lambda g, q, e, width, level: widths.append(width) or beam(g, q, e, width, level))
    found = set()
    for q, v in vector_dedup.Graph(exact, no_neighbours, np.arange(2000)).near(exact, 0.95):
        pairs = set(zip(q.tolist(), v.tolist()))
        assert not pairs & found
        found |= pairs
    assert found == {tuple(p) for p in np.argwhere(exact @ exact.T >= 0.95).tolist()}
    assert max(widths) <= vector_dedup.WIDEST_BEAM


def test_embeddings_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 16))
    near = centres[:40].repeat(5, 0) + 0.05 * rng.normal(size=(200, 16))
    crowd = centres[0] * 3 + 0.2 * rng.normal(size=(150, 16))
    vectors = np.vstack([centres, near, crowd, centres[:30]]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [float("inf")] + [1.0] * 15, 1),
           (9004, [1.0, None] + [1.0] * 14, 1), (9005, [1.0, 2.0], 1), (9006, [2.0, 4.0], 1), (9007, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, copies int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    least = components(range(len(unit)), [tuple(x) for x in np.argwhere(linked)])
    found = {r.vec_id: r for r in embedding_groups(spark, table).collect()}
    assert len(found) == len(rows) + len(odd)
    right = sum(min(found[i].n_links, linked[i].sum()) for i in range(len(unit)))
    assert right >= 0.99 * linked.sum()
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(unit)))
    assert sum(found[i].component_id == least[i] for i in range(len(unit))) >= 0.99 * len(unit)
    assert [(found[i].n_links, found[i].component_id, found[i].kept) for i in (9000, 9001, 9002, 9003, 9004, 9007)] == [
        (0, i, True) for i in (9000, 9001, 9002, 9003, 9004, 9007)
    ]
    assert (found[9006].n_links, found[9006].component_id, found[9006].kept) == (1, 9005, False)
    assert embedding_groups(spark, table.limit(0)).count() == 0
