"""Removal of repeated passages against a word-by-word search. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rentlake.llm import repeat_removal
from rentlake.llm.repeat_removal import remove_repeats


def _expected(docs: list[tuple], window: int) -> dict:
    """doc_id -> (text left, words, words removed), by remembering every window seen."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            here = tuple(words[at : at + window])
            if here in seen:
                gone.update(range(at, at + window))
            seen.add(here)
        left = [w for i, w in enumerate(words) if i not in gone]
        out[doc_id] = (b" ".join(left).decode(), len(words), len(gone))
    return out


def _got(spark, docs: list[tuple], window: int, schema="doc_id long, text string") -> list[tuple]:
    rows = remove_repeats(spark, spark.createDataFrame(docs, schema), window).collect()
    return [(r.doc_id, (r.text, r.n_words, r.n_removed)) for r in rows]


def _random_docs(seed: int, n: int) -> list[tuple]:
    """Texts of few words with copied, cut and repetitive passages, so that chance repeats too."""
    rng = random.Random(seed)
    docs, pool = [], []
    for i in range(n):
        words = []
        while len(words) < rng.choice([0, 3, 19, 20, 21, 60, 200]):
            kind = rng.random()
            if kind < 0.4 and pool:
                text = rng.choice(pool)
                start = rng.randrange(len(text))
                words += text[start : start + rng.randrange(1, 45)]
            elif kind < 0.5:
                words += [rng.choice("ab")] * rng.randrange(1, 50)
            elif kind < 0.6:
                words += ["x", "y"] * rng.randrange(1, 25)
            else:
                words += [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 30))]
        if words:
            pool.append(words)
        docs.append((rng.randrange(10**12) * 1000 + i, "".join(w + rng.choice([" ", "\n", "\t ", " "]) for w in words)))
    return docs


@pytest.mark.parametrize("window", [2, 5, 20])
def test_equals_a_word_by_word_search(spark, window):
    docs = _random_docs(window, 300)
    assert dict(_got(spark, docs, window)) == _expected(docs, window)


def test_large_ranges_are_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(repeat_removal, "BROADCAST_RANGES", -1)
    docs = _random_docs(7, 100)
    assert dict(_got(spark, docs, 20)) == _expected(docs, 20)


def test_very_long_texts_and_many_copies(spark, monkeypatch):
    monkeypatch.setattr(repeat_removal, "WORDS_AT_ONCE", 5_000)
    rng = random.Random(3)
    long = " ".join(rng.choice("abcdefghijkl") + rng.choice("mnop") for _ in range(30_000))
    copied = " ".join(str(i) for i in range(50))
    docs = [(1, long), (2, "so " * 40_000), (3, long[:9_000] + " tail")] + [(i, copied) for i in range(10, 300)]
    assert dict(_got(spark, docs, 20)) == _expected(docs, 20)


def test_odd_rows(spark):
    line = " ".join(f"wörd{i}  x" for i in range(25))  # only ASCII white space parts words
    docs = [(None, line, 1), (5, line, 2), (5, line, 3), (4, None, 4), (3, "", 5), (2, " \n\t ", 6), (None, None, 7), (6, line, 8)]
    rows = _got(spark, docs, 20, "doc_id long, text string, name int")
    assert sorted(rows, key=str) == sorted(
        [(None, ("", 25, 25)), (5, (line, 25, 0)), (5, (line, 25, 0)), (4, ("", 0, 0)), (3, ("", 0, 0)), (2, ("", 0, 0)),
         (None, ("", 0, 0)), (6, ("", 25, 25))], key=str,
    )
    assert _got(spark, [], 20) == []


def test_equal_windows_share_their_phrase_in_any_surroundings():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 6, 20).astype(np.uint64)
    found = set()
    for _ in range(50):
        around = rng.integers(0, 6, (2, 30)).astype(np.uint64)
        of, phrase, start, windows = repeat_removal.window_phrases([np.concatenate([around[0], passage, around[1]])], 20)
        run = np.searchsorted(start, 30, side="right") - 1
        found.add(int(phrase[run]))
    assert len(found) == 1
