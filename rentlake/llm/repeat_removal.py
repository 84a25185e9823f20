"""Removing passages that repeat an earlier text, by recompression.

All documents are read as one row of words. Rounds of recompression replace runs of one symbol
and pairs of neighbours by new symbols, and what a symbol is replaced by depends on the symbol
and its neighbours alone. A symbol's name is a hash of what it stands for, so every task gives
the same name to the same words, and equal passages are made of the same symbols except near
their ends. Phrases of high-level symbols that occur twice reveal where passages may repeat;
only there are whole windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.common import staged_lean

#: Rounds of recompression: after two, a symbol stands for 1.8 words on average.
ROUNDS = 2

#: High-level symbols in one phrase: fewer occur twice by chance, more don't fit into a window.
PHRASE = 4

#: Words worked on at once, which bounds a task's memory.
WORDS_AT_ONCE = 150_000

#: Up to so many ranges to remove (24 MB) are sent to all tasks; beyond it both sides are shuffled.
BROADCAST_RANGES = 3_000_000

#: Place of documents without an id: after all others.
LAST_ID = 2**63 - 1

_ODD = np.random.default_rng(20).integers(0, 2**64, 4096, np.uint64) | np.uint64(1)


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row of ``docs`` (``doc_id`` an integer).

    Words are what stands between ASCII white space. A window is ``window`` (2 to 2,000)
    consecutive words of one document. Every word is removed that a window covers whose words
    also start earlier: in a document with a smaller id, or earlier in the same one. Windows are
    judged on the documents as given. ``text`` holds the words left, joined by one space.

    Null and empty texts have no words. Rows without an id come last. Rows that repeat id and
    text are one document and all stay as they are; of different texts under one id, any one
    counts as the first. An empty table gives an empty one.
    """
    if not 2 <= window <= len(_ODD) // 2:
        raise ValueError(f"window must lie between 2 and {len(_ODD) // 2}")
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("edition", F.xxhash64("text").bitwiseAND(2**31 - 1).cast("int"))

    phrases = staged_lean(
        spark,
        texts.mapInPandas(
            _per_document(lambda words, _: window_phrases(words, window), "phrase", "start", "windows"),
            "id long, edition int, phrase array<long>, start array<int>, windows array<int>",
        ),
        "repeats-phrases",
    ).select("id", "edition", F.inline(F.arrays_zip("phrase", "start", "windows")))
    # Stored first, so that the join below can split a phrase that very many documents hold.
    seen_again = staged_lean(
        spark, phrases.groupBy("phrase").count().where("count > 1").select("phrase"), "repeats-seen-again"
    )
    suspects = staged_lean(
        spark,
        phrases.join(seen_again.hint("merge"), "phrase")
        .groupBy("id", "edition")
        .agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("spans"))
        .select("id", "edition", F.col("spans.start").alias("start"), F.col("spans.windows").alias("windows")),
        "repeats-suspects",
    )

    # Each document names every suspected window once, where it first has it. The document with
    # the smallest id owns the window.
    named = texts.join(suspects.hint("merge"), ["id", "edition"]).mapInPandas(
        _per_document(lambda words, row: first_windows(words, window, row), "name", "check", "place"),
        "id long, edition int, name array<long>, check array<int>, place array<int>",
    )
    owned = (
        named.select("id", "edition", F.inline(F.arrays_zip("name", "check", "place")))
        .select("name", "check", "id", (F.shiftleft(F.col("edition").cast("long"), 32) + F.col("place")).alias("at"))
        .groupBy("name", "check")
        .agg(F.min("id").alias("id"), F.min_by("at", "id").alias("at"))
        .select("id", F.shiftright("at", 32).cast("int").alias("edition"), F.col("at").bitwiseAND(2**31 - 1).cast("int").alias("place"))
        .groupBy("id", "edition")
        .agg(F.collect_list("place").alias("owned"))
    )
    repeats = staged_lean(
        spark,
        suspects.join(owned, ["id", "edition"], "left").mapInPandas(
            _repeated_ranges(window), "id long, edition int, start array<int>, stop array<int>"
        ),
        "repeats-ranges",
    )
    few = (repeats.agg(F.sum(F.size("start") + 2)).first()[0] or 0) <= BROADCAST_RANGES
    return texts.join(F.broadcast(repeats) if few else repeats, ["id", "edition"], "left").mapInPandas(
        _cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long"
    )


def split_words(text: str) -> list[bytes]:
    return text.encode().split()


class _Names(dict):
    """Words by their 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        name = self[word] = xxhash.xxh3_64_intdigest(word)
        return name


def _per_document(work: Callable, *columns: str):
    """Run ``work`` over the words of many documents at once. It gets their names and where each
    document ends, and returns arrays: the document of every result, then its ``columns``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = _Names()
        for batch in batches:
            words = [np.zeros(0, np.uint64)] * len(batch)
            first, held = 0, 0
            for i, text in enumerate(batch["text"]):
                found = split_words(text)
                words[i] = np.fromiter(map(names.__getitem__, found), np.uint64, len(found))
                held += len(found)
                if held >= WORDS_AT_ONCE or i + 1 == len(batch):
                    rows = batch.iloc[first : i + 1]
                    of, *results = work(words[first : i + 1], rows)
                    cuts = np.searchsorted(of, np.arange(1, len(rows)))
                    out = rows[["id", "edition"]].copy()
                    for column, values in zip(columns, results):
                        out[column] = np.split(values, cuts) if len(rows) > 1 else [values]
                    yield out[np.bincount(of, minlength=len(rows)) > 0]
                    words[first : i + 1] = [None] * len(rows)
                    first, held = i + 1, 0

    return run


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[key]
    return x ^ (x >> np.uint64(29))


def _compressed(symbols: np.ndarray, opens: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: the new symbols, which of them open a document, and the new symbol that each
    old one went into.

    A hash deals symbols into left and right ones. A run of one symbol becomes one, and so does a
    run of a left symbol followed by a run of a right one. Whether two neighbours stay together
    depends on them alone.
    """
    left = _mixed(symbols, level) >> np.uint64(63) == 0
    apart = opens.copy()
    apart[1:] |= (symbols[1:] != symbols[:-1]) & ~(left[:-1] & ~left[1:])
    starts = np.flatnonzero(apart)
    ends = np.append(starts[1:], len(symbols)) - 1
    total = np.add.reduceat(_mixed(symbols, level + 100), starts)
    length = (ends - starts).astype(np.uint64)
    names = symbols[starts] * _ODD[200] + symbols[ends] * _ODD[201] + total * _ODD[202] + length * _ODD[203]
    return _mixed(names, level + 300), opens[starts], np.cumsum(apart) - 1


def _window_names(symbols: np.ndarray, at: np.ndarray, window: int, key: int) -> np.ndarray:
    total = np.zeros(len(at), np.uint64)
    for i in range(window):
        total += _mixed(symbols[at + i], 400 + key) * _ODD[-1 - 2 * i - key]
    return _mixed(total, 500 + key)


def _places(words: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in one row, where documents begin, and of every window its document and place."""
    sizes = np.array([len(w) for w in words])
    begin = np.cumsum(sizes) - sizes
    per_doc = np.maximum(sizes - window + 1, 0)
    of = np.repeat(np.arange(len(words)), per_doc)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    return np.concatenate(words), begin, of, begin[of] + inside


def window_phrases(words: list[np.ndarray], window: int) -> tuple[np.ndarray, ...]:
    """For every run of windows that agree on a phrase: document, phrase, first window, windows.

    A window's phrase depends on its words alone, so equal windows have the same one: the least
    name among the phrases of high-level symbols that lie inside the window whatever stands
    around it. Windows with fewer such symbols, which only repetitive text has, go by all words.
    """
    row, begin, of, at = _places(words, window)
    if not len(at):
        return of, at.astype(np.int64), at.astype(np.int32), at.astype(np.int32)
    opens = np.zeros(len(row), bool)
    opens[begin[np.diff(np.append(begin, len(row))) > 0]] = True
    symbols, first, end = row, at, at + window
    for level in range(ROUNDS):
        # What holds the window's first or last symbol may reach beyond it, so it doesn't count.
        symbols, opens, into = _compressed(symbols, opens, level)
        inside = first < end
        first, end = np.where(inside, into[first * inside] + 1, 1), np.where(inside, into[(end - 1) * inside], 0)
    enough = end - first >= PHRASE
    names = np.full(len(symbols), 2**64 - 1, np.uint64)
    if len(symbols) >= PHRASE:
        names[: len(symbols) - PHRASE + 1] = _mixed(
            sum(symbols[i : len(symbols) - PHRASE + 1 + i] * _ODD[600 + i] for i in range(PHRASE)), 610
        )
    # Least of 1, 2, 4, ... phrases from each on; two of these cover any stretch.
    low, high = first[enough], end[enough] - PHRASE + 1
    least, pick, step = np.arange(len(symbols)), np.zeros(len(low), np.int64), 1
    while len(low) and step <= (high - low).max():
        now = (high - low >= step) & (high - low < 2 * step)
        one, two = least[low[now]], least[high[now] - step]
        pick[now] = np.where(names[two] < names[one], two, one)
        later = np.minimum(np.arange(len(symbols)) + step, len(symbols) - 1)
        least = np.where(names[least[later]] < names[least], least[later], least)
        step *= 2
    # Windows that picked the same phrase at the same place are one run.
    where = -1 - np.arange(len(at))
    where[enough] = pick
    phrase = np.zeros(len(at), np.uint64)
    phrase[enough] = names[pick]
    phrase[~enough] = _window_names(row, at[~enough], window, 0)
    runs = np.flatnonzero(np.append(True, (where[1:] != where[:-1]) | (of[1:] != of[:-1])))
    windows = np.diff(np.append(runs, len(at)))
    return of[runs], phrase[runs].view(np.int64), (at - begin[of])[runs].astype(np.int32), windows.astype(np.int32)


def _spread(start, count) -> np.ndarray:
    """All places of the ranges that begin at ``start`` and hold ``count``."""
    start, count = np.asarray(start, np.int64), np.asarray(count, np.int64)
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def first_windows(words: list[np.ndarray], window: int, rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Names of the suspected windows, each where its document first has it: document, 64-bit
    name, 32 more bits of it, place."""
    sizes = np.array([len(w) for w in words])
    begin = np.cumsum(sizes) - sizes
    places = [_spread(s, n) for s, n in zip(rows["start"], rows["windows"])]
    of = np.repeat(np.arange(len(words)), [len(p) for p in places])
    place = np.concatenate(places)
    row = np.concatenate(words)
    name = _window_names(row, begin[of] + place, window, 0)
    order = np.lexsort((place, name, of))
    again = np.append(False, (name[order][1:] == name[order][:-1]) & (of[order][1:] == of[order][:-1]))
    kept = np.sort(order[~again])
    check = _window_names(row, (begin[of] + place)[kept], window, 1) >> np.uint64(32)
    return of[kept], name[kept].view(np.int64), check.astype(np.uint32).view(np.int32), place[kept].astype(np.int32)


def _repeated_ranges(window: int):
    """The word ranges that suspected windows cover which their document doesn't own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, stops = [], []
            for start, windows, owned in zip(batch["start"], batch["windows"], batch["owned"]):
                places = _spread(start, windows)
                if owned is not None:
                    places = places[~np.isin(places, owned)]
                new = np.flatnonzero(np.append(True, places[1:] > places[:-1] + window)[: len(places)])
                starts.append(places[new].astype(np.int32))
                stops.append((places[np.append(new[1:], len(places)) - 1] + window).astype(np.int32) if len(new) else new.astype(np.int32))
            out = batch[["id", "edition"]].assign(start=starts, stop=stops)
            yield out[[len(s) > 0 for s in starts]]

    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, sizes, removed = [], [], []
        for text, start, stop in zip(batch["text"], batch["start"], batch["stop"]):
            words = split_words(text)
            sizes.append(len(words))
            if start is not None:
                edges = [0, *np.stack([start, stop], 1).ravel().tolist(), len(words)]
                words = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_words": sizes, "n_removed": removed})
