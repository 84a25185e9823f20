"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question with other parameters
keeps its template. Windows of template words are hash-joined with those of the benchmark;
an item that a document covers is confirmed by its slots: one value of the item must stand
for one value of the document throughout a copy.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.common import small_side, staged

#: Words in a window, and the share of an item's windows that a document must hold.
WINDOW_WORDS = 5
COVERAGE = 0.8

#: Share of an item's slot values that may stand for several values within one copy.
MAX_UNCLEAR = 0.2

NUMBER, UNIT, NAME = "0num", "0unit", "0name"

#: Unit words and signs that are a slot where they follow a number.
UNITS = (
    "%|percent|mm|cm|m|km|inch|inches|ft|feet|yards?|miles?|mg|g|kg|tons?|lb|pounds?|ml|l|lit(?:er|re)s?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|cents?|dollars?|euros?|usd|eur|kmh|mph"
)

_NUMBER_TEXT = r"\p{N}+(?:[.,:/]\p{N}+)*"
#: A word, a number or a percent sign; placeholders are words too.
TOKEN = rf"{_NUMBER_TEXT}(?:num|unit|name)?|\p{{L}}[\p{{L}}\p{{M}}]*|%"


def template(text: Column) -> Column:
    """The text with one placeholder for each number, unit after a number, and name: a
    capitalised word that follows a word in lower case or a comma. Token counts stay."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}\p{M}]*", NAME)
    numbered = F.regexp_replace(named, rf"(?<![\p{{L}}\p{{N}}]){_NUMBER_TEXT}(?![\p{{L}}\p{{N}}])", NUMBER)
    return F.lower(F.regexp_replace(numbered, rf"(?i)(?<={NUMBER} ?)(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT))


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({TOKEN})"), F.lit(1))


def _window(words: Column, at: Column | int, size: int = WINDOW_WORDS) -> Column:
    return F.xxhash64(*[F.get(words, F.lit(at) + k if isinstance(at, int) else at + k) for k in range(size)])


def _windows(words: Column, size: int = WINDOW_WORDS, raw: Column | None = None) -> Column:
    """``at, window`` for all windows of an array of words; none if it is shorter.

    Placeholders alone say nothing, since any table of numbers has them. With ``raw``, the text's own
    words, such windows go by the values in lower case."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))

    def window(i: Column) -> Column:
        if raw is None:
            return _window(words, i, size)
        slots = reduce(and_, [F.get(words, i + k).isin(NUMBER, UNIT, NAME) for k in range(size)])
        values = F.xxhash64(*[F.lower(F.get(raw, i + k)) for k in range(size)])
        return F.when(slots, values).otherwise(_window(words, i, size))

    return F.transform(starts, lambda i: F.struct(i.alias("at"), window(i).alias("window")))


def _item_windows(words: Column, raw: Column) -> Column:
    """``at, window`` of a benchmark item; an item shorter than a window is one.

    In a document the item's first word may follow a word or number that makes it a name or
    a unit, so its window is there in these forms too. A short item is looked for word by
    word, and as a template if that has two words of its own.
    """
    n, first, lower = F.size(words), F.get(raw, F.lit(0)), F.transform(raw, F.lower)
    rest = F.slice(words, 2, WINDOW_WORDS)
    as_name = F.when(first.rlike(r"^\p{Lu}"), F.concat(F.array(F.lit(NAME)), rest))
    as_unit = F.when(first.rlike(f"^(?i)(?:{UNITS})$"), F.concat(F.array(F.lit(UNIT)), rest))
    forms = F.array(words, as_name, as_unit)

    def own_words(form: Column) -> Column:
        return F.size(F.filter(form, lambda w: ~w.isin(NUMBER, UNIT, NAME)))

    short = F.concat(F.array(lower), F.filter(forms, lambda f: f.isNotNull() & (own_words(f) >= 2)))
    at_start = F.transform(
        F.when(n < WINDOW_WORDS, short).otherwise(F.filter(forms, lambda f: f.isNotNull() & (own_words(F.slice(f, 1, WINDOW_WORDS)) >= 1))),
        lambda f: F.struct(F.lit(0).alias("at"), _window(f, 0).alias("window")),
    )
    return F.array_distinct(F.when(n < WINDOW_WORDS, at_start).otherwise(F.concat(at_start, _windows(words, raw=raw))))


def _document_windows(words: Column, raw: Column, short_sizes: list[int]) -> Column:
    """``at, window`` of a document, with windows for items of the sizes ``short_sizes``."""
    if not short_sizes:
        return _windows(words, raw=raw)
    lower = F.transform(raw, F.lower)
    found = [_windows(words, raw=raw), *(_windows(w, size) for size in short_sizes for w in (words, lower))]
    none = F.array().cast("array<struct<at:int,window:bigint>>")
    return F.array_distinct(F.concat(*[F.coalesce(f, none) for f in found]))


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage`` for every document that holds a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts hold nothing and are
    held by nothing. Repeated documents each get their rows; repeated items count once. Items are
    told apart by their texts, so a null or repeated ``item_id`` hides none.
    """
    named = benchmark.select(F.xxhash64("text").alias("item"), "item_id").distinct()
    return (
        _hits(spark, docs, benchmark)
        .withColumnRenamed("item_id", "item")
        .join(named, "item")
        .join(docs.select("doc_id", _row_key().alias("key")), "key")
        .select("doc_id", "item_id", "coverage")
    )


def without_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    hits = _hits(spark, docs, benchmark).select(F.col("key").alias("contaminated_key")).distinct()
    return docs.join(hits, _row_key() == F.col("contaminated_key"), "left_anti")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key, item_id, coverage``; ``key`` stands for a document's id and text, ``item_id`` for an
    item's text."""
    items = staged(
        spark,
        benchmark.select(F.xxhash64("text").alias("item_id"), tokens(F.col("text")).alias("raw"), tokens(template(F.col("text"))).alias("words"))
        .where(F.size("words") > 0)
        .dropDuplicates(["item_id"]),
        "benchmark-items",
    )
    windows = staged(
        spark,
        items.select("item_id", F.inline(_item_windows(F.col("words"), F.col("raw")))),
        "benchmark-windows",
    )
    sizes = items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW_WORDS).distinct().collect()
    in_docs = (
        docs.select(_row_key().alias("key"), tokens(template(F.col("text"))).alias("words"), tokens(F.col("text")).alias("raw"))
        .select("key", F.inline(_document_windows(F.col("words"), F.col("raw"), sorted(r.n for r in sizes))))
        .withColumnRenamed("at", "doc_at")
    )
    met = staged(spark, in_docs.join(small_side(windows, windows.count()), "window").drop("window"), "benchmark-meetings")
    needed = windows.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    held = (
        met.groupBy("key", "item_id").agg(F.count_distinct("at").alias("held"))
        .join(needed, "item_id")
        .withColumn("coverage", F.col("held") / F.col("windows"))
        .where(F.col("coverage") >= COVERAGE)
        .select("key", "item_id", "coverage")
        .checkpoint()
    )
    return held.join(_inconsistent(docs, items, met, held, needed), ["key", "item_id"], "left_anti")


def _inconsistent(docs: DataFrame, items: DataFrame, met: DataFrame, held: DataFrame, needed: DataFrame) -> DataFrame:
    """``key, item_id`` whose slots contradict each other: over a fifth of the item's slot
    values stand for several values within one copy (windows at one distance).

    An item that repeats itself also meets its own copy at shifted places, which contradict
    each other. So one consistent copy that covers the item by itself is enough to keep it."""
    slotted = items.where(F.exists("words", lambda w: w.isin(NUMBER, UNIT, NAME)))
    pairs = met.join(held.select("key", "item_id"), ["key", "item_id"]).join(slotted, "item_id")
    texts = (
        docs.withColumn("key", _row_key())
        .join(pairs.select("key").distinct(), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("key", tokens(F.col("text")).alias("doc_raw"))
    )
    slots = (
        pairs.join(texts, "key")
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1))))
        .where(F.get("words", F.col("at") + F.col("k")).isin(NUMBER, UNIT, NAME))
        .groupBy("key", "item_id", (F.col("doc_at") - F.col("at")).alias("copy"),
                 F.get("raw", F.col("at") + F.col("k")).alias("value"))
        .agg(F.count_distinct(F.get("doc_raw", F.col("doc_at") + F.col("k"))).alias("values"))
    )
    covering = (
        pairs.groupBy("key", "item_id", (F.col("doc_at") - F.col("at")).alias("copy"))
        .agg(F.count_distinct("at").alias("held"))
        .join(needed, "item_id")
        .where(F.col("held") / F.col("windows") >= COVERAGE)
        .select("key", "item_id", "copy", F.lit(True).alias("covers"))
    )
    copies = slots.groupBy("key", "item_id", "copy").agg(
        F.sum((F.col("values") > 1).cast("long")).alias("unclear"), F.count("*").alias("slots")
    )
    consistent = F.col("covers") & (F.col("unclear") <= MAX_UNCLEAR * F.col("slots"))
    return (
        copies.join(covering, ["key", "item_id", "copy"], "left")
        .groupBy("key", "item_id")
        .agg((F.sum("unclear") / F.sum("slots")).alias("share"), F.max(F.coalesce(consistent, F.lit(False))).alias("consistent"))
        .where((F.col("share") > MAX_UNCLEAR) & ~F.col("consistent"))
        .select("key", "item_id")
    )
